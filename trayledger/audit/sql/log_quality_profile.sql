SELECT date_trunc('month', time)::DATE AS period, device_name, count(*) AS log_rows,
       count(*) - count(DISTINCT id) AS copies,
       count(DISTINCT id) FILTER (device_sn IS NULL) AS no_serial,
       count(DISTINCT id) FILTER (coalesce(pin, '') || coalesce(card_no, '') = '')
           AS no_credentials,
       count(DISTINCT nullif(card_no, '')) AS cards, min(time) AS first_time, max(time) AS last_time
FROM swipe_log
GROUP BY ALL
