SELECT date_trunc('month', time)::DATE AS period, device_name, count(*) AS records,
       count(*) FILTER (date_diff('second', time, high_mark) > 86400) AS late_records,
       max(date_diff('second', time, high_mark)) AS max_lag_seconds,
       count(*) FILTER (date_diff('month', time, high_mark) > 0) AS after_month_end
FROM (
    SELECT *, max(time) OVER (ORDER BY id) AS high_mark
    FROM (SELECT DISTINCT * FROM swipe_log WHERE time IS NOT NULL)
)
GROUP BY ALL
