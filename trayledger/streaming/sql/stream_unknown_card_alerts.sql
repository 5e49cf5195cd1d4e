SELECT period, card_no, id AS alert_id, time AS alert_time, device_name,
       count(*) OVER (PARTITION BY period, card_no) AS swipes
FROM {anonymous_swipes}
WHERE card_no <> ''
QUALIFY row_number() OVER (PARTITION BY period, card_no ORDER BY time, id) = 3
