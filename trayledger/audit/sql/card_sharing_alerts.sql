SELECT card_no, date, count(*) AS jumps, min(gap)::INTEGER AS min_gap_seconds,
       min(time) AS first_time
FROM (
    SELECT *, date_diff('second', lag(time) OVER card, time) AS gap
    FROM {timed_swipes}
    WHERE card_no <> ''
    WINDOW card AS (PARTITION BY card_no ORDER BY time, id)
    QUALIFY gap <= 120 AND lag(device_name) OVER card <> device_name
)
GROUP BY ALL
