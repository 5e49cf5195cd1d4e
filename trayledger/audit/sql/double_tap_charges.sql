SELECT id, date, meal, name, lastname, ophone AS account, lag(id) OVER till AS previous_id,
       date_diff('second', lag(time) OVER till, time)::INTEGER AS gap_seconds, amount
FROM (
    SELECT id, time, date, meal, device_name, event_point_name, name, lastname, ophone,
           sum(amount)::BIGINT AS amount
    FROM {charge_meals} JOIN (SELECT DISTINCT id, time FROM swipe_log) USING (id)
    WHERE p2
    GROUP BY ALL
)
WINDOW till AS (
    PARTITION BY date, meal, device_name, event_point_name, name, lastname, ophone ORDER BY time, id
)
QUALIFY gap_seconds <= 60
