SELECT from_device, from_point, to_device, to_point, count(*) AS moves, avg(gap) AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_device, from_point) AS share
FROM (
    SELECT lag(device_name) OVER card AS from_device, lag(event_point_name) OVER card AS from_point,
           device_name AS to_device, event_point_name AS to_point,
           date_diff('second', lag(time) OVER card, time) AS gap
    FROM (SELECT DISTINCT * FROM swipe_log)
    WHERE time IS NOT NULL AND device_name IS NOT NULL AND event_point_name IS NOT NULL
      AND card_no <> ''
    WINDOW card AS (PARTITION BY card_no ORDER BY time, id)
)
WHERE gap <= 1800
GROUP BY from_device, from_point, to_device, to_point
