WITH marked AS (
    SELECT *, id IN (SELECT id FROM {load_swipes}) AS is_meal,
           date_diff('second', lag(time) OVER (PARTITION BY card_no ORDER BY time, id), time) AS gap
    FROM (SELECT DISTINCT * FROM swipe_log WHERE time IS NOT NULL AND card_no <> '')
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY card_no ORDER BY time, id) AS visit
    FROM marked
)
SELECT card_no, min(time) AS first_time, max(time) AS last_time, count(*) AS records,
       count(*) FILTER (is_meal) AS meal_swipes,
       first(device_name ORDER BY time, id) AS first_device,
       last(device_name ORDER BY time, id) AS last_device
FROM numbered
GROUP BY card_no, visit
