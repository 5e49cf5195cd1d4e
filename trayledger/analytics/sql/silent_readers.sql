WITH matched AS (FROM {load_swipes} JOIN {swipe_tariffs} USING (id)), busy AS (
    SELECT period, day, meal, count(DISTINCT id) AS swipes_elsewhere,
           count(DISTINCT (device_name, event_point_name)) AS readers_active
    FROM matched
    GROUP BY ALL
)
SELECT DISTINCT period, day, meal, device_name, event_point_name, swipes_elsewhere, readers_active
FROM {load_tariffs}
JOIN busy USING (period, day, meal)
ANTI JOIN matched USING (period, day, meal, device_name, event_point_name)
WHERE swipes_elsewhere >= 10
