SELECT date, device_name, event_point_name, count(*) AS swipes, max(ahead) AS peak_swipes,
       first(time ORDER BY ahead DESC, time) AS peak_start
FROM (
    SELECT *, count(*) OVER (PARTITION BY date, device_name, event_point_name ORDER BY time
                             RANGE BETWEEN CURRENT ROW AND INTERVAL 899 SECONDS FOLLOWING) AS ahead
    FROM {timed_swipes}
)
GROUP BY ALL
