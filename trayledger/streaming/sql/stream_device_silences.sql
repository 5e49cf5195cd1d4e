SELECT device_name, time AS silent_from,
       lead(time) OVER (PARTITION BY device_name ORDER BY time) AS silent_until,
       date_diff('second', time, coalesce(silent_until, max(time) OVER ())) AS seconds
FROM (
    SELECT DISTINCT device_name, time
    FROM swipe_log SEMI JOIN readers USING (device_name)
    WHERE time IS NOT NULL
)
QUALIFY seconds > 86400
