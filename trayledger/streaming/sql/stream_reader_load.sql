SELECT time_bucket(INTERVAL 5 MINUTES, time) - to_minutes(back) AS window_start,
       time_bucket(INTERVAL 5 MINUTES, time) + to_minutes(15 - back) AS window_end,
       device_name, event_point_name, count(*) AS swipes
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {timed_swipes})
GROUP BY ALL
