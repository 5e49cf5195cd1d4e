SELECT *, device_name IN (SELECT device_name FROM readers) AS known_device,
       (SELECT min(reader_alias) FROM readers r
        WHERE replace(lower(r.device_name), ' ', '') = replace(lower(d.device_name), ' ', '')
          AND replace(lower(r.event_point_name), ' ', '')
              = replace(lower(d.event_point_name), ' ', '')) AS suggested_alias
FROM (
    SELECT device_name, event_point_name, count(DISTINCT id) AS records,
           min(time) AS first_time, max(time) AS last_time
    FROM swipe_log ANTI JOIN readers USING (device_name, event_point_name)
    WHERE device_name IS NOT NULL AND event_point_name IS NOT NULL
    GROUP BY ALL
) d
