SELECT period, count(device) AS count, device, device_name, event_point_name
FROM (
    SELECT date_trunc('month', time)::DATE AS period, device_name, event_point_name,
           CASE WHEN label IS NOT NULL THEN label
                WHEN device_name <> 'Orchard Kiosk' THEN device_name || '--' || event_point_name
           END AS device
    FROM swipe_log LEFT JOIN {reader_labels} USING (device_name, event_point_name)
    WHERE time IS NOT NULL
      AND device_name IN (SELECT device_name FROM readers)
      AND event_point_name IN (SELECT event_point_name FROM readers)
)
GROUP BY ALL
