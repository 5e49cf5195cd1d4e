-- One label per registered reader.
SELECT device_name, event_point_name, min(label) AS label FROM readers GROUP BY ALL
