-- Every record of the log exports that have no malformed line.
SELECT dump_file, line_no, id, time, v[3] AS pin, v[4] AS card_no, v[5] AS device_sn,
       v[6] AS device_name, v[7] AS event_point_name
FROM {dump_fields}
WHERE source = 'log_dump'
QUALIFY count(reason) OVER (PARTITION BY dump_file) = 0
