-- Every line of both exports, with its values and the reason why it is malformed, if it is.
WITH split AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                 ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v
    FROM (SELECT 'log_dump' AS source, 7 AS width, * FROM log_dump
          UNION ALL
          SELECT 'member_dump', 9, * FROM member_dump)
), typed AS (
    SELECT *, try_cast(regexp_extract(v[1], '^-?[0-9]+$') AS BIGINT) AS id,
           try_strptime(v[2], '%d-%m-%Y %H:%M:%S') AS time
    FROM split
)
SELECT source, dump_file, line_no, v, id, time,
       CASE WHEN NOT well_quoted OR len(v) <> width THEN 'fields'
            WHEN id IS NULL THEN 'id'
            WHEN source = 'log_dump' AND v[2] IS DISTINCT FROM strftime(time, '%d-%m-%Y %H:%M:%S')
            THEN 'time' END AS reason
FROM typed
