WITH cells AS {sheet_cells}, data AS (
    SELECT *, try(make_date(year(period), month(period), day_no)) AS date,
           regexp_full_match(start || '-' || finish || '-', '(([01]\d|2[0-3]):[0-5]\d-)+') AS clean
    FROM cells WHERE day_no IS NOT NULL
)
SELECT period, row_no, 'day' AS field, 'skipped_row' AS warning, day AS value
FROM cells WHERE day_no IS NULL AND dow IS NOT NULL
UNION ALL
SELECT period, row_no, 'day', 'no_such_day', day FROM data WHERE date IS NULL
UNION ALL
SELECT period, row_no, 'day_name', 'wrong_weekday', day_name FROM data WHERE dayofweek(date) <> dow
UNION ALL
SELECT period, row_no, 'hours', 'bad_hours', hours FROM data WHERE hours LIKE '%-%' AND NOT clean
UNION ALL
SELECT period, row_no, 'hours', 'reversed_hours', hours FROM data WHERE clean AND start > finish
UNION ALL
SELECT period, row_no, 'reader_list', 'no_readers', reader_list
FROM data WHERE replace(reader_list, ';', '') = ''
UNION ALL
SELECT period, row_no, field, 'read_as_zero', value
FROM data UNPIVOT (value FOR field IN (price, vegetarian, kli))
WHERE value <> '' AND try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS INTEGER) IS NULL
