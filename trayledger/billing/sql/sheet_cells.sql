-- Sheet rows with null cells as empty text, and the day as a number where it is one.
SELECT period, row_no,
       coalesce(COLUMNS(* EXCLUDE (period, row_no)), ''),
       CASE WHEN regexp_full_match(day, '[+-]?[0-9]+') THEN try_cast(day AS INTEGER) END AS day_no,
       list_position(['א''', 'ב''', 'ג''', 'ד''', 'ה''', 'ו''', 'ש'''], day_name) - 1 AS dow,
       split_part(replace(coalesce(hours, ''), '.', ':'), '-', 1) AS start,
       split_part(replace(coalesce(hours, ''), '.', ':'), '-', 2) AS finish
FROM tariff_sheet
