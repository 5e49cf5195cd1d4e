-- Corrected versions of the valid sheets' rows that have a wrong weekday or mistyped hours.
WITH tidied AS (
    SELECT *, try(make_date(year(period), month(period), day_no)) AS date,
           regexp_replace(regexp_replace(COLUMNS('^(start|finish)$'),
                                         '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                          '^(\d:)', '0\1') AS "tidy_\1"
    FROM {sheet_cells}
    WHERE period NOT IN (SELECT period FROM {validate_tariff_sheets})
), faulty AS (
    FROM tidied
    WHERE date IS NOT NULL
      AND regexp_full_match(tidy_start || '-' || tidy_finish || '-', '(([01]\d|2[0-3]):[0-5]\d-)+')
      AND (tidy_start <> start OR tidy_finish <> finish OR start > finish OR dayofweek(date) <> dow)
), spans AS (
    SELECT *, date AS served, tidy_start || '-' || tidy_finish AS span
    FROM faulty WHERE tidy_start <= tidy_finish
    UNION ALL
    SELECT *, unnest([date, date + 1]), unnest([tidy_start || '-23:59', '00:00-' || tidy_finish])
    FROM faulty WHERE tidy_start > tidy_finish AND tidy_finish <= '06:00'
)
SELECT date_trunc('month', served)::DATE AS period, row_no, day(served)::VARCHAR AS day,
       'אבגדהוש'[dayofweek(served) + 1] || '''' AS day_name, p2, youth, income, meal,
       span AS hours, reader_list, price, vegetarian, kli
FROM spans
