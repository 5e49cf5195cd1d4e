WITH cleaned AS (
    SELECT * EXCLUDE (meal, income, price, vegetarian, kli),
           regexp_replace(replace(COLUMNS('^(meal|income)$'), '''', '׳'),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
           coalesce(try_cast(regexp_extract(COLUMNS('^(price|vegetarian|kli)$'), '^[+-]?[0-9]+$')
                             AS INTEGER), 0)
    FROM {sheet_reader_items}
    WHERE period NOT IN (SELECT period FROM {validate_tariff_sheets})
), own AS (
    SELECT period, row_no, day_no AS day, dow, p2 = 'כן' AS p2, youth = 'כן' AS youth,
           coalesce(nullif(income, ''), meal) AS income, meal, start, finish,
           device_name, event_point_name, price, vegetarian, kli
    FROM cleaned JOIN readers USING (reader_alias)
)
SELECT * FROM own
UNION ALL
SELECT own.* REPLACE (to_device AS device_name, to_point AS event_point_name)
FROM own JOIN reader_mirrors ON from_device = own.device_name
