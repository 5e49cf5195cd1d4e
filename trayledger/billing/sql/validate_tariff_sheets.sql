WITH data AS (FROM {sheet_cells} WHERE day_no IS NOT NULL)
SELECT period, row_no, 'day_name' AS field, 0 AS item_no, day_name AS value
FROM data WHERE dow IS NULL
UNION ALL
SELECT period, row_no, 'p2', 0, p2 FROM data WHERE p2 NOT IN ('כן', 'לא')
UNION ALL
SELECT period, row_no, 'youth', 0, youth FROM data WHERE youth NOT IN ('כן', 'לא')
UNION ALL
SELECT period, row_no, 'hours', 0, hours FROM data WHERE NOT contains(hours, '-')
UNION ALL
SELECT period, row_no, 'reader_list', item_no, item
FROM {sheet_reader_items} WHERE reader_alias NOT IN (SELECT reader_alias FROM readers)
