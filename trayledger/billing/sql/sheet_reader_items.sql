-- One row per data row and non-empty item of its reader list.
SELECT *, regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS reader_alias
FROM (
    SELECT *, unnest(string_split(reader_list, ';')) AS item,
           generate_subscripts(string_split(reader_list, ';'), 1)::INTEGER AS item_no
    FROM {sheet_cells}
    WHERE day_no IS NOT NULL
)
WHERE item <> ''
