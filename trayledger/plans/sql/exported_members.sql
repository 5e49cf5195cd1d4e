-- The last exported record of each member, from the files that have no malformed line.
SELECT id AS userid, v[2] AS badgenumber, v[3] AS cardno, v[4] AS name, v[5] AS lastname,
       v[6] AS ophone, v[7] AS fphone, v[8] AS pager, v[9] AS city
FROM (
    FROM {dump_fields}
    WHERE source = 'member_dump'
    QUALIFY count(reason) OVER (PARTITION BY dump_file) = 0
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dump_file DESC, line_no DESC) = 1
