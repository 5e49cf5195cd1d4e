WITH m AS (
    SELECT *, coalesce(name, '') || coalesce(lastname, '') = '' AS nameless,
           name || ' ' || lastname AS full_name
    FROM members
)
SELECT userid, 'shared_badge' AS issue, count(*) OVER (PARTITION BY badgenumber) AS group_size
FROM m WHERE badgenumber IS NOT NULL QUALIFY group_size > 1
UNION ALL
SELECT userid, 'shared_card', count(*) OVER (PARTITION BY cardno) AS group_size
FROM m WHERE cardno IS NOT NULL QUALIFY group_size > 1
UNION ALL
SELECT userid, 'namesake', count(*) OVER (PARTITION BY full_name) AS group_size
FROM m WHERE NOT nameless AND full_name IS NOT NULL QUALIFY group_size > 1
UNION ALL
SELECT userid, 'nameless', NULL FROM m WHERE nameless
UNION ALL
SELECT userid, 'half_name', NULL FROM m WHERE NOT nameless AND full_name IS NULL
UNION ALL
SELECT userid, 'no_account', NULL FROM m WHERE coalesce(ophone, '') = ''
UNION ALL
SELECT userid, 'odd_flag', NULL FROM m
WHERE pager NOT IN ('', '0', '1', '2') OR city NOT IN ('', '0', '1', '2')
   OR fphone NOT IN ('', '0', '1', '2')
