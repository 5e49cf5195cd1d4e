WITH original AS (SELECT * EXCLUDE (row_no) FROM {load_tariffs} WHERE period IN {revised_periods}),
revised AS (
    WITH tariff_sheet AS (FROM tariff_revisions) SELECT * EXCLUDE (row_no) FROM {load_tariffs}
)
SELECT period, 'added' AS change, * EXCLUDE (period) FROM (FROM revised EXCEPT FROM original)
UNION ALL
SELECT period, 'removed', * EXCLUDE (period) FROM (FROM original EXCEPT FROM revised)
