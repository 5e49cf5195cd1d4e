WITH original AS (SELECT DISTINCT * FROM swipe_log),
differing AS (SELECT * EXCLUDE (dump_file) FROM {exported_log} EXCEPT FROM original)
SELECT *, date_trunc('month', time)::DATE AS period,
       CASE WHEN id IN (SELECT id FROM original) THEN 'updated' ELSE 'inserted' END AS change
FROM differing
UNION ALL
SELECT *, date_trunc('month', time)::DATE, 'unchanged' FROM original ANTI JOIN differing USING (id)
