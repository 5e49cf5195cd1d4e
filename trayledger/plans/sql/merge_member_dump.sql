WITH exported AS {exported_members}, compared AS (
    SELECT n.*, 'updated' AS change,
           [label FOR label IN [
               CASE WHEN n.badgenumber IS DISTINCT FROM o.badgenumber THEN 'badgenumber' END,
               CASE WHEN n.cardno IS DISTINCT FROM o.cardno THEN 'cardno' END,
               CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
               CASE WHEN n.lastname IS DISTINCT FROM o.lastname THEN 'lastname' END,
               CASE WHEN n.ophone IS DISTINCT FROM o.ophone THEN 'ophone' END,
               CASE WHEN n.fphone IS DISTINCT FROM o.fphone THEN 'fphone' END,
               CASE WHEN n.pager IS DISTINCT FROM o.pager THEN 'pager' END,
               CASE WHEN n.city IS DISTINCT FROM o.city THEN 'city' END
           ] IF label IS NOT NULL] AS changed_columns
    FROM exported n JOIN members o USING (userid)
)
SELECT * FROM compared WHERE len(changed_columns) > 0
UNION ALL
SELECT *, 'inserted', [] FROM exported ANTI JOIN members USING (userid)
UNION ALL
SELECT *, 'deleted', [] FROM members ANTI JOIN exported USING (userid)
