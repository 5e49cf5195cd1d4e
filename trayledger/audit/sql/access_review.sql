WITH activity AS (
    SELECT userid, max(date) AS last_date,
           count(id) FILTER (period IN (DATE '2024-03-01', DATE '2024-04-01')) AS swipes
    FROM members LEFT JOIN {swipe_members} USING (userid)
    GROUP BY userid
)
SELECT userid, CASE WHEN swipes = 0 THEN 'unused' ELSE 'ungranted' END AS finding, swipes, last_date
FROM activity
WHERE (swipes = 0) = EXISTS (FROM access_grants WHERE acclevelset_id = 39 AND employee_id = userid)
