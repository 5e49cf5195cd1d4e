WITH eaten AS (
    SELECT period, userid, day, meal,
           max(CASE WHEN pager = '1' THEN vegetarian WHEN city = '2' THEN kli ELSE price END)
               AS worth
    FROM {swipe_members} JOIN {swipe_tariffs} USING (id)
    WHERE named AND (dow = 6 OR dow = 5 AND hm > '15:00')
    GROUP BY ALL
), expected AS (
    SELECT unnest((SELECT list(DISTINCT period) FROM {load_tariffs})) AS period, userid, ophone
    FROM members
    WHERE fphone = '2'
)
SELECT period, userid, ophone AS account, count(meal) AS meals,
       coalesce(sum(worth), 0)::BIGINT AS meal_value
FROM expected LEFT JOIN eaten USING (period, userid)
GROUP BY ALL
