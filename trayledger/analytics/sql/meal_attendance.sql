SELECT userid, date, meal, count(DISTINCT id) AS swipes, min(time) AS first_time
FROM {swipe_members} JOIN {swipe_tariffs} USING (id)
WHERE named
GROUP BY ALL
