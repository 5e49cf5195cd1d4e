WITH offered AS (
    SELECT DISTINCT try(make_date(year(period), month(period), day)) AS date, meal
    FROM {load_tariffs}
    WHERE dayofweek(date) = dow
), strangers AS (
    SELECT date, meal, count(DISTINCT id) AS seen
    FROM {anonymous_swipes} JOIN {swipe_tariffs} USING (id)
    GROUP BY ALL
)
SELECT date, meal, count(userid) AS diners, count(*) FILTER (pager = '1') AS vegetarians,
       count(*) FILTER (city = '1') AS youths, coalesce(max(seen), 0) AS unknown_swipes
FROM offered
LEFT JOIN strangers USING (date, meal)
LEFT JOIN {meal_attendance} USING (date, meal)
LEFT JOIN members USING (userid)
GROUP BY date, meal
