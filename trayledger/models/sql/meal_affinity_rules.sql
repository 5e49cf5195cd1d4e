WITH RECURSIVE items AS (
    SELECT DISTINCT userid, date_trunc('week', date) AS week, meal FROM {meal_attendance}
), subsets(userid, week, meals) AS (
    SELECT userid, week, [meal] FROM items
    UNION ALL
    SELECT userid, week, list_append(meals, meal)
    FROM subsets JOIN items USING (userid, week)
    WHERE meal > meals[-1]
), counted AS (
    SELECT meals, count(*) AS n, (SELECT count(DISTINCT (userid, week)) FROM items) AS total
    FROM subsets GROUP BY meals
), rules AS (
    SELECT [m FOR m IN meals IF m <> consequent] AS antecedent, consequent, n AS baskets
    FROM (SELECT *, unnest(meals) AS consequent FROM counted)
)
SELECT antecedent, consequent, baskets, baskets / a.total AS support, baskets / a.n AS confidence,
       confidence / (c.n / a.total) AS lift
FROM rules JOIN counted a ON a.meals = antecedent JOIN counted c ON c.meals = [consequent]
WHERE baskets * 100 >= a.total AND baskets * 2 >= a.n
