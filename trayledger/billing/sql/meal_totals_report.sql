WITH valued AS (
    SELECT period, meal, day, CASE WHEN pager = '1' THEN vegetarian ELSE price END AS value
    FROM {charge_meals}
)
SELECT period, meal, day::VARCHAR AS day, count(*) AS count, sum(value)::BIGINT AS sum
FROM valued GROUP BY ALL
UNION ALL
SELECT period, meal, '== Total ==', count(*), sum(value)::BIGINT FROM valued GROUP BY ALL
