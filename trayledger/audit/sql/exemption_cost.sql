SELECT period, rule, income, count(*) AS waived_meals, sum(price)::BIGINT AS waived_amount
FROM {ranked_swipes}
WHERE rule IS NOT NULL AND (p2 OR place = 1)
GROUP BY ALL
