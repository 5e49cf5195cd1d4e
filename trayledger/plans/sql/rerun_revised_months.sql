SELECT period, income, meal, revised, count(*) AS charges, sum(amount)::BIGINT AS amount
FROM (
    SELECT *, false AS revised FROM {charge_meals} WHERE period NOT IN {revised_periods}
    UNION ALL
    (WITH tariff_sheet AS (FROM tariff_revisions) SELECT *, true FROM {charge_meals})
)
GROUP BY ALL
