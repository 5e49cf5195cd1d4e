SELECT period, income, device_name, tier, count(*) AS charges, sum(amount)::BIGINT AS amount,
       count(DISTINCT nullif(ophone, '')) AS accounts
FROM (
    SELECT *, CASE WHEN pager = '1' THEN 'vegetarian' WHEN city = '2' THEN 'group'
                   ELSE 'standard' END AS tier
    FROM {charge_meals}
)
GROUP BY CUBE (period, income, device_name, tier)
HAVING count(*) > 0
