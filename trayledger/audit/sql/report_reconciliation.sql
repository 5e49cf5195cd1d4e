SELECT period, meal, charges, billed, sum AS reported, sum - billed AS difference, group_charges
FROM (
    SELECT period, meal, count(*) AS charges, sum(amount)::BIGINT AS billed,
           count(*) FILTER (city = '2' AND pager IS DISTINCT FROM '1') AS group_charges
    FROM {charge_meals} GROUP BY ALL
) JOIN {meal_totals_report} USING (period, meal)
WHERE day = '== Total =='
