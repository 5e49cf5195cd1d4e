WITH charged AS {charge_meals}
SELECT period, '' AS total_marker, income, ophone AS account, sum(amount)::BIGINT AS amount
FROM charged GROUP BY ALL
UNION ALL
SELECT period, 'סה"כ', income, '', sum(amount)::BIGINT FROM charged GROUP BY ALL
