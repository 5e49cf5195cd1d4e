SELECT id, date, count(*) AS charges, count(DISTINCT [name, lastname, ophone]) AS payers,
       count(DISTINCT meal) AS meals, sum(amount)::BIGINT AS amount,
       (sum(amount) - max(amount))::BIGINT AS excess
FROM {charge_meals}
GROUP BY id, date
HAVING count(*) >= 2
