SELECT period, account, name, lastname, sum(amount)::BIGINT AS total,
       list(struct_pack(date, meal, charges, amount) ORDER BY date, meal) AS lines
FROM (
    SELECT period, ophone AS account, name, lastname, date, meal, count(*) AS charges,
           sum(amount)::BIGINT AS amount
    FROM {charge_meals}
    GROUP BY ALL
)
GROUP BY ALL
