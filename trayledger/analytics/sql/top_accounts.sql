SELECT period, income,
       row_number() OVER (PARTITION BY period, income ORDER BY amount DESC, account)::INTEGER
           AS place,
       account, amount, amount / nullif(total, 0) AS share
FROM (
    SELECT period, income, ophone AS account, sum(amount)::BIGINT AS amount,
           sum(sum(amount)) OVER (PARTITION BY period, income) AS total
    FROM {charge_meals}
    GROUP BY period, income, ophone
)
WHERE account <> ''
QUALIFY place <= 10
