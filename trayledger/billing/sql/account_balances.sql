-- The charges of each month and account.
SELECT period, ophone AS account, count(*) AS charges, sum(amount)::BIGINT AS amount,
       max(date) AS last_date
FROM {charge_meals}
GROUP BY ALL
