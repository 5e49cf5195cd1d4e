WITH daily AS (
    SELECT ophone AS account, date, sum(amount)::BIGINT AS amount
    FROM {charge_meals} WHERE ophone <> '' GROUP BY ALL
), usual AS (
    SELECT account, median(amount::DOUBLE) AS median, mad(amount::DOUBLE) AS mad
    FROM daily GROUP BY account HAVING count(*) >= 10
)
SELECT * FROM daily JOIN usual USING (account) WHERE amount > median + 5 * greatest(mad, 20)
