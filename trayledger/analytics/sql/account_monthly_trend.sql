WITH billed AS {account_balances}, months AS (
    SELECT account,
           unnest(generate_series(opened, (SELECT max(period) FROM billed), INTERVAL 1 MONTH))::DATE
               AS period
    FROM (SELECT account, min(period) AS opened FROM billed GROUP BY account)
), filled AS (
    SELECT m.account, m.period, coalesce(amount, 0) AS amount
    FROM months m LEFT JOIN billed b
        ON b.account IS NOT DISTINCT FROM m.account AND b.period = m.period
)
SELECT *, amount - lag(amount) OVER (PARTITION BY account ORDER BY period) AS change,
       sum(amount) OVER (PARTITION BY account, year(period) ORDER BY period)::BIGINT AS year_to_date
FROM filled
