SELECT period, coalesce(sum(COLUMNS(* EXCLUDE (period))), 0)::BIGINT
FROM (
    SELECT date_trunc('month', time)::DATE AS period, count(*) AS log_rows,
           count(DISTINCT id) AS records
    FROM swipe_log GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS meal_swipes FROM {load_swipes} GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS unknown_rows FROM {unknown_swipes_report} GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS rated_rows FROM {rate_swipes} GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS charges, sum(amount) AS amount,
           sum(amount) FILTER (coalesce(ophone, '') = '') AS unbooked_amount
    FROM {charge_meals} GROUP BY ALL
)
GROUP BY period
