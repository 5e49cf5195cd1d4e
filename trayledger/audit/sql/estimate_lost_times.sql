WITH numbered AS (
    SELECT *, least((row_number() OVER (ORDER BY id) - 1) // 1024,
                    greatest(count(*) OVER () // 1024 - 1, 0)) AS run
    FROM (SELECT DISTINCT * FROM swipe_log)
), judged AS (
    SELECT *, CASE WHEN abs(date_diff('second', usual, time)) <= 365 * 86400 THEN time END AS trusted
    FROM (SELECT *, quantile_disc(time, 0.5) OVER (PARTITION BY run) AS usual FROM numbered)
)
SELECT * EXCLUDE (run, usual, trusted),
       coalesce(
           quantile_disc(trusted, 0.5) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING),
           last_value(trusted IGNORE NULLS) OVER in_order,
           usual
       ) AS estimated_time
FROM judged
WINDOW in_order AS (PARTITION BY run ORDER BY id)
QUALIFY trusted IS NULL
