WITH came AS (
    SELECT DISTINCT userid, date_trunc('month', date)::DATE AS period FROM {meal_attendance}
), followed AS (
    SELECT userid, cohort,
           unnest(generate_series(date_diff('month', cohort, (SELECT max(period) FROM came))))
               AS since
    FROM (SELECT userid, min(period) AS cohort FROM came GROUP BY userid)
)
SELECT cohort, since::INTEGER AS months_after, count(*) AS cohort_size, count(period) AS active,
       count(period) / count(*) AS retention
FROM followed LEFT JOIN came
    ON came.userid = followed.userid AND period = (cohort + to_months(since::INTEGER))::DATE
GROUP BY cohort, since
