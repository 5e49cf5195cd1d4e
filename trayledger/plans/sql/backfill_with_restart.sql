WITH figures AS (
    SELECT period, count(*) AS billing_rows, sum(amount) AS amount
    FROM {billing_report} GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS meal_rows FROM {meal_totals_report} GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS account_rows FROM {account_totals_report} GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS usage_rows FROM {reader_usage_report} GROUP BY ALL
    UNION ALL BY NAME
    SELECT period, count(*) AS unknown_rows FROM {unknown_swipes_report} GROUP BY ALL
), months AS (
    SELECT DISTINCT period, period NOT IN (SELECT period FROM {validate_tariff_sheets}) AS billed
    FROM tariff_sheet
), summed AS (
    SELECT period, CASE WHEN billed THEN 'billed' ELSE 'rejected' END AS status,
           CASE WHEN billed THEN coalesce(sum(COLUMNS('_rows$|^amount$')), 0)::BIGINT END
    FROM months LEFT JOIN figures USING (period)
    GROUP BY period, billed
)
SELECT * EXCLUDE (amount), amount FROM summed
