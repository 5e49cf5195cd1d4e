-- What the workbooks of each month and report must hold, however many files they take.
WITH report_rows(period, report, texts, integers) AS (
    SELECT period, 'report', [name, lastname, account, income, meal, credentials, reader], amount
    FROM {billing_report}
    UNION ALL
    SELECT period, 'meals', [meal, day], count + sum FROM {meal_totals_report}
    UNION ALL
    SELECT period, 'totals', [income, account], amount FROM {account_totals_report}
    UNION ALL
    SELECT period, 'chip_reader', [device, device_name, event_point_name], count
    FROM {reader_usage_report}
    UNION ALL
    SELECT period, 'unknown', [card_no, device_name, event_point_name], day
    FROM {unknown_swipes_report}
), expected AS (
    SELECT DISTINCT period,
           unnest(['report', 'meals', 'totals', 'chip_reader', 'unknown']) AS report
    FROM {load_tariffs}
)
SELECT period, report, report || month(period) || '-' || year(period) || '.xlsx' AS file_name,
       count(texts) AS data_rows,
       coalesce(sum(len([t FOR t IN texts IF coalesce(t, ' ') = ' '])), 0)::BIGINT AS space_cells,
       coalesce(sum(integers), 0)::BIGINT AS integer_sum
FROM expected LEFT JOIN report_rows USING (period, report)
GROUP BY period, report
