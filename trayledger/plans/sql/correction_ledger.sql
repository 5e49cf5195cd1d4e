WITH merged AS {merge_log_dump},
revised AS (
    FROM tariff_sheet WHERE period NOT IN {revised_periods}
    UNION ALL
    FROM tariff_revisions WHERE period IN {revised_periods}
),
exported AS {exported_members},
billed AS {account_balances},
with_late AS (WITH swipe_log AS (FROM merged) FROM {account_balances}),
with_prices AS (
    WITH swipe_log AS (FROM merged), tariff_sheet AS (FROM revised) FROM {account_balances}
),
with_members AS (
    WITH swipe_log AS (FROM merged), tariff_sheet AS (FROM revised), members AS (FROM exported)
    FROM {account_balances}
)
(WITH old_balances AS (FROM billed LIMIT 0), new_balances AS (FROM billed)
 SELECT 0 AS run_no, * FROM {balance_differences})
UNION ALL
(WITH old_balances AS (FROM billed), new_balances AS (FROM with_late)
 SELECT 1, * FROM {balance_differences})
UNION ALL
(WITH old_balances AS (FROM with_late), new_balances AS (FROM with_prices)
 SELECT 2, * FROM {balance_differences})
UNION ALL
(WITH old_balances AS (FROM with_prices), new_balances AS (FROM with_members)
 SELECT 3, * FROM {balance_differences})
