WITH merged AS {merge_log_dump},
old_balances AS {account_balances},
new_balances AS (WITH swipe_log AS (FROM merged) FROM {account_balances})
SELECT * FROM {balance_differences}
