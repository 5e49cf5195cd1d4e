WITH old_balances AS (FROM {account_balances} WHERE period IN {revised_periods}),
new_balances AS (WITH tariff_sheet AS (FROM tariff_revisions) FROM {account_balances})
SELECT * FROM {balance_differences}
