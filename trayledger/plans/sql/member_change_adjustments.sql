WITH old_balances AS {account_balances},
new_balances AS (WITH members AS {exported_members} FROM {account_balances})
SELECT * FROM {balance_differences}
