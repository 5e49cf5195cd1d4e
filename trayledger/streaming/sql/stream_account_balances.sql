SELECT * FROM {account_balances}
