-- Compares old_balances with new_balances, both of which the including statement defines.
SELECT coalesce(o.period, n.period) AS period, coalesce(o.account, n.account) AS account,
       coalesce(o.charges, 0) AS old_charges, coalesce(n.charges, 0) AS new_charges,
       coalesce(o.amount, 0) AS old_amount, coalesce(n.amount, 0) AS new_amount,
       new_amount - old_amount AS adjustment
FROM old_balances o
FULL JOIN new_balances n ON o.period = n.period AND o.account IS NOT DISTINCT FROM n.account
WHERE old_charges <> new_charges OR adjustment <> 0
