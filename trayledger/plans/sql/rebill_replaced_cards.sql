WITH rewritten AS (
    SELECT l.* REPLACE (coalesce(final_card, l.card_no) AS card_no)
    FROM swipe_log l
    LEFT JOIN (FROM {card_replacement_chains} ANTI JOIN members ON cardno = card_no) c
        ON c.card_no = l.card_no
),
old_balances AS {account_balances},
new_balances AS (WITH swipe_log AS (FROM rewritten) FROM {account_balances})
SELECT * FROM {balance_differences}
