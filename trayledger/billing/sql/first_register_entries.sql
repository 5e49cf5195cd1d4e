-- The topmost row of each card in the register.
SELECT * FROM card_register QUALIFY row_no = min(row_no) OVER (PARTITION BY card_no)
