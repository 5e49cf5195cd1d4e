SELECT id, date, hm, name, lastname, ophone AS account, income, meal, p2, amount
FROM {charge_meals}
