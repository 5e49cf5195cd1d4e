SELECT * FROM {meal_totals_report} WHERE period = DATE '2024-02-01'
