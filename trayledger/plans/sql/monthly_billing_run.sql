SELECT * FROM {billing_report} WHERE period = DATE '2024-01-01'
