SELECT DATE '2024-01-01' AS from_date, DATE '2024-01-17' AS to_date
