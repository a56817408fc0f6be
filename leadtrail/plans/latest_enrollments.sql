SELECT * EXCLUDE (sale_month)
FROM chosen_enrollments SEMI JOIN report_dates ON sale_month = date_trunc('month', from_date)
WHERE product IN ('SDE', 'GEN')
