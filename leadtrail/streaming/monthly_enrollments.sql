SELECT * FROM chosen_enrollments WHERE product IN ('SDE', 'GEN')
