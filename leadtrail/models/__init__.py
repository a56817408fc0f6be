"""Statistical models of spend, leads and enrollments."""
