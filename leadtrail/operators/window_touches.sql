SELECT * FROM paid_touches SEMI JOIN report_dates ON touch_date BETWEEN from_date AND to_date
