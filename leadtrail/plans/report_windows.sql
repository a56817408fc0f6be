WITH parsed AS (
    SELECT
        request_id,
        len([cell FOR cell IN [month, year, start_day, end_day] IF cell <> '']) AS filled,
        [trim(cell, E' \t\n\f\r' || chr(11)) FOR cell IN [month, year, start_day, end_day]]
            AS cells,
        list_position(
            [lower(monthname(make_date(2000, n, 1))) FOR n IN range(1, 13)], lower(cells[1])
        ) AS month_no,
        [TRY_CAST(cell AS INTEGER) FOR cell IN cells[2:] IF regexp_full_match(cell, '[+-]?\d+')]
            AS numbers
    FROM report_control
),
checked AS (
    SELECT
        request_id,
        try(make_date(numbers[1], month_no, numbers[2])) AS first_date,
        try(make_date(numbers[1], month_no, numbers[3])) AS last_date,
        CASE
            WHEN filled < 4 THEN 'missing'
            WHEN month_no IS NULL THEN 'bad_month'
            WHEN len(numbers) < 3 THEN 'bad_number'
            WHEN first_date IS NULL OR last_date IS NULL OR numbers[1] NOT BETWEEN 1 AND 9999
                THEN 'bad_date'
            WHEN first_date > last_date THEN 'reversed'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT
    request_id,
    status,
    if(status = 'ok', first_date, NULL) AS from_date,
    if(status = 'ok', last_date, NULL) AS to_date
FROM checked
