SELECT serial_number, raw_date, d AS date_recorded, CAST(year(d) AS INTEGER) AS sale_year,
       CAST(month(d) AS INTEGER) AS sale_month, CAST(quarter(d) AS INTEGER) AS sale_quarter
FROM (
    SELECT serial_number, date_recorded AS raw_date,
           CASE WHEN regexp_full_match(date_recorded, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_recorded, '%m/%d/%Y') AS DATE) END AS d
    FROM raw_sales WHERE serial_number IS NOT NULL
)
