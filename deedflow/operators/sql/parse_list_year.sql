SELECT serial_number, list_year AS raw_list_year,
       TRY_CAST(TRY_CAST(list_year AS DECIMAL(38, 0)) AS INTEGER) AS list_year
FROM raw_sales WHERE serial_number IS NOT NULL
