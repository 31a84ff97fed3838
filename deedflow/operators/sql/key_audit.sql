SELECT serial_number, count(*) AS row_count
FROM raw_sales GROUP BY serial_number
HAVING count(*) > 1 OR serial_number IS NULL
