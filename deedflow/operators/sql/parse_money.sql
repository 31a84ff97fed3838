SELECT serial_number, sale_amount AS raw_amount,
       TRY_CAST(replace(sale_amount, ',', '') AS DECIMAL(12, 2)) AS sale_amount,
       assessed_value AS raw_assessed,
       TRY_CAST(replace(assessed_value, ',', '') AS DECIMAL(12, 2)) AS assessed_value
FROM raw_sales WHERE serial_number IS NOT NULL
