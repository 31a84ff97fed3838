SELECT serial_number, sales_ratio AS raw_ratio, ratio AS sales_ratio,
       CASE WHEN ratio > 0 THEN CAST(amt AS DOUBLE) / ratio END AS price_per_ratio
FROM (
    SELECT serial_number, sales_ratio,
           TRY_CAST(replace(sale_amount, ',', '') AS DECIMAL(12, 2)) AS amt,
           CASE WHEN isfinite(TRY_CAST(sales_ratio AS DOUBLE)) THEN TRY_CAST(sales_ratio AS DOUBLE) END AS ratio
    FROM raw_sales WHERE serial_number IS NOT NULL
)
