WITH c AS (
    SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
           property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location,
           sum(o) AS a, sum(n) AS b
    FROM (
        SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio, property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location, 1 AS o, 0 AS n FROM raw_sales_prior WHERE serial_number IS NOT NULL
        UNION ALL
        SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio, property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location, 0 AS o, 1 AS n FROM raw_sales WHERE serial_number IS NOT NULL
    )
    GROUP BY ALL
)
SELECT serial_number,
       CASE WHEN sum(a) = 0 THEN 'added' WHEN sum(b) = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       CAST(sum(a) AS BIGINT) AS old_rows, CAST(sum(b) AS BIGINT) AS new_rows
FROM c GROUP BY serial_number
HAVING bool_or(a <> b)
