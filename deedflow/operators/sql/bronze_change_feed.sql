WITH c AS (
    SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
           property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location,
           sum(o) AS a, sum(n) AS b
    FROM (
        SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio, property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location, 1 AS o, 0 AS n FROM raw_sales_prior
        UNION ALL
        SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio, property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location, 0 AS o, 1 AS n FROM raw_sales
    )
    GROUP BY ALL
)
SELECT CASE WHEN b > a THEN 'insert' ELSE 'delete' END AS change_type,
       serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
       property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location
FROM c, range(CAST(abs(b - a) AS BIGINT)) AS r(i)
WHERE a <> b
