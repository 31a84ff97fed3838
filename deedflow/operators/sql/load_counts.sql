WITH {validated}
SELECT 'raw_sales' AS table_name, count(*) AS total_records, CAST(NULL AS BIGINT) AS valid_records FROM raw_sales
UNION ALL
SELECT 'sales_validated', count(*), CAST(sum(CASE WHEN is_valid_sale THEN 1 ELSE 0 END) AS BIGINT) FROM validated
