WITH {validated}
SELECT 'total_sales' AS metric_name, CAST(count(*) AS VARCHAR) AS metric_value FROM validated WHERE is_valid_sale
UNION ALL
SELECT 'total_volume_billions', CAST(round(sum(sale_amount) / 1000000000, 2) AS VARCHAR) FROM validated WHERE is_valid_sale
UNION ALL
SELECT 'avg_sale_price', CAST(round(sum(sale_amount) / count(sale_amount), 0) AS VARCHAR) FROM validated WHERE is_valid_sale
UNION ALL
SELECT 'median_sale_price', CAST(median(CAST(sale_amount AS DECIMAL(13, 3))) AS VARCHAR) FROM validated WHERE is_valid_sale
UNION ALL
SELECT 'total_towns', CAST(count(DISTINCT town) AS VARCHAR) FROM validated
UNION ALL
SELECT 'date_range', CAST(json_object('earliest', CAST(min(date_recorded) AS VARCHAR),
                                      'latest', CAST(max(date_recorded) AS VARCHAR)) AS VARCHAR)
FROM validated
