WITH {validated}
SELECT property_type, coalesce(residential_type, 'N/A') AS residential_type,
       sale_year AS year, sale_quarter AS quarter, count(*) AS total_sales,
       CAST(round(sum(sale_amount) / count(*), 2) AS DECIMAL(12, 2)) AS avg_price,
       CAST(round(median(CAST(sale_amount AS DECIMAL(13, 3))), 2) AS DECIMAL(12, 2)) AS median_price
FROM eligible
GROUP BY 1, 2, 3, 4
