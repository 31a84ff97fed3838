WITH {validated},
q AS (
    SELECT property_type, coalesce(residential_type, 'N/A') AS residential_type,
           sale_year AS year, sale_quarter AS quarter, count(*) AS total_sales,
           CAST(sum(sale_amount) AS DOUBLE) / count(*) AS m,
           CAST(round(sum(sale_amount) / count(*), 2) AS DECIMAL(12, 2)) AS avg_price,
           CAST(round(median(CAST(sale_amount AS DECIMAL(13, 3))), 2) AS DECIMAL(12, 2)) AS median_price
    FROM eligible GROUP BY 1, 2, 3, 4
)
SELECT a.property_type, a.residential_type, a.year, a.quarter, a.total_sales, a.avg_price, a.median_price,
       CASE WHEN b.m > 0 THEN (a.m - b.m) / b.m * 100 END AS price_growth_yoy
FROM q a
LEFT JOIN q b
  ON a.property_type IS NOT DISTINCT FROM b.property_type
 AND a.residential_type = b.residential_type
 AND b.year = a.year - 1 AND b.quarter = a.quarter
