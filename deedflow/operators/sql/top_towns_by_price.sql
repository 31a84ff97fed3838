WITH {validated},
t AS (
    SELECT town, sale_year AS year, count(*) AS total_sales,
           CAST(round(sum(sale_amount) / count(*), 2) AS DECIMAL(12, 2)) AS avg_sale_price,
           CAST(round(median(CAST(sale_amount AS DECIMAL(13, 3))), 2) AS DECIMAL(12, 2)) AS median_sale_price
    FROM eligible WHERE is_arms_length GROUP BY town, sale_year
)
SELECT town, year, total_sales, avg_sale_price, median_sale_price
FROM t WHERE year = 2023
ORDER BY avg_sale_price DESC, town
LIMIT 10
