WITH {validated}
SELECT town, sale_year AS year, count(*) AS total_sales,
       CAST(sum(sale_amount) AS DECIMAL(18, 2)) AS total_volume,
       CAST(round(sum(sale_amount) / count(*), 2) AS DECIMAL(12, 2)) AS avg_sale_price,
       CAST(round(median(CAST(sale_amount AS DECIMAL(13, 3))), 2) AS DECIMAL(12, 2)) AS median_sale_price,
       min(sale_amount) AS min_sale_price,
       max(sale_amount) AS max_sale_price,
       CAST(round(sum(assessed_value) / count(assessed_value), 2) AS DECIMAL(12, 2)) AS avg_assessed_value,
       avg(sales_ratio) AS avg_sales_ratio
FROM eligible WHERE is_arms_length
GROUP BY town, sale_year
