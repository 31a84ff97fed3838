WITH {validated}
SELECT sale_year AS year, sale_month AS month, property_type,
       CAST(round(sum(sale_amount) / count(*), 2) AS DECIMAL(12, 2)) AS avg_price,
       count(*) AS sales_volume
FROM eligible GROUP BY 1, 2, 3
