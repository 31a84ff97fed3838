WITH {validated}
SELECT town, count(*) AS total_sales,
       CAST(round(sum(sale_amount) / count(sale_amount), 0) AS DOUBLE) AS avg_price,
       CAST(round(sum(sale_amount) / 1000000, 2) AS DOUBLE) AS total_volume_millions
FROM validated WHERE is_valid_sale
GROUP BY town
ORDER BY total_sales DESC, town NULLS LAST
LIMIT 10
