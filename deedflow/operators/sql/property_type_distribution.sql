WITH {validated}
SELECT property_type, count(*) AS total_sales,
       CAST(sum(sale_amount) AS DOUBLE) / count(sale_amount) AS avg_price
FROM validated WHERE is_valid_sale
GROUP BY property_type
