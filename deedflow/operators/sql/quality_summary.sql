WITH {validated}
SELECT count(*) AS total_records,
       CAST(sum(CASE WHEN is_valid_sale THEN 1 ELSE 0 END) AS BIGINT) AS valid_sales,
       CAST(sum(CASE WHEN is_arms_length THEN 1 ELSE 0 END) AS BIGINT) AS arms_length_sales,
       CAST(round(CAST(sum(data_quality_score) AS DECIMAL(38, 0)) / count(*), 2) AS DOUBLE) AS avg_quality_score,
       min(date_recorded) AS earliest_sale,
       max(date_recorded) AS latest_sale
FROM validated
