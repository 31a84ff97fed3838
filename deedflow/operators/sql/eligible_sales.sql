WITH {validated}
SELECT serial_number, town, property_type, residential_type, sale_year, sale_quarter, sale_month,
       sale_amount, assessed_value, sales_ratio, is_arms_length
FROM eligible
