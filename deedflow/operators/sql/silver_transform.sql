WITH {validated}
SELECT serial_number, list_year, date_recorded, sale_year, sale_month, sale_quarter, town, address,
       assessed_value, sale_amount, sales_ratio, price_per_ratio, property_type, residential_type,
       non_use_code, assessor_remarks, opm_remarks, location, is_valid_sale, is_arms_length,
       data_quality_score
FROM validated
