SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
       property_type, residential_type, non_use_code, assessor_remarks, opm_remarks, location,
       CAST(timezone('UTC', load_timestamp) AS TIMESTAMP) AS load_timestamp, source_file
FROM raw_sales WHERE serial_number IS NOT NULL
