SELECT serial_number, upper(trim(town, ' ')) AS town, trim(address, ' ') AS address,
       upper(trim(property_type, ' ')) AS property_type, upper(trim(residential_type, ' ')) AS residential_type
FROM raw_sales WHERE serial_number IS NOT NULL
