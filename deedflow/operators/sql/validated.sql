-- Validated rows of raw_sales, written independently of the Spark plan (DuckDB dialect).
validated AS (
    SELECT
        serial_number,
        TRY_CAST(TRY_CAST(list_year AS DECIMAL(38, 0)) AS INTEGER) AS list_year,
        d AS date_recorded,
        CAST(year(d) AS INTEGER) AS sale_year,
        CAST(month(d) AS INTEGER) AS sale_month,
        CAST(quarter(d) AS INTEGER) AS sale_quarter,
        upper(trim(town, ' ')) AS town,
        trim(address, ' ') AS address,
        TRY_CAST(replace(assessed_value, ',', '') AS DECIMAL(12, 2)) AS assessed_value,
        amt AS sale_amount,
        ratio AS sales_ratio,
        CASE WHEN ratio > 0 THEN CAST(amt AS DOUBLE) / ratio END AS price_per_ratio,
        upper(trim(property_type, ' ')) AS property_type,
        upper(trim(residential_type, ' ')) AS residential_type,
        non_use_code,
        assessor_remarks,
        opm_remarks,
        location,
        coalesce(whole >= 2000 AND d IS NOT NULL AND town IS NOT NULL AND trim(town, ' ') <> '', false)
            AS is_valid_sale,
        (non_use_code IS NULL OR trim(non_use_code, ' ') = '') AS is_arms_length,
        CAST((CASE WHEN coalesce(whole >= 2000, false) THEN 25 ELSE 0 END)
            + (CASE WHEN d IS NOT NULL THEN 25 ELSE 0 END)
            + (CASE WHEN town IS NOT NULL AND trim(town, ' ') <> '' THEN 25 ELSE 0 END)
            + (CASE WHEN address IS NOT NULL AND trim(address, ' ') <> '' THEN 25 ELSE 0 END) AS INTEGER)
            AS data_quality_score
    FROM (
        SELECT
            *,
            CASE WHEN regexp_full_match(date_recorded, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(date_recorded, '%m/%d/%Y') AS DATE) END AS d,
            TRY_CAST(replace(sale_amount, ',', '') AS DECIMAL(12, 2)) AS amt,
            TRY_CAST(replace(sale_amount, ',', '') AS DECIMAL(38, 0)) AS whole,
            CASE WHEN isfinite(TRY_CAST(sales_ratio AS DOUBLE)) THEN TRY_CAST(sales_ratio AS DOUBLE) END AS ratio
        FROM raw_sales
        WHERE serial_number IS NOT NULL
    )
),
eligible AS (
    SELECT * FROM validated
    WHERE is_valid_sale AND sale_amount IS NOT NULL AND sale_amount > 0 AND sale_year IS NOT NULL
)
