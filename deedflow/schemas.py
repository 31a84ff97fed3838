"""Table schemas of the three layers.

Raw (bronze) rows keep the 14 source fields as text plus two audit columns.
The validated (silver) table types them; the market (gold) tables are keyed
aggregates.  Column names and header names follow the published sales file.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of the source file, as named in its header line, in file order.
SOURCE_HEADERS = [
    "Serial Number",
    "List Year",
    "Date Recorded",
    "Town",
    "Address",
    "Assessed Value",
    "Sale Amount",
    "Sales Ratio",
    "Property Type",
    "Residential Type",
    "Non Use Code",
    "Assessor Remarks",
    "OPM remarks",
    "Location",
]

# Snake-case column for each source header, same order.
SOURCE_COLUMNS = [
    "serial_number",
    "list_year",
    "date_recorded",
    "town",
    "address",
    "assessed_value",
    "sale_amount",
    "sales_ratio",
    "property_type",
    "residential_type",
    "non_use_code",
    "assessor_remarks",
    "opm_remarks",
    "location",
]


SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

MONEY = T.DecimalType(12, 2)
VOLUME = T.DecimalType(18, 2)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("list_year", T.IntegerType()),
        T.StructField("date_recorded", T.DateType()),
        T.StructField("sale_year", T.IntegerType()),
        T.StructField("sale_month", T.IntegerType()),
        T.StructField("sale_quarter", T.IntegerType()),
        T.StructField("town", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("assessed_value", MONEY),
        T.StructField("sale_amount", MONEY),
        T.StructField("sales_ratio", T.DoubleType()),
        T.StructField("price_per_ratio", T.DoubleType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("residential_type", T.StringType()),
        T.StructField("non_use_code", T.StringType()),
        T.StructField("assessor_remarks", T.StringType()),
        T.StructField("opm_remarks", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("is_valid_sale", T.BooleanType()),
        T.StructField("is_arms_length", T.BooleanType()),
        T.StructField("data_quality_score", T.IntegerType()),
        T.StructField("processed_timestamp", T.TimestampType()),
    ]
)

TOWN_YEARLY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("town", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("total_volume", VOLUME),
        T.StructField("avg_sale_price", MONEY),
        T.StructField("median_sale_price", MONEY),
        T.StructField("min_sale_price", MONEY),
        T.StructField("max_sale_price", MONEY),
        T.StructField("avg_assessed_value", MONEY),
        T.StructField("avg_sales_ratio", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PROPERTY_TYPE_TRENDS_SCHEMA = T.StructType(
    [
        T.StructField("property_type", T.StringType()),
        T.StructField("residential_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("avg_price", MONEY),
        T.StructField("median_price", MONEY),
        T.StructField("price_growth_yoy", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MONTHLY_PRICE_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("avg_price", MONEY),
        T.StructField("sales_volume", T.LongType()),
        T.StructField("price_index", T.DoubleType()),
        T.StructField("mom_change", T.DoubleType()),
        T.StructField("yoy_change", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MARKET_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.VariantType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Declared keys: a market table rejects a NULL in any of these columns.
TABLE_KEYS = {
    "sales_validated": [],
    "town_yearly_stats": ["town", "year"],
    "property_type_trends": ["property_type", "residential_type", "year", "quarter"],
    "monthly_price_index": ["year", "month", "property_type"],
    "market_summary": ["metric_name"],
}

TABLE_SCHEMAS = {
    "raw_sales": BRONZE_SCHEMA,
    "sales_validated": SILVER_SCHEMA,
    "town_yearly_stats": TOWN_YEARLY_STATS_SCHEMA,
    "property_type_trends": PROPERTY_TYPE_TRENDS_SCHEMA,
    "monthly_price_index": MONTHLY_PRICE_INDEX_SCHEMA,
    "market_summary": MARKET_SUMMARY_SCHEMA,
}

GOLD_TABLES = ["town_yearly_stats", "property_type_trends", "market_summary", "monthly_price_index"]
