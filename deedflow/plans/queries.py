"""Named queries over a folder of sales tables.

Each function takes a session and a folder holding ``raw_sales.parquet``
(and, for the snapshot comparisons, ``raw_sales_prior.parquet``) and returns
a DataFrame.  They build the validated rows from the raw table in the same
plan, so each query is one Spark job graph from the Parquet scan to its result
and Catalyst prunes the columns it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import changes, gold, reports, silver
from deedflow.schemas import BRONZE_SCHEMA


def read_raw(spark: SparkSession, folder: str, table: str = "raw_sales") -> DataFrame:
    """A raw snapshot, read with the declared raw schema (no schema inference pass)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def validated(spark: SparkSession, folder: str, blank_town_ok: bool = False) -> DataFrame:
    return silver.to_silver(read_raw(spark, folder), blank_town_ok=blank_town_ok)


# Row rules of the validated layer.

def require_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that carry a serial number, all 16 columns unchanged."""
    return silver.require_key(read_raw(spark, folder))


def parse_list_year(spark: SparkSession, folder: str) -> DataFrame:
    """The list year text and the integer it denotes."""
    return silver.list_year_view(read_raw(spark, folder))


def parse_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    """The recording date text, the parsed month/day/year date and its calendar parts."""
    return silver.sale_date_view(read_raw(spark, folder))


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Town and property classifications trimmed and upper-cased; address trimmed."""
    return silver.standardized_text_view(read_raw(spark, folder))


def parse_money(spark: SparkSession, folder: str) -> DataFrame:
    """Sale amount and assessed value text and their values in dollars and cents."""
    return silver.money_view(read_raw(spark, folder))


def price_per_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The sales ratio text, its value, and the amount divided by a positive ratio."""
    return silver.ratio_view(read_raw(spark, folder))


def flag_valid_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each row meets the minimum amount, has a date and a town."""
    return silver.valid_sale_view(read_raw(spark, folder))


def flag_arms_length(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each sale is at arm's length (no non-use code)."""
    return silver.arms_length_view(read_raw(spark, folder))


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness score 0-100 of each row."""
    return silver.quality_score_view(read_raw(spark, folder))


def quality_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Score and quality tier name of each row."""
    return silver.quality_tier_view(read_raw(spark, folder))


def invalid_reason(spark: SparkSession, folder: str) -> DataFrame:
    """First failing reason of each invalid row."""
    return silver.invalid_reason_view(validated(spark, folder))


def eligible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Validated rows that feed the market tables."""
    return gold.eligible(validated(spark, folder))


# Market tables, computed in one plan from the raw table.

def town_yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Town and year statistics of eligible arm's-length sales, with exact medians."""
    return gold.town_yearly_stats(validated(spark, folder))


def town_yearly_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Town and year approximate medians within 1% rank error."""
    return gold.town_yearly_median_approx(validated(spark, folder))


def quarterly_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly count, mean and exact median price per property and residential type."""
    return gold.quarterly_stats(validated(spark, folder))


def property_type_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly statistics with growth against four rows earlier."""
    return gold.property_type_trends(validated(spark, folder))


def property_type_trends_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly statistics with growth against the same quarter a year earlier."""
    return gold.property_type_trends(validated(spark, folder), lag="calendar")


def monthly_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean price and number of sales per property type."""
    return gold.monthly_avg(validated(spark, folder))


def base_year_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type, the unweighted mean of the base year's monthly means."""
    return gold.base_price(gold.monthly_avg(validated(spark, folder), keep_mean=True))


def monthly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index (2001 = 100) with changes against 1 and 12 rows earlier."""
    return gold.monthly_price_index(validated(spark, folder))


def monthly_price_index_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index with changes against the previous month and year."""
    return gold.monthly_price_index(validated(spark, folder), lag="calendar")


def monthly_price_index_rebased(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index with 2010 as the base year."""
    return gold.monthly_price_index(validated(spark, folder), base_year=2010)


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Six headline market metrics as name and JSON value."""
    return gold.market_metrics(validated(spark, folder))


def market_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Market-wide approximate median of valid amounts within 0.1% rank error."""
    return gold.market_median_approx(validated(spark, folder))


def top_towns_by_price(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Town statistics are per (town, year), so only the requested year's sales are aggregated."""
    rows = validated(spark, folder).where(F.col("sale_year") == year)
    return gold.top_towns_by_price(gold.town_yearly_stats(rows), year=year)


# Reports.

def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview of the validated rows."""
    return reports.quality_summary(validated(spark, folder))


def quality_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per quality tier, best first."""
    return reports.quality_distribution(validated(spark, folder))


def invalid_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid rows per first failing reason, largest first."""
    return reports.invalid_reason_counts(validated(spark, folder))


def top_towns_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Ten towns with the most valid sales."""
    return reports.top_towns_by_volume(validated(spark, folder))


def property_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean price of valid sales per property type."""
    return reports.property_type_distribution(validated(spark, folder))


def bronze_top_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent raw town values."""
    return reports.top_values(read_raw(spark, folder), "town", 5)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw table and of the validated table with its valid rows."""
    return reports.load_counts(read_raw(spark, folder))


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Serial numbers that repeat, and the NULL serial, with row counts."""
    return reports.key_violations(read_raw(spark, folder), ["serial_number"])


# Snapshot comparisons.

def bronze_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted and deleted between the prior and the current raw snapshot."""
    return changes.change_feed(read_raw(spark, folder, "raw_sales_prior"), read_raw(spark, folder))


def bronze_changed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Serial numbers added, removed or changed between the two raw snapshots."""
    return changes.changed_keys(read_raw(spark, folder, "raw_sales_prior"), read_raw(spark, folder))


# Building blocks exposed as queries of their own.

def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The validated rows computed in one plan from the raw table, without writing them."""
    return validated(spark, folder)


def rebase_price_index(spark: SparkSession, folder: str, base_year: int = gold.BASE_YEAR) -> DataFrame:
    """Monthly means joined to their type's base price (left join), with the index."""
    monthly = gold.monthly_avg(validated(spark, folder), keep_mean=True)
    base = gold.base_price(monthly, base_year)
    return gold.rebase(monthly, base).select(
        "year", "month", "property_type", "avg_price", "sales_volume", "base_price", "price_index")
