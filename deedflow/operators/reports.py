"""Load checks and data-quality reports over the raw and validated tables.

All are aggregations with map-side partial aggregation, so a hot town or
serial number is combined before the shuffle.  The few global windows run over
at most four rows (one per tier).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow import functions as R
from deedflow.operators.silver import invalid_reason_view


def quality_summary(silver: DataFrame) -> DataFrame:
    """One row: totals, valid and arm's-length counts, mean score, date range."""
    def one(c):
        return F.count(F.when(c, F.lit(1)))

    return silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        one(F.col("is_valid_sale")).alias("valid_sales"),
        one(F.col("is_arms_length")).alias("arms_length_sales"),
        # decimal(20,0) operands keep 18 fractional digits in the quotient, so one rounding.
        F.round(F.try_divide(F.sum("data_quality_score").cast("decimal(20,0)"),
                             F.count("data_quality_score")), 2).cast("double").alias("avg_quality_score"),
        F.min("date_recorded").alias("earliest_sale"),
        F.max("date_recorded").alias("latest_sale"),
    )


def quality_distribution(silver: DataFrame) -> DataFrame:
    """Rows and share of all rows per quality tier, best tier first."""
    tiers = silver.groupBy(R.quality_tier("data_quality_score").alias("quality_tier")).agg(
        F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy())
    # A narrow decimal numerator keeps 14 fractional digits in the quotient, so one rounding.
    pct = F.round(F.col("record_count").cast("decimal(20,0)") * 100 / total, 2).cast("double")
    return (tiers.select("quality_tier", "record_count", pct.alias("percentage"),
                         R.tier_rank("quality_tier").alias("_rank"))
            .orderBy("_rank").drop("_rank"))


def invalid_reason_counts(silver: DataFrame) -> DataFrame:
    """Invalid rows per first failing reason, largest first (ties: reason ascending)."""
    return (invalid_reason_view(silver).groupBy("invalid_reason").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("invalid_reason").asc()))


def top_towns_by_volume(silver: DataFrame, k: int = 10) -> DataFrame:
    """Towns with the most valid sales, with mean price and volume in millions."""
    amt = F.col("sale_amount")
    g = silver.where(F.col("is_valid_sale")).groupBy("town").agg(
        F.count(F.lit(1)).alias("total_sales"), F.sum(amt).alias("_vol"), F.count(amt).alias("_n"))
    return (g.orderBy(F.col("total_sales").desc(), F.col("town").asc_nulls_last()).limit(k)
            .select("town", "total_sales",
                    F.round(F.try_divide(F.col("_vol"), F.col("_n")), 0).cast("double").alias("avg_price"),
                    F.round(F.col("_vol") / F.lit(10**6), 2).cast("double").alias("total_volume_millions")))


def property_type_distribution(silver: DataFrame) -> DataFrame:
    """Number and unrounded mean price of valid sales per property type."""
    amt = F.col("sale_amount")
    g = silver.where(F.col("is_valid_sale")).groupBy("property_type").agg(
        F.count(F.lit(1)).alias("total_sales"), F.sum(amt).alias("_vol"), F.count(amt).alias("_n"))
    return g.select("property_type", "total_sales",
                    F.try_divide(F.col("_vol"), F.col("_n")).cast("double").alias("avg_price"))


def top_values(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """Most frequent values of a column exactly as stored (ties: value ascending, NULL last)."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(column).asc_nulls_last()).limit(k))


def head_rows(df: DataFrame, limit: int | None = None, order_by: list[str] | None = None) -> DataFrame:
    """The first ``limit`` rows (None or 0: all); ordered first when keys are given.

    Without ``order_by`` Spark promises no particular rows; pass keys for
    repeatable results.  With keys the plan is a top-k (each task keeps its
    first rows, one task merges them).
    """
    if not limit:
        return df
    return (df.orderBy(*order_by) if order_by else df).limit(limit)


def load_counts(raw: DataFrame, blank_town_ok: bool = False) -> DataFrame:
    """Row counts of the raw table, and of the validated table with its valid rows.

    The validated rows are the raw rows with a serial number, so one pass over
    the raw table gives both rows.
    """
    keyed = F.col("serial_number").isNotNull()
    valid = R.is_valid_sale("sale_amount", "date_recorded", "town", blank_town_ok=blank_town_ok)
    # Conditional counts (not sums), so an empty table reports 0 rather than NULL.
    totals = raw.agg(
        F.count(F.lit(1)).alias("_raw"),
        F.count(F.when(keyed, F.lit(1))).alias("_validated"),
        F.count(F.when(keyed & valid, F.lit(1))).alias("_valid"),
    )
    rows = F.array(
        F.struct(F.lit("raw_sales").alias("table_name"), F.col("_raw").alias("total_records"),
                 F.lit(None).cast("long").alias("valid_records")),
        F.struct(F.lit("sales_validated").alias("table_name"), F.col("_validated").alias("total_records"),
                 F.col("_valid").alias("valid_records")),
    )
    return totals.select(F.inline(rows))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that repeat, and the NULL key if present, with their row counts."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return g.where((F.col("row_count") > 1) | any_null)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``record_count`` for each table, as one union of one-row counts."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("record_count"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
