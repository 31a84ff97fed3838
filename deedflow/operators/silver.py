"""Raw layer to validated layer: one narrow (shuffle-free) projection per row.

Bad rows are flagged and scored, never dropped; the only filter is a present
serial number.  The same transform serves the batch refresh, the streaming
append and the change applier, so all three give identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow import functions as R
from deedflow.schemas import SILVER_SCHEMA

KEY = "serial_number"


def require_key(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Raw rows that carry a key (NULL dropped; '' and repeats kept)."""
    return raw.where(F.col(key).isNotNull())


def run_time(run_ts: dt.datetime | None) -> Column:
    """The run's timestamp: the given instant, or the query's current time."""
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def stamp(df: DataFrame, column: str, run_ts: dt.datetime | None = None,
          source: str | None = None, source_column: str = "source") -> DataFrame:
    """Add an audit time column (the run's time) and, optionally, a constant source tag."""
    out = df.withColumn(column, run_time(run_ts))
    return out.withColumn(source_column, F.lit(source)) if source is not None else out


def with_calendar(df: DataFrame, column: str = "date_recorded", prefix: str = "sale") -> DataFrame:
    """Parse a month/day/year text column in place and add its year, month and quarter."""
    d = F.col(column)
    parsed = df.withColumn(column, R.parse_mdy_date(column))
    return parsed.withColumns({f"{prefix}_year": F.year(d), f"{prefix}_month": F.month(d),
                               f"{prefix}_quarter": F.quarter(d)})


def to_silver(raw: DataFrame, run_ts: dt.datetime | None = None,
              blank_town_ok: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The validated table's 22 columns for every raw row with a serial number, then those named in ``keep``.

    Each source field is parsed once in a first projection; the flags and the
    score are computed from the parsed values in a second one.  Catalyst keeps
    the two projections apart (it does not inline a non-trivial expression that
    is used more than once), so no text is parsed twice.
    """
    parsed = require_key(raw).select(
        "serial_number",
        R.parse_int("list_year").alias("list_year"),
        R.parse_mdy_date("date_recorded").alias("date_recorded"),
        R.standardize("town").alias("town"),
        R.standardize("address", upper=False).alias("address"),
        R.parse_money("assessed_value").alias("assessed_value"),
        R.parse_money("sale_amount").alias("sale_amount"),
        R.amount_whole("sale_amount").alias("_whole"),
        R.parse_ratio("sales_ratio").alias("sales_ratio"),
        R.standardize("property_type").alias("property_type"),
        R.standardize("residential_type").alias("residential_type"),
        "non_use_code",
        "assessor_remarks",
        "opm_remarks",
        "location",
        F.col("town").isNotNull().alias("_town_present"),
        *(keep or []),
    )
    d = F.col("date_recorded")
    amount_ok = F.coalesce(F.col("_whole") >= F.lit(R.MIN_SALE_AMOUNT), F.lit(False))
    date_ok = d.isNotNull()
    # The standardized text is trimmed, so blank means NULL or '' here.
    town_ok = F.col("_town_present") if blank_town_ok else F.coalesce(F.col("town") != "", F.lit(False))
    score_town = F.coalesce(F.col("town") != "", F.lit(False))
    score_addr = F.coalesce(F.col("address") != "", F.lit(False))
    points = [F.when(c, F.lit(25)).otherwise(F.lit(0)) for c in (amount_ok, date_ok, score_town, score_addr)]
    out = parsed.select(
        "serial_number",
        "list_year",
        "date_recorded",
        F.year(d).alias("sale_year"),
        F.month(d).alias("sale_month"),
        F.quarter(d).alias("sale_quarter"),
        "town",
        "address",
        "assessed_value",
        "sale_amount",
        "sales_ratio",
        R.price_per_ratio("sale_amount", "sales_ratio").alias("price_per_ratio"),
        "property_type",
        "residential_type",
        "non_use_code",
        "assessor_remarks",
        "opm_remarks",
        "location",
        (amount_ok & date_ok & town_ok).alias("is_valid_sale"),
        R.is_arms_length("non_use_code").alias("is_arms_length"),
        (points[0] + points[1] + points[2] + points[3]).alias("data_quality_score"),
        run_time(run_ts).alias("processed_timestamp"),
        *(keep or []),
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields], *(keep or []))


# Row-level views: the single rule each one names, next to the raw text it reads.

def list_year_view(raw: DataFrame) -> DataFrame:
    return require_key(raw).select(
        "serial_number", F.col("list_year").alias("raw_list_year"),
        R.parse_int("list_year").alias("list_year"))


def sale_date_view(raw: DataFrame) -> DataFrame:
    d = R.parse_mdy_date("date_recorded")
    return require_key(raw).select(
        "serial_number", F.col("date_recorded").alias("raw_date"), d.alias("date_recorded")
    ).select("serial_number", "raw_date", "date_recorded",
             F.year("date_recorded").alias("sale_year"),
             F.month("date_recorded").alias("sale_month"),
             F.quarter("date_recorded").alias("sale_quarter"))


def standardized_text_view(raw: DataFrame) -> DataFrame:
    return require_key(raw).select(
        "serial_number",
        R.standardize("town").alias("town"),
        R.standardize("address", upper=False).alias("address"),
        R.standardize("property_type").alias("property_type"),
        R.standardize("residential_type").alias("residential_type"))


def money_view(raw: DataFrame) -> DataFrame:
    return require_key(raw).select(
        "serial_number",
        F.col("sale_amount").alias("raw_amount"),
        R.parse_money("sale_amount").alias("sale_amount"),
        F.col("assessed_value").alias("raw_assessed"),
        R.parse_money("assessed_value").alias("assessed_value"))


def ratio_view(raw: DataFrame) -> DataFrame:
    ratio = R.parse_ratio("sales_ratio")
    return require_key(raw).select(
        "serial_number",
        F.col("sales_ratio").alias("raw_ratio"),
        ratio.alias("sales_ratio"),
        R.price_per_ratio(R.parse_money("sale_amount"), ratio).alias("price_per_ratio"))


def valid_sale_view(raw: DataFrame, blank_town_ok: bool = False) -> DataFrame:
    return require_key(raw).select(
        "serial_number",
        R.is_valid_sale("sale_amount", "date_recorded", "town",
                        blank_town_ok=blank_town_ok).alias("is_valid_sale"))


def arms_length_view(raw: DataFrame) -> DataFrame:
    return require_key(raw).select(
        "serial_number", "non_use_code", R.is_arms_length("non_use_code").alias("is_arms_length"))


def quality_score_view(raw: DataFrame) -> DataFrame:
    return require_key(raw).select(
        "serial_number",
        R.quality_score("sale_amount", "date_recorded", "town", "address").alias("data_quality_score"))


def quality_tier_view(raw: DataFrame) -> DataFrame:
    return quality_score_view(raw).select(
        "serial_number", "data_quality_score",
        R.quality_tier("data_quality_score").alias("quality_tier"))


def invalid_reason_view(silver: DataFrame) -> DataFrame:
    """First failing reason of each invalid validated row."""
    return silver.where(~F.col("is_valid_sale")).select(
        "serial_number",
        R.invalid_reason("sale_amount", "date_recorded", "town").alias("invalid_reason"))
