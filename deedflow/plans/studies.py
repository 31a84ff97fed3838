"""Named market studies over a folder of sales tables: histories, estimates, indexes and audits.

Like the queries in :mod:`deedflow.plans.queries`, each function takes a
session and a folder of Parquet tables.  Most write intermediate tables under
the session's shared checkpoint folder while they are planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators import comparables, completeness, history, price_model, properties, ratio_study, revisions
from deedflow.operators.silver import to_silver
from deedflow.plans.queries import read_raw, validated
from deedflow.sources import landing_audit as audit


def sale_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded version of each sale, with the time it was in force."""
    return history.sale_history(read_raw(spark, folder))


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each current sale's market value, estimated from the nearest comparable sales of the year before it."""
    return comparables.comparable_sales(to_silver(history.edge_rows(read_raw(spark, folder))))


def mix_adjusted_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly price index that other towns or property types being sold doesn't move."""
    return price_model.mix_adjusted_price_index(validated(spark, folder))


def town_ratio_study(spark: SparkSession, folder: str) -> DataFrame:
    """Level, uniformity and fairness of assessments per town and year."""
    return ratio_study.town_ratio_study(validated(spark, folder))


def town_stats_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Published town statistics that changed between the prior raw snapshot and the current one."""
    return revisions.town_stats_revisions(to_silver(read_raw(spark, folder, "raw_sales_prior")), validated(spark, folder))


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each month's valid sales are so far, counted when they were first recorded."""
    first = to_silver(history.edge_rows(read_raw(spark, folder), latest=False), keep=["load_timestamp"])
    return completeness.reporting_completeness(first.where("is_valid_sale"))


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts, header faults and repeated files among the exports that offices sent."""
    return audit.landing_audit(spark.read.parquet(f"{folder.rstrip('/')}/office_exports.parquet"))


def same_property_links(spark: SparkSession, folder: str) -> DataFrame:
    """All transfers of one property, however its address was written."""
    return properties.same_property_links(spark.read.parquet(f"{folder.rstrip('/')}/property_transfers.parquet"))
