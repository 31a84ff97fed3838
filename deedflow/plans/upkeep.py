"""Keeping the town statistics up to date from change sets, without reading all sales again.

Beside the statistics, the store keeps the sales behind them in their narrowest
form: amount, assessment and ratio per town and year, each distinct row once
with its number.  A change set adds to these numbers or takes from them, and
only the towns and years that it touches are computed anew, from this table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import gold
from deedflow.operators.median import exact_median_from_counts
from deedflow.operators.silver import to_silver
from deedflow.plans.jobs import ChangeSet
from deedflow.schemas import SOURCE_COLUMNS, TABLE_KEYS, TOWN_YEARLY_STATS_SCHEMA
from deedflow.session import materialize
from deedflow.sources.tables import TableStore, conform

SALES = "town_sales"
STATS = "town_yearly_stats"
GROUP = ["town", "year"]
VALUES = ["sale_amount", "assessed_value", "sales_ratio"]


def counted_sales(silver: DataFrame, sign: str = "1") -> DataFrame:
    """Eligible arm's-length sales as distinct rows with the number of times they occur; ``sign`` may count some negative."""
    rows = silver.where(gold.is_eligible(arms_length=True)).select("town", F.col("sale_year").alias("year"), *VALUES, F.expr(sign).alias("n"))
    return rows.groupBy(*GROUP, *VALUES).agg(F.sum("n").cast("long").alias("n"))


def stats_of(sales: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    """Town statistics from counted sales.

    Sums are combined before they are shuffled, one row per town and year from
    each task; only amounts and counts go through the search for the median.
    """
    n, amount, assessed, ratio = F.col("n"), F.col("sale_amount"), F.col("assessed_value"), F.col("sales_ratio")
    totals = sales.groupBy(*GROUP).agg(
        F.sum(n).alias("_count"), F.sum(amount * n).alias("_total"), F.min(amount).alias("_min"), F.max(amount).alias("_max"),
        F.sum(assessed * n).alias("_sa"), F.sum(F.when(assessed.isNotNull(), n).otherwise(0)).alias("_ca"),
        F.sum(ratio * n).alias("_sr"), F.sum(F.when(ratio.isNotNull(), n).otherwise(0)).alias("_cr"))
    medians = exact_median_from_counts(sales, GROUP, "sale_amount", "n", "_median").select(*GROUP, "_median")
    return conform(gold.town_stats_from_totals(totals.join(medians, GROUP), run_ts), TOWN_YEARLY_STATS_SCHEMA, TABLE_KEYS[STATS], table=STATS)


def start_town_stats(store: TableStore, raw: DataFrame, snapshot: str, run_ts: dt.datetime | None = None) -> int:
    """Build the statistics and the sales behind them from a raw snapshot; returns the number of towns and years."""
    store.replace(SALES, counted_sales(to_silver(raw)), state=lambda: {"snapshot": snapshot})
    return store.replace(STATS, stats_of(store.read(SALES), run_ts), state=lambda: {"snapshot": snapshot}).rows


def update_town_stats(spark: SparkSession, store: TableStore, feed: DataFrame, change_set: ChangeSet,
                      run_ts: dt.datetime | None = None) -> bool:
    """Apply one change set to the statistics; rows that it doesn't touch keep their ``created_at``.

    A set is applied only to the snapshot that it starts from, so one already
    applied changes nothing; returns whether it was.  If a run fails after the
    sales are committed, the statistics stay as they were, and applying the set
    again finishes the work.
    """
    if store.state(STATS).get("snapshot") != change_set.start or change_set.start == change_set.end:
        return False
    raw = feed.select(*SOURCE_COLUMNS, F.lit(None).cast("timestamp").alias("load_timestamp"), F.lit(None).cast("string").alias("source_file"),
                      F.when(F.col("change_type") == "insert", 1).otherwise(-1).alias("sign"))
    changes = materialize(counted_sales(to_silver(raw, keep=["sign"]), "sign").where("n <> 0"), "changed-sales")
    touched = materialize(changes.select(*GROUP).distinct(), "touched-groups")
    if store.state(SALES)["snapshot"] == change_set.start:
        sales = store.read(SALES)
        merged = (sales.join(touched, GROUP, "left_semi").unionByName(changes)
                  .groupBy(*GROUP, *VALUES).agg(F.sum("n").alias("n")).where("n > 0"))
        store.replace(SALES, sales.join(touched, GROUP, "left_anti").unionByName(merged), state=lambda: {"snapshot": change_set.end})
    renewed = stats_of(store.read(SALES).join(touched, GROUP, "left_semi"), run_ts)
    kept = store.read(STATS, TOWN_YEARLY_STATS_SCHEMA).join(touched, GROUP, "left_anti")
    store.replace(STATS, kept.select(*renewed.columns).unionByName(renewed), state=lambda: {"snapshot": change_set.end})
    return True
