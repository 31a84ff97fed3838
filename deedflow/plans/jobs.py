"""Refresh jobs: landed files to the raw table, raw to validated, validated to market tables.

Each job reads its input table, builds one DataFrame plan, writes a new table
version through :class:`~deedflow.sources.tables.TableStore` (committed only
if the write succeeds) and reports row counts observed during the write.
Market tables reject NULL keys inside the write, so a bad row fails the job
and the previous version stays current.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import changes as C
from deedflow.operators import gold, reports, silver
from deedflow.operators.silver import run_time
from deedflow.schemas import (BRONZE_SCHEMA, GOLD_TABLES, MARKET_SUMMARY_SCHEMA,
                              MONTHLY_PRICE_INDEX_SCHEMA, PROPERTY_TYPE_TRENDS_SCHEMA, SILVER_SCHEMA,
                              SOURCE_COLUMNS, TABLE_KEYS, TOWN_YEARLY_STATS_SCHEMA)
from deedflow.sources import landed_csv
from deedflow.sources.tables import TableStore, WriteResult, conform

RAW = "raw_sales"
VALIDATED = "sales_validated"


@dataclass
class LoadReport:
    """What a load reports: rows written and the most frequent raw town values."""
    rows: int
    top_towns: list[tuple[str | None, int]] = field(default_factory=list)


@dataclass
class SilverReport:
    total_records: int
    valid_records: int


def ingest_bronze(spark: SparkSession, landing_dir: str, store: TableStore, limit: int | None = None,
                  run_ts: dt.datetime | None = None, multi_line: bool = True) -> LoadReport:
    """Read every landed CSV file by its header names, clean the text and replace the raw table.

    ``limit`` keeps only the first records by landing time, file and position
    (None or 0: all).  ``multi_line=False`` splits large files over tasks, for
    files whose fields hold no line breaks.  Returns the row count and the five
    most frequent raw towns.
    """
    records = (landed_csv.read_first(spark, landing_dir, limit, multi_line) if limit
               else landed_csv.read_landed(spark, landing_dir, multi_line=multi_line))
    bronze = records.select(*SOURCE_COLUMNS, run_time(run_ts).alias("load_timestamp"), "source_file")
    written = store.replace(RAW, conform(bronze, BRONZE_SCHEMA, table=RAW))
    top = reports.top_values(store.read(RAW), "town", 5).collect()
    return LoadReport(written.rows, [(r["town"], int(r["count"])) for r in top])


def refresh_silver(spark: SparkSession, raw: DataFrame, store: TableStore, blank_town_ok: bool = False,
                   run_ts: dt.datetime | None = None, partition_by_year: bool = False) -> SilverReport:
    """Rebuild the validated table from raw rows; reports total and valid rows.

    ``partition_by_year`` lays the table out in one folder per sale year, so
    reads that filter on the year skip the other folders (each writing task
    then writes one file per year it holds).  The table records which raw
    snapshot it was built from and by which town rule, for later change sets.
    """
    seen = Observation()
    rows = silver.to_silver(raw.observe(seen, *snapshot_sums(F.lit(1))), run_ts=run_ts, blank_town_ok=blank_town_ok)
    valid = F.sum(F.when(F.col("is_valid_sale"), F.lit(1)).otherwise(F.lit(0)))
    written = store.replace(VALIDATED, conform(rows, SILVER_SCHEMA, table=VALIDATED),
                            metrics={"valid": valid},
                            state=lambda: {"snapshot": snapshot_name(seen.get), "blank_town_ok": blank_town_ok},
                            partition_by=["sale_year"] if partition_by_year else None)
    return SilverReport(written.rows, int(written.metrics["valid"] or 0))


def _validated(store: TableStore) -> DataFrame:
    return store.read(VALIDATED, SILVER_SCHEMA)


def _replace_gold(store: TableStore, name: str, df: DataFrame, schema) -> WriteResult:
    return store.replace(name, conform(df, schema, TABLE_KEYS[name], table=name))


def refresh_town_stats(spark: SparkSession, store: TableStore, run_ts: dt.datetime | None = None) -> int:
    """Rebuild town statistics from the validated table; returns its row count."""
    df = gold.town_yearly_stats(_validated(store), run_ts)
    return _replace_gold(store, "town_yearly_stats", df, TOWN_YEARLY_STATS_SCHEMA).rows


def refresh_property_trends(spark: SparkSession, store: TableStore, growth: bool = True,
                            run_ts: dt.datetime | None = None) -> int:
    """Rebuild quarterly trends (``growth=False`` leaves growth NULL); returns its row count."""
    df = gold.property_type_trends(_validated(store), run_ts, growth=growth)
    return _replace_gold(store, "property_type_trends", df, PROPERTY_TYPE_TRENDS_SCHEMA).rows


def refresh_price_index(spark: SparkSession, store: TableStore, base_year: int = gold.BASE_YEAR,
                        run_ts: dt.datetime | None = None) -> int:
    """Rebuild the monthly price index for a base year; returns its row count."""
    df = gold.monthly_price_index(_validated(store), run_ts, base_year=base_year)
    return _replace_gold(store, "monthly_price_index", df, MONTHLY_PRICE_INDEX_SCHEMA).rows


def refresh_market_summary(spark: SparkSession, store: TableStore, run_ts: dt.datetime | None = None) -> int:
    """Six metric rows; the value is stored as a semi-structured (variant) value."""
    m = gold.market_metrics(_validated(store), run_ts)
    df = m.select("metric_name", F.parse_json("metric_value").alias("metric_value"), "metric_date",
                  run_time(run_ts).alias("created_at"))
    return _replace_gold(store, "market_summary", df, MARKET_SUMMARY_SCHEMA).rows


def read_market_summary(store: TableStore) -> DataFrame:
    """The stored summary with its values rendered back to JSON text."""
    df = store.read("market_summary")
    return df.select("metric_name", F.to_json("metric_value").alias("metric_value"), "metric_date",
                     "created_at")


_REFRESHERS = {
    "town_yearly_stats": refresh_town_stats,
    "property_type_trends": refresh_property_trends,
    "market_summary": refresh_market_summary,
    "monthly_price_index": refresh_price_index,
}


class RefreshError(RuntimeError):
    """One or more tables failed to refresh; each keeps its previous version."""


def refresh_gold(spark: SparkSession, store: TableStore, tables: list[str] | None = None,
                 run_ts: dt.datetime | None = None, parallel: bool = True) -> dict[str, int]:
    """Rebuild market tables (all four by default); returns each table's row count.

    The tables are independent, so their jobs are submitted concurrently and
    share the cluster.  Each table is written on its own: a table that fails
    keeps its previous version, the others are still refreshed, and the
    failures are raised together.
    """
    names = list(tables or GOLD_TABLES)

    def run(name: str):
        try:
            _REFRESHERS[name](spark, store, run_ts=run_ts)
            return name, None
        except Exception as exc:  # reported below, after the other tables ran
            return name, exc

    if parallel and len(names) > 1:
        with ThreadPoolExecutor(max_workers=len(names), thread_name_prefix="gold") as pool:
            outcomes = list(pool.map(run, names))
    else:
        outcomes = [run(n) for n in names]
    failures = {name: exc for name, exc in outcomes if exc is not None}
    if failures:
        raise RefreshError(f"refresh failed for {sorted(failures)}") from next(iter(failures.values()))
    return {name: store.count(name) for name in names}


def refresh_gold_procedure(spark: SparkSession, store: TableStore,
                           run_ts: dt.datetime | None = None) -> dict[str, int]:
    """Town statistics, then quarterly trends with growth left NULL; other tables untouched."""
    refresh_town_stats(spark, store, run_ts=run_ts)
    refresh_property_trends(spark, store, growth=False, run_ts=run_ts)
    return {name: store.count(name) for name in ("town_yearly_stats", "property_type_trends")}


def refresh_all(spark: SparkSession, landing_dir: str, store: TableStore,
                run_ts: dt.datetime | None = None, multi_line: bool = True) -> dict[str, int]:
    """Landed files to raw table, validated table and the four market tables, in order.

    A stage starts only after the previous one succeeded; the first failure stops the run.
    """
    ingest_bronze(spark, landing_dir, store, run_ts=run_ts, multi_line=multi_line)
    refresh_silver(spark, store.read(RAW, BRONZE_SCHEMA), store, run_ts=run_ts)
    refresh_gold(spark, store, run_ts=run_ts)
    return {name: store.count(name) for name in [RAW, VALIDATED, *GOLD_TABLES]}


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A small ``table_name``, ``record_count`` frame of job-reported counts."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 "table_name string, record_count bigint")


# Change application.

@dataclass
class ChangeSet:
    """The raw snapshots that a change feed leads from and to."""
    start: str
    end: str


def snapshot_sums(sign: Column) -> list[Column]:
    """Row count and sum of row hashes over the source columns: they add up over changes."""
    return [F.sum(sign).alias("n"), F.sum(sign * C.row_hash(SOURCE_COLUMNS).cast("decimal(38,0)")).alias("h")]


def snapshot_name(sums: dict, start: str = "0:0") -> str:
    """The name of the snapshot that has these sums more than ``start``."""
    return ":".join(str(int(a) + int(b or 0)) for a, b in zip(start.split(":"), (sums["n"], sums["h"])))


def snapshot_id(raw: DataFrame) -> str:
    """Names the rows of a raw snapshot by their content, in whatever order."""
    return snapshot_name(raw.agg(*snapshot_sums(F.lit(1))).first().asDict())


def write_change_set(store: TableStore, feed: DataFrame, start: str, name: str = "raw_changes") -> ChangeSet:
    """Store the change feed that leads on from snapshot ``start``; return where it leads."""
    sign = F.when(F.col("change_type") == "insert", 1).otherwise(-1)
    written = store.replace(name, feed, metrics=dict(zip("nh", snapshot_sums(sign))))
    return ChangeSet(start, snapshot_name(written.metrics, start))


def apply_changes(spark: SparkSession, store: TableStore, feed: DataFrame, change_set: ChangeSet,
                  run_ts: dt.datetime | None = None, table: str = VALIDATED) -> bool:
    """Apply a raw change feed to the validated table instead of rebuilding it.

    Each delete removes one validated row built from that source row; each
    insert with a serial number adds its validated row (stamped with the run
    time).  Untouched rows keep their timestamps, and the town rule is the one
    the table was built with.  A change set is applied only to the snapshot it
    starts from, so one already applied, or out of turn, changes nothing.
    Returns whether it was applied.
    """
    state = store.state(table)
    if state.get("snapshot") != change_set.start or change_set.start == change_set.end:
        return False
    current = store.read(table, SILVER_SCHEMA)
    deletes, inserts = (
        silver.to_silver(feed.where(F.col("change_type") == kind).select(
            *SOURCE_COLUMNS, F.lit(None).cast("timestamp").alias("load_timestamp"), F.lit(None).cast("string").alias("source_file")),
            run_ts=run_ts, blank_town_ok=state["blank_town_ok"])
        for kind in ("delete", "insert"))
    kept = C.remove_rows(current, deletes, [c for c in SILVER_SCHEMA.names if c != "processed_timestamp"], "serial_number")
    store.replace(table, conform(kept.unionByName(inserts), SILVER_SCHEMA, table=table),
                  state=lambda: {**state, "snapshot": change_set.end})
    return True
