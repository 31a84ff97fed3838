"""Recorded versions of each sale: a serial number may be recorded again with other values.

The rows of a serial number are ordered by load time and then by their values,
so the result doesn't depend on how the raw table is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.parsing import trim_spaces
from deedflow.operators.changes import DIGEST, row_hash
from deedflow.operators.silver import to_silver
from deedflow.schemas import SILVER_SCHEMA, SOURCE_COLUMNS

VALUES = [c for c in SOURCE_COLUMNS if c != "serial_number"]

VERSION_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]


def with_serial(raw: DataFrame) -> DataFrame:
    """Raw rows whose serial number is more than spaces."""
    return raw.where(trim_spaces("serial_number") != "")


def edge_rows(raw: DataFrame, latest: bool = True) -> DataFrame:
    """The raw row of each serial number's current version, or of its first one.

    One partially aggregated pass: no task sorts or holds a serial number's rows.
    """
    row = F.struct("load_timestamp", *VALUES)
    chosen = with_serial(raw).groupBy("serial_number").agg((F.max if latest else F.min)(row).alias("_row"))
    return chosen.select("serial_number", *[F.col(f"_row.{c}").alias(c) for c in [*VALUES, "load_timestamp"]])


def versions(raw: DataFrame) -> DataFrame:
    """The raw row that starts each version of each sale, with ``VERSION_COLUMNS``.

    A version starts at the first row and at every row with other values than
    the row before.  Rows are compared within each serial number's load month,
    so that one with very many rows is spread over tasks; the months are then
    put together from one summary row each.
    """
    month = F.date_trunc("month", "load_timestamp").alias("_month")
    rows = with_serial(raw).select(*SOURCE_COLUMNS, "load_timestamp", month,
                                   *[row_hash(VALUES, seed).alias(name) for seed, name in enumerate(DIGEST)])
    in_month = Window.partitionBy("serial_number", "_month").orderBy("load_timestamp", *VALUES)
    digest = F.struct(*DIGEST)
    starts = (rows.withColumn("_before", F.lag(digest).over(in_month))
              .where(F.col("_before").isNull() | (F.col("_before") != digest))
              .withColumns({"_n": F.row_number().over(in_month), "_next": F.lead("load_timestamp").over(in_month)}))

    months = starts.groupBy("serial_number", "_month").agg(
        F.min_by(digest, "_n").alias("_first"), F.max_by(digest, "_n").alias("_last"), F.count("*").alias("_starts"),
        F.min("load_timestamp").alias("_opened"), F.min(F.when(F.col("_n") == 2, F.col("load_timestamp"))).alias("_second"))
    in_order = Window.partitionBy("serial_number").orderBy("_month")
    # A month that begins with the values of the month before goes on with that month's last version.
    goes_on = F.coalesce(F.col("_first") == F.lag("_last").over(in_order), F.lit(False))
    months = months.withColumn("_goes_on", goes_on.cast("int")).withColumns({
        "_new": F.col("_starts") - F.col("_goes_on"),
        "_opened": F.when(F.col("_goes_on") == 1, F.col("_second")).otherwise(F.col("_opened"))})
    earlier, later = (in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing))
    months = months.select(
        "serial_number", "_month", "_goes_on",
        F.coalesce(F.sum("_new").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("_new").over(Window.partitionBy("serial_number")).alias("_all"),
        F.first("_opened", ignorenulls=True).over(later).alias("_later"))

    number = F.col("_n") - F.col("_goes_on") + F.col("_earlier")
    return (starts.join(months, ["serial_number", "_month"]).where(F.col("_n") > F.col("_goes_on"))
            .select(*SOURCE_COLUMNS, number.cast("int").alias("version"), F.col("load_timestamp").alias("valid_from"),
                    F.coalesce("_next", "_later").alias("valid_to"), (number == F.col("_all")).alias("is_current")))


def sale_history(raw: DataFrame) -> DataFrame:
    """Every version of each sale as a validated row, with the time it was in force.

    ``valid_to`` is when the next version was loaded, NULL for the current one.
    Loading a sale's latest row again changes nothing.
    """
    others = [c for c in SILVER_SCHEMA.names if c not in ("serial_number", "processed_timestamp")]
    return to_silver(versions(raw), keep=VERSION_COLUMNS).select("serial_number", *VERSION_COLUMNS, *others)
