"""Exact and approximate medians that stay distributed when one group is huge.

Spark's built-in ``median`` keeps every distinct value of a group in one
aggregation buffer and merges it in one task, so a group holding a large share
of the rows (a hot town, or the whole market) ends up in a single task.  The
exact median here never does that:

1. rows are counted per (group, value); the shuffle key includes the value,
   so a hot group is spread over many tasks and partial aggregation collapses
   repeats map-side;
2. the distinct values are put into order-preserving buckets (value magnitude
   plus its four leading digits), and a running count over the buckets of each
   group (a few thousand rows at most, whatever the data size) finds the one
   or two buckets that hold the middle ranks;
3. only the values of those buckets are ranked, with a running count over
   them, to pick the middle value(s).

The result is exact: the mean of the two middle values for an even count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow


def _bucket(value: Column, scale: int) -> Column:
    """Order-preserving bucket of a decimal: digit count and four leading digits, signed."""
    unscaled = (value * F.lit(10**scale)).cast("decimal(38,0)") if scale else value.cast("decimal(38,0)")
    digits = F.abs(unscaled).cast("string")
    magnitude = F.length(digits).cast("long") * F.lit(10000) + F.substring(digits, 1, 4).cast("long")
    return F.when(unscaled < 0, -magnitude).otherwise(magnitude)


def _middle_ranks() -> tuple[Column, Column]:
    """Ranks (from 1) of the two middle values of ``_count`` values; equal for an odd count."""
    return F.expr("(_count + 1) div 2"), F.expr("_count div 2 + 1")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    """Join on group keys with NULL equal to NULL (a NULL key is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[F.col(c).alias(f"_r_{c}") if c in extra else F.col(c)
                             for c in right.columns if c not in keys])
    on = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    on += [left[c] == renamed[f"_r_{c}"] for c in extra]
    out = left.join(renamed, on=on, how="inner")
    return out.drop(*[f"_r_{k}" for k in keys], *[f"_r_{c}" for c in extra])


def exact_median_from_counts(counts: DataFrame, keys: list[str], value: str, count_col: str,
                             out: str = "median", sums: list[str] | None = None) -> DataFrame:
    """Exact median per group from rows of (keys, value, count of that value), with group totals.

    ``value`` must be a decimal column without NULLs; a value may come in
    several rows, whose counts add up.  Returns the keys,
    ``out`` (the median, a decimal with one more fractional digit than the
    input), ``_count`` (rows), ``_total`` (sum of value x count), ``_min``,
    ``_max``, and the group sum of each additive column named in ``sums``.
    The totals ride along the bucket pass, so no separate aggregation or join
    is needed for them.
    """
    sums = list(sums or [])
    vtype = counts.schema[value].dataType
    if not isinstance(vtype, T.DecimalType):
        raise TypeError(f"exact median needs a decimal column, got {vtype}")
    v = F.col(value)
    n = F.col(count_col).cast("long")
    base = counts.select(*keys, v.alias("_v"), n.alias("_n"), _bucket(v, vtype.scale).alias("_b"), *sums)

    per_bucket = base.groupBy(*keys, "_b").agg(
        F.sum("_n").alias("_bn"),
        F.sum(F.col("_v") * F.col("_n")).alias("_btotal"),
        F.min("_v").alias("_bmin"),
        F.max("_v").alias("_bmax"),
        *[F.sum(c).alias(f"_b_{c}") for c in sums],
    )
    w_groups = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w_run = w_groups.orderBy("_b").rowsBetween(_UNBOUNDED, _CURRENT)
    totals = [
        F.sum("_bn").over(w_groups).alias("_count"),
        F.sum("_btotal").over(w_groups).alias("_total"),
        F.min("_bmin").over(w_groups).alias("_min"),
        F.max("_bmax").over(w_groups).alias("_max"),
        *[F.sum(f"_b_{c}").over(w_groups).alias(c) for c in sums],
    ]
    total_names = ["_count", "_total", "_min", "_max", *sums]
    ranked = per_bucket.select(*keys, "_b", "_bn", F.sum("_bn").over(w_run).alias("_hi"), *totals)
    lo, hi = F.col("_hi") - F.col("_bn"), F.col("_hi")
    k1, k2 = _middle_ranks()
    targets = ranked.where(((lo < k1) & (k1 <= hi)) | ((lo < k2) & (k2 <= hi))).select(
        *keys, "_b", lo.alias("_lo"), *total_names)

    # The one or two middle buckets of a group hold a bounded number of distinct
    # values; rank them in one window per group, whose partitioning the final
    # aggregation then reuses (no further shuffle).  Middle buckets are adjacent
    # in rank order, so ranks continue from the lower bucket's start.
    chosen = _join_on_keys(base.select(*keys, "_v", "_n", "_b"), targets, keys, ["_b"])
    w_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w_in = w_group.orderBy("_b", "_v").rowsBetween(_UNBOUNDED, _CURRENT)
    chosen = chosen.withColumn("_chi", F.min("_lo").over(w_group) + F.sum("_n").over(w_in))
    clo, chi = F.col("_chi") - F.col("_n"), F.col("_chi")
    grouped = chosen.groupBy(*keys) if keys else chosen.groupBy()
    mid = grouped.agg(
        F.max(F.when((clo < k1) & (k1 <= chi), F.col("_v"))).alias("_v1"),
        F.max(F.when((clo < k2) & (k2 <= chi), F.col("_v"))).alias("_v2"),
        *[F.first(c).alias(c) for c in total_names],
    )
    return mid.select(*keys, ((F.col("_v1") + F.col("_v2")) / F.lit(2)).alias(out), *total_names)


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of a decimal column per group (NULL values ignored; groups of only NULLs absent).

    The plan reads ``df`` twice: once for the buckets and once, with only the
    keys and the value, for the values of the middle buckets.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    return exact_median_from_counts(counts, keys, value, "_cnt", out).select(*keys, out)


def approx_median(value: Column | str, rank_error: float) -> Column:
    """An aggregate giving a value whose rank lies within ``rank_error * n`` of the middle.

    ``percentile_approx`` keeps a bounded sketch per group (partial aggregation,
    no value list), so it suits groups of any size.  Its relative rank error is
    1 / accuracy; the accuracy is set ten times tighter than the stated bound.
    """
    accuracy = max(100, int(round(10.0 / rank_error)))
    return F.percentile_approx(value, 0.5, accuracy)
