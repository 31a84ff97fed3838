"""Assessment ratio study: how high, how uniform and how fair assessments are against sale prices.

All quantiles are exact, and no task holds a whole group: ratios are counted
per value, counts are summed in fine logarithmic steps, and only the values of
the steps that hold a wanted rank are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.operators.gold import eligible
from deedflow.session import materialize

#: Steps in which values are summed, for each doubling of the value.
STEPS = 4096


def quantiles_from_counts(counts: DataFrame, keys: list[str], value: str, n: str, at: dict[str, float]) -> DataFrame:
    """Quantiles per group, interpolated linearly between ranks (the lowest is 0, the highest 1).

    ``counts`` has a row per group and value with the number of times it occurs
    in ``n``.  Values are positive, keys not NULL.  ``at`` names the quantiles.
    """
    step = F.floor(F.log2(value) * STEPS)
    values = counts.select(*keys, F.col(value).alias("_v"), F.col(n).alias("_n"), step.alias("_step"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (values.groupBy(*keys, "_step").agg(F.sum("_n").alias("_n"))
             .select(*keys, "_step", (F.sum("_n").over(so_far) - F.col("_n")).alias("_before"), F.col("_n").alias("_in"), F.sum("_n").over(group).alias("_all")))
    ranks, parts = {}, {}
    for name, p in at.items():
        place = (F.col("_all") - 1) * F.lit(float(p))
        parts[name] = place - F.floor(place)
        ranks[name] = (F.floor(place) + 1, F.least(F.floor(place) + 2, F.col("_all")))
    wanted = F.array(*[r for pair in ranks.values() for r in pair])
    holding = steps.where(F.exists(wanted, lambda r: (r > F.col("_before")) & (r <= F.col("_before") + F.col("_in"))))
    in_step = Window.partitionBy(*keys, "_step").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.join(holding.drop("_in"), [*keys, "_step"]).withColumn("_to", F.col("_before") + F.sum("_n").over(in_step))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank <= F.col("_to")) & (rank > F.col("_to") - F.col("_n")), F.col("_v")))

    found = ranked.groupBy(*keys, "_all").agg(
        *[value_at(rank).alias(f"_{name}_{i}") for name, pair in ranks.items() for i, rank in enumerate(pair)])
    return found.select(*keys, *[
        (F.col(f"_{name}_0") + (F.col(f"_{name}_1") - F.col(f"_{name}_0")) * part).alias(name) for name, part in parts.items()])


def town_ratio_study(silver: DataFrame, far: float = 3.0) -> DataFrame:
    """Per town and year, over eligible arm's-length sales with a positive assessment.

    Ratios of assessment to price that lie more than ``far`` interquartile
    ranges outside the quartiles are counted in ``outliers`` and set aside.
    ``dispersion`` is the mean distance from the median ratio in percent of it;
    ``price_related_differential`` is above 1 where cheap property is assessed
    higher.
    """
    keys = ["town", "year"]
    rows = eligible(silver, arms_length=True).where("assessed_value > 0").select(
        "town", F.col("sale_year").alias("year"), "assessed_value", "sale_amount",
        (F.col("assessed_value").cast("double") / F.col("sale_amount").cast("double")).alias("ratio"))
    counts = materialize(rows.groupBy(*keys, "ratio").agg(
        F.count("*").alias("n"), F.sum("assessed_value").alias("assessed"), F.sum("sale_amount").alias("paid")), "ratio-counts")
    quartiles = quantiles_from_counts(counts, keys, "ratio", "n", {"low": 0.25, "high": 0.75})
    reach = far * (F.col("high") - F.col("low"))
    judged = materialize(counts.join(quartiles, keys).select(
        *counts.columns, F.col("ratio").between(F.col("low") - reach, F.col("high") + reach).alias("kept")), "judged-ratios")
    medians = quantiles_from_counts(judged.where("kept"), keys, "ratio", "n", {"median_ratio": 0.5})

    def kept_sum(value: Column) -> Column:
        return F.sum(F.when(F.col("kept"), value))

    n, ratio, median = F.col("n"), F.col("ratio"), F.col("median_ratio")
    sums = judged.join(medians, keys).groupBy(*keys, "median_ratio").agg(
        kept_sum(n).alias("sales"), F.sum(F.when(F.col("kept"), 0).otherwise(n)).alias("outliers"),
        kept_sum(F.abs(ratio - median) * n).alias("apart"), kept_sum(ratio * n).alias("ratios"),
        kept_sum(F.col("assessed")).cast("double").alias("assessed"), kept_sum(F.col("paid")).cast("double").alias("paid"))
    return sums.select(
        "town", "year", "sales", "outliers", "median_ratio", (F.col("apart") / F.col("sales") / median * 100).alias("dispersion"),
        (F.col("ratios") / F.col("sales") / (F.col("assessed") / F.col("paid"))).alias("price_related_differential"))
