"""Which published town statistics changed between two snapshots of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.gold import eligible, town_yearly_stats

#: Compared figures: short name and column of the town statistics.
FIGURES = {"sales": "total_sales", "volume": "total_volume", "avg_price": "avg_sale_price", "median_price": "median_sale_price"}


def touched_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Towns and years whose eligible sale amounts differ, told by their number and a sum of hashes.

    Amounts are summed with a sign for their side, so equal ones cancel out
    before the shuffle and each group comes to a few numbers.
    """
    def signed(silver: DataFrame, sign: int) -> DataFrame:
        digest = F.xxhash64("sale_amount").cast("decimal(20,0)")
        return eligible(silver, arms_length=True).select("town", "sale_year", F.lit(sign).alias("n"), (digest * sign).alias("h"))

    sums = signed(before, -1).unionByName(signed(after, 1)).groupBy("town", "sale_year").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return sums.where("n <> 0 or h <> 0").select("town", "sale_year")


def town_stats_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per town and year whose published figures differ, with both sides' figures.

    ``before`` and ``after`` are validated rows.  Only groups that the
    difference touches are computed anew.  A group that only one side has is
    'added' or 'withdrawn', and the other side's figures are NULL.
    """
    touched = touched_groups(before, after)

    def side(silver: DataFrame, name: str) -> DataFrame:
        stats = town_yearly_stats(silver.join(touched, ["town", "sale_year"], "left_semi"))
        return stats.select("town", "year", *[F.col(c).alias(f"{figure}_{name}") for figure, c in FIGURES.items()])

    both = side(before, "before").join(side(after, "after"), ["town", "year"], "full")
    same = F.lit(True)
    for figure in FIGURES:
        same = same & F.col(f"{figure}_before").eqNullSafe(F.col(f"{figure}_after"))
    change = (F.when(F.col("sales_before").isNull(), "added").when(F.col("sales_after").isNull(), "withdrawn").otherwise("revised"))
    return both.where(~same).select(
        "town", "year", change.alias("change"), *[f"{figure}_{name}" for figure in FIGURES for name in ("before", "after")])
