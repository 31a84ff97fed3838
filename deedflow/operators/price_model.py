"""A quarterly price index that doesn't move when merely other towns or property types are sold.

The logarithm of a sale's price is an effect of its quarter plus one of its
cell (town and property type).  Least squares ties the cell effects to the
quarter effects, which leaves one equation per quarter; their coefficients are
sums over cells that Spark computes.  The equations are as many as there are
calendar quarters with sales, however large the table, and are solved directly.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.gold import BASE_YEAR, eligible

INDEX_SCHEMA = "year int, quarter int, sales bigint, price_index double"


def quarter_equations(silver: DataFrame) -> tuple[dict[int, tuple[int, float]], dict[tuple[int, int], float]]:
    """Per quarter (year * 4 + quarter - 1) its sales and what its prices exceed their cells' means by, and the weights of shared cells.

    Sales are first summed per cell and quarter, so a town with very many sales
    is combined before the shuffle and a cell has at most one row per quarter.
    """
    quarter = (F.col("sale_year") * 4 + F.col("sale_quarter") - 1).alias("q")
    sums = eligible(silver).groupBy("town", "property_type", quarter).agg(
        F.count("*").alias("n"), F.sum(F.log(F.col("sale_amount").cast("double"))).alias("logs"))
    cells = sums.groupBy("town", "property_type").agg(
        F.collect_list(F.struct("q", "n", "logs")).alias("quarters"), F.sum("n").alias("all"), F.sum("logs").alias("all_logs"))
    own = cells.select(F.explode("quarters").alias("a"), "quarters", "all", "all_logs")
    totals = own.groupBy("a.q").agg(
        F.sum("a.n").alias("n"), F.sum(F.col("a.logs") - F.col("a.n") * F.col("all_logs") / F.col("all")).alias("excess"))
    shared = own.select("a", F.explode("quarters").alias("b"), "all").groupBy(F.col("a.q").alias("a"), F.col("b.q").alias("b")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("all")).alias("weight"))
    return {r.q: (r.n, r.excess) for r in totals.collect()}, {(r.a, r.b): r.weight for r in shared.collect()}


def linked_quarters(base: int, weights: dict[tuple[int, int], float]) -> list[int]:
    """Quarters that a chain of shared cells ties to the base."""
    neighbours = {}
    for a, b in weights:
        neighbours.setdefault(a, []).append(b)
    found, waiting = {base}, [base]
    while waiting:
        new = set(neighbours[waiting.pop()]) - found
        found |= new
        waiting.extend(new)
    return sorted(found)


def mix_adjusted_price_index(silver: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """One row per quarter with eligible sales; the earliest quarter of ``base_year`` with sales is 100.

    The index is NULL for quarters that no chain of shared cells ties to the
    base, and for all when the base year has no sales.
    """
    totals, weights = quarter_equations(silver)
    base = min((q for q in totals if q // 4 == base_year), default=None)
    effects = {}
    if base is not None:
        linked = linked_quarters(base, weights)
        free = [q for q in linked if q != base]
        left = np.array([[(a == b) * totals[a][0] - weights.get((a, b), 0.0) for b in free] for a in free]).reshape(len(free), len(free))
        effects = dict(zip(free, np.linalg.solve(left, np.array([totals[q][1] for q in free])))) | {base: 0.0}
    rows = [(q // 4, q % 4 + 1, n, 100 * math.exp(effects[q]) if q in effects else None) for q, (n, _) in sorted(totals.items())]
    return silver.sparkSession.createDataFrame(rows, INDEX_SCHEMA)
