"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the mix to
its target.  A document's number of copies is the Poisson quantile of a hash of
its id, so it is the same in every run and needs no shared random state; the
copies are then dealt out in a global random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.tables import read_table
from deedflow.session import materialize


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the columns and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events, as far as a double can tell them from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    # Logarithms keep exp(-rate) from vanishing for large rates.
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7,
                     size: float = 1.0) -> DataFrame:
    """One row per source with the mean number of copies of its documents.

    ``weights`` are target shares of the mix's characters, any positive scale;
    sources not named get none.  Without weights a source's target is its own
    share to the power ``flatten``, which raises small sources.  ``size`` is
    the mix's expected size as a multiple of the input.  Rows without a source
    form a source of their own.
    """
    chars = (docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars")))
    if weights is None:
        target = F.pow(F.col("chars").cast("double"), F.lit(flatten))
    else:
        named = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        target = F.coalesce(F.create_map(*named)[F.col("source")], F.lit(0.0)) if named else F.lit(0.0)
    rows = chars.withColumn("target", F.when(F.col("chars") > 0, target).otherwise(0.0))
    total = rows.agg(F.sum("chars").alias("all_chars"), F.sum("target").alias("all_targets"))
    rate = F.when(F.col("target") > 0, size * F.col("target") / F.col("all_targets") * F.col("all_chars") / F.col("chars"))
    return rows.crossJoin(total).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))  # one row of totals


def mix(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """All columns of the documents with a ``copy`` number, in a global random order.

    A document's copies follow a Poisson distribution with its source's rate;
    it may have none.  Rows with equal ids have equal numbers of copies; for
    rows without an id their text decides.  An empty table gives an empty mix.
    """
    own = F.coalesce("doc_id", F.xxhash64("text"))
    steps = materialize(rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps")), "rates")
    copies = F.size(F.filter("_steps", lambda step: step <= uniform(seed, own)))
    named = docs.join(steps, docs["source"].eqNullSafe(steps["_source"]))  # a row per source: broadcast while small
    dealt = named.where(copies > 0).select(docs["*"], F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), own, "copy")
    return dealt.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` mixed so that small sources weigh more than their size."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, repetition_rates(docs))
