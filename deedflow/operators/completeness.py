"""How complete each month's sales are so far, judged by how late the sales of earlier months arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.session import materialize


def month_number(c: str) -> Column:
    """Months since year 0."""
    return F.year(c) * 12 + F.month(c) - 1


def reporting_completeness(sales: DataFrame) -> DataFrame:
    """One row per month of sale: sales ``arrived`` so far, ``expected`` in the end, and their ratio.

    ``sales``: date_recorded and load_timestamp, once per sale; sales loaded in
    a month before their own are left out.  From one month of delay to the next,
    a month is expected to grow as all months did that are old enough to tell.
    After the first aggregation everything is counted in calendar months.
    """
    counts = materialize(
        sales.select(month_number("date_recorded").alias("month"), month_number("load_timestamp").alias("loaded"))
        .where("loaded >= month").groupBy("month", "loaded").agg(F.count("*").alias("n")), "arrivals")
    ends = counts.agg(F.max("loaded").alias("latest"), F.min("month").alias("earliest")).select("latest", (F.col("latest") - F.col("earliest")).alias("oldest"))
    aged = counts.crossJoin(F.broadcast(ends)).select(  # one row
        "month", "n", "oldest", (F.col("loaded") - F.col("month")).alias("delay"), (F.col("latest") - F.col("month")).alias("age"))

    # growth(d) sets sales with a delay up to d + 1 against those up to d, over months older than d:
    # a sale counts from its delay on (one month earlier in the first sum) until its month's age.
    def event(d: Column, after: Column, before: Column) -> Column:
        return F.struct(d.cast("int").alias("d"), after.alias("after"), before.alias("before"))

    n, none = F.col("n"), F.lit(0).cast("long")
    sooner = F.greatest(F.col("delay") - 1, F.lit(0))
    events = aged.where("delay < age or delay = age and age > 0").select(F.inline(F.array(
        event(sooner, n, none), event(F.col("delay"), none, n), event(F.col("age"), -n, -n))))
    days = ends.select(F.explode(F.sequence(F.lit(0), "oldest")).alias("d"), F.lit(0).cast("long").alias("after"), F.lit(0).cast("long").alias("before"))
    up_to = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rates = (events.unionByName(days).groupBy("d").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
             .select("d", F.sum("after").over(up_to).alias("after"), F.sum("before").over(up_to).alias("before")))
    growth = F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)
    rest = Window.orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = (rates.crossJoin(F.broadcast(ends)).where("d < oldest")
               .select(F.col("d").alias("age"), F.product(growth).over(rest).alias("factor")))

    months = aged.groupBy("month", "age").agg(F.sum("n").alias("arrived")).join(factors, "age", "left")
    expected = F.col("arrived") * F.coalesce("factor", F.lit(1.0))
    return months.select(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "arrived",
                         expected.alias("expected"), (F.col("arrived") / expected).alias("completeness"))
