"""Validated sales to the four market tables.

Each table reads the validated rows directly with its own population filter:
town statistics keep arm's-length sales only, the other tables do not, and
the headline metrics use validity alone (two of them use every row).

Money is kept in decimals until the end.  Means are exact sums divided by
counts; means and medians are rounded half up to cents only when stored, and
growth rates and the index use the unrounded means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.operators.median import approx_median, exact_median, exact_median_from_counts
from deedflow.operators.silver import run_time
from deedflow.schemas import MONEY, VOLUME

BASE_YEAR = 2001

ELIGIBLE_COLUMNS = [
    "serial_number", "town", "property_type", "residential_type", "sale_year", "sale_quarter",
    "sale_month", "sale_amount", "assessed_value", "sales_ratio", "is_arms_length",
]


def is_eligible(arms_length: bool = False) -> Column:
    """Whether a validated row feeds the market tables: valid, a positive stored amount, a known year."""
    cond = (F.col("is_valid_sale") & F.col("sale_amount").isNotNull()
            & (F.col("sale_amount") > 0) & F.col("sale_year").isNotNull())
    return cond & F.col("is_arms_length") if arms_length else cond


def eligible(silver: DataFrame, arms_length: bool = False) -> DataFrame:
    """The rows that feed the market tables, with the columns these need."""
    return silver.where(is_eligible(arms_length)).select(*ELIGIBLE_COLUMNS)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of cents-scale money: total / count, NULL for an empty group.

    The total is narrowed to decimal(24,2) first.  Spark then keeps 16
    fractional digits in the quotient (a wider operand would leave only 6), so
    rounding the result to cents equals rounding the exact mean for any group
    below 10^14 rows; with 6 digits a mean such as 3000.0049995 would round up.
    """
    return F.try_divide(total.cast("decimal(24,2)"), count)


def cents(c: Column) -> Column:
    """Round half up to cents and store as money."""
    return F.round(c, 2).cast(MONEY)


def pct_change(now: Column, before: Column) -> Column:
    """Percent change against an earlier value; NULL unless the earlier value is positive."""
    return F.when(before > 0, (now - before) / before * F.lit(100.0))


def _amount_counts(rows: DataFrame, keys: list[Column], extra_aggs: list[Column]) -> DataFrame:
    """Rows counted per (group, sale amount), with extra partial sums.

    Everything later (counts, sums, min, max, the median) derives from these
    pre-aggregated rows, keyed by group and amount, which spreads a hot group
    over many tasks.
    """
    return rows.groupBy(*keys, F.col("sale_amount")).agg(F.count(F.lit(1)).alias("_n"), *extra_aggs)


def town_yearly_stats(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per town and sale year over eligible arm's-length sales."""
    rows = eligible(silver, arms_length=True)
    pre = _amount_counts(
        rows, [F.col("town"), F.col("sale_year").alias("year")],
        [F.sum("assessed_value").alias("_sa"), F.count("assessed_value").alias("_ca"),
         F.sum("sales_ratio").alias("_sr"), F.count("sales_ratio").alias("_cr")])
    return town_stats_from_amounts(pre, run_ts)


def town_stats_from_amounts(amounts: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Town statistics from sales counted per town, year and amount.

    ``_n``: sales; ``_sa``, ``_ca``, ``_sr``, ``_cr``: sum and number of their assessments and ratios.
    """
    out = exact_median_from_counts(amounts, ["town", "year"], "sale_amount", "_n", "_median",
                                   sums=["_sa", "_ca", "_sr", "_cr"])
    return town_stats_from_totals(out, run_ts)


def town_stats_from_totals(totals: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Town statistics from the median, sums and counts of each town and year."""
    return totals.select(
        "town",
        F.col("year").cast("int").alias("year"),
        F.col("_count").cast("long").alias("total_sales"),
        F.col("_total").cast(VOLUME).alias("total_volume"),
        cents(exact_mean(F.col("_total"), F.col("_count"))).alias("avg_sale_price"),
        cents(F.col("_median")).alias("median_sale_price"),
        F.col("_min").cast(MONEY).alias("min_sale_price"),
        F.col("_max").cast(MONEY).alias("max_sale_price"),
        cents(exact_mean(F.col("_sa"), F.col("_ca"))).alias("avg_assessed_value"),
        F.try_divide(F.col("_sr"), F.col("_cr")).cast("double").alias("avg_sales_ratio"),
        run_time(run_ts).alias("created_at"),
    )


def town_yearly_median_approx(silver: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate median price per town and year with a bounded sketch per group."""
    rows = eligible(silver, arms_length=True)
    return rows.groupBy("town", F.col("sale_year").alias("year")).agg(
        F.count(F.lit(1)).alias("total_sales"),
        approx_median("sale_amount", rank_error).alias("approx_median_sale_price"),
    ).select("town", F.col("year").cast("int").alias("year"), "total_sales",
             F.col("approx_median_sale_price").cast(MONEY).alias("approx_median_sale_price"))


QUARTER_KEYS = ["property_type", "residential_type", "year", "quarter"]


def quarterly_stats(silver: DataFrame, keep_mean: bool = False) -> DataFrame:
    """Per property type, residential type (NULL read as 'N/A'), year and quarter."""
    rows = eligible(silver)
    pre = _amount_counts(
        rows,
        [F.col("property_type"), F.coalesce(F.col("residential_type"), F.lit("N/A")).alias("residential_type"),
         F.col("sale_year").alias("year"), F.col("sale_quarter").alias("quarter")],
        [])
    out = exact_median_from_counts(pre, QUARTER_KEYS, "sale_amount", "_n", "_median")
    mean = exact_mean(F.col("_total"), F.col("_count"))
    cols = [
        "property_type", "residential_type",
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        F.col("_count").cast("long").alias("total_sales"),
        cents(mean).alias("avg_price"),
        cents(F.col("_median")).alias("median_price"),
    ]
    if keep_mean:
        cols.append(mean.cast("double").alias("_mean"))
    return out.select(*cols)


def property_type_trends(silver: DataFrame, run_ts: dt.datetime | None = None,
                         lag: str = "rows", growth: bool = True) -> DataFrame:
    """Quarterly statistics with growth of the mean price against a year earlier.

    ``lag='rows'`` compares with the row four rows earlier in the series;
    ``lag='calendar'`` with the same quarter of the previous year.
    ``growth=False`` leaves growth NULL.
    """
    q = quarterly_stats(silver, keep_mean=True)
    series = Window.partitionBy("property_type", "residential_type")
    if lag == "rows":
        before = F.lag("_mean", 4).over(series.orderBy("year", "quarter"))
    elif lag == "calendar":
        order = F.col("year") * 4 + F.col("quarter")
        before = F.max("_mean").over(series.orderBy(order).rangeBetween(-4, -4))
    else:
        raise ValueError(f"lag must be 'rows' or 'calendar', not {lag!r}")
    g = pct_change(F.col("_mean"), before) if growth else F.lit(None)
    return q.select(
        *QUARTER_KEYS, "total_sales", "avg_price", "median_price",
        g.cast("double").alias("price_growth_yoy"),
        run_time(run_ts).alias("created_at"),
    )


def monthly_avg(silver: DataFrame, keep_mean: bool = False) -> DataFrame:
    """Per sale year, month and property type: mean price and number of eligible sales."""
    rows = eligible(silver)
    m = rows.groupBy(F.col("sale_year").alias("year"), F.col("sale_month").alias("month"),
                     "property_type").agg(
        F.sum("sale_amount").alias("_vol"), F.count(F.lit(1)).alias("sales_volume"))
    mean = exact_mean(F.col("_vol"), F.col("sales_volume"))
    cols = [F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
            "property_type", cents(mean).alias("avg_price"),
            F.col("sales_volume").cast("long").alias("sales_volume")]
    if keep_mean:
        cols.append(mean.cast("double").alias("_mean"))
    return m.select(*cols)


def base_price(monthly: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Per property type: the plain mean of its base-year monthly means (months weigh the same)."""
    return (monthly.where((F.col("year") == base_year) & F.col("property_type").isNotNull())
            .groupBy("property_type").agg(F.avg("_mean").alias("base_price")))


def monthly_price_index(silver: DataFrame, run_ts: dt.datetime | None = None,
                        base_year: int = BASE_YEAR, lag: str = "rows") -> DataFrame:
    """Monthly mean price as an index (base year = 100) with month and year changes.

    The base price is computed over the same window partition as the changes
    (one shuffle by property type on the small monthly table), not by joining
    the monthly table back to itself.  ``lag='rows'`` compares with 1 and 12
    rows earlier; ``lag='calendar'`` with the previous month and the same month
    a year earlier.
    """
    m = monthly_avg(silver, keep_mean=True)
    series = Window.partitionBy("property_type")
    in_base = (F.col("year") == base_year) & F.col("property_type").isNotNull()
    base = F.avg(F.when(in_base, F.col("_mean"))).over(series)
    indexed = m.withColumn("price_index", F.when(base > 0, F.col("_mean") / base * F.lit(100.0)))
    if lag == "rows":
        ordered = series.orderBy("year", "month")
        prev_m = F.lag("price_index", 1).over(ordered)
        prev_y = F.lag("price_index", 12).over(ordered)
    elif lag == "calendar":
        ordered = series.orderBy(F.col("year") * 12 + F.col("month"))
        prev_m = F.max("price_index").over(ordered.rangeBetween(-1, -1))
        prev_y = F.max("price_index").over(ordered.rangeBetween(-12, -12))
    else:
        raise ValueError(f"lag must be 'rows' or 'calendar', not {lag!r}")
    i = F.col("price_index")
    return indexed.select(
        "year", "month", "property_type", "avg_price", "sales_volume",
        i.cast("double").alias("price_index"),
        pct_change(i, prev_m).cast("double").alias("mom_change"),
        pct_change(i, prev_y).cast("double").alias("yoy_change"),
        run_time(run_ts).alias("created_at"),
    )


def rebase(monthly: DataFrame, base: DataFrame, key: str = "property_type") -> DataFrame:
    """Join monthly means to base prices (left join: a type without a base keeps its rows)."""
    return monthly.join(base, on=key, how="left").withColumn(
        "price_index", F.when(F.col("base_price") > 0, F.col("_mean") / F.col("base_price") * F.lit(100.0)))


METRIC_NAMES = ["total_sales", "total_volume_billions", "avg_sale_price", "median_sale_price",
                "total_towns", "date_range"]


def market_metrics(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Six headline metrics as (metric_name, metric_value JSON text, metric_date).

    Four use valid rows; ``total_towns`` and ``date_range`` use every row.  One
    aggregation pass computes five metrics; the median comes from the
    distributed exact median (no single task holds the market's amounts).
    """
    valid = F.col("is_valid_sale")
    amount = F.col("sale_amount")
    agg = silver.agg(
        F.count(F.when(valid, F.lit(1))).alias("total_sales"),
        F.sum(F.when(valid, amount)).alias("_vol"),
        F.count(F.when(valid, amount)).alias("_n"),
        F.count_distinct("town").alias("total_towns"),
        F.min("date_recorded").alias("_earliest"),
        F.max("date_recorded").alias("_latest"),
    )
    date_range = F.to_json(F.struct(
        F.date_format("_earliest", "yyyy-MM-dd").alias("earliest"),
        F.date_format("_latest", "yyyy-MM-dd").alias("latest")))
    def metric(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("metric_name"), value.alias("metric_value"))

    five = agg.select(F.inline(F.array(
        metric("total_sales", F.col("total_sales").cast("string")),
        metric("total_volume_billions", F.round(F.col("_vol") / F.lit(10**9), 2).cast("string")),
        metric("avg_sale_price",
               F.round(exact_mean(F.col("_vol"), F.col("_n")), 0).cast("decimal(38,0)").cast("string")),
        metric("total_towns", F.col("total_towns").cast("string")),
        metric("date_range", date_range),
    )))
    med = exact_median(silver.where(valid).select("sale_amount"), [], "sale_amount", "_median")
    median_row = med.select(F.lit("median_sale_price").alias("metric_name"),
                            F.col("_median").cast("string").alias("metric_value"))
    day = F.to_date(run_time(run_ts)) if run_ts is not None else F.current_date()
    return five.unionByName(median_row).select("metric_name", "metric_value", day.alias("metric_date"))


def market_median_approx(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Market-wide approximate median of valid stored amounts, with the exact count."""
    rows = silver.where(F.col("is_valid_sale") & F.col("sale_amount").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("valid_amounts"),
        approx_median("sale_amount", rank_error).cast(MONEY).alias("approx_median_sale_price"),
    )


def top_towns_by_price(town_stats: DataFrame, year: int = 2023, k: int = 10) -> DataFrame:
    """Towns with the highest stored mean price in one year (ties: town ascending)."""
    return (town_stats.where(F.col("year") == year)
            .orderBy(F.col("avg_sale_price").desc(), F.col("town").asc_nulls_last())
            .limit(k)
            .select("town", "year", "total_sales", "avg_sale_price", "median_sale_price"))
