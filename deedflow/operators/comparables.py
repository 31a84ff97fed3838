"""Estimating a sale's market value from the nearest comparable sales of the year before it.

The nearest sales are found exactly and without pairing every sale with every
other.  Places are points on the unit sphere in space, cut into cubes, so the
date line and the poles need no special care.  Each sale starts with cubes small
enough to hold a few dozen sales and looks into the eight that surround it;
these hold every sale within half a cube's side.  Sales that find too few
neighbours there go on with cubes four times as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.operators.changes import with_bit_set
from deedflow.operators.gold import is_eligible
from deedflow.session import materialize

EARTH_KM = 6371.0
DAYS = 365
#: Cube sides are 4 / 2^level of the earth's radius: from the whole globe down to 1.5 metres.
LEVELS = list(range(25))
#: A sale starts with the smallest cube around it that holds this many sales of its kind and year.
CROWD = 12

SPOT = ["kind", "day", "lon", "lat"]
AXES = ["x", "y", "z"]
CUBES = ["x_cube", "y_cube", "z_cube"]

POINT = r"^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*\z"


def coordinates(location: Column | str) -> tuple[Column, Column]:
    """Longitude and latitude of a ``POINT (lon lat)`` text in degrees; NULL for anything else or out of range."""
    lon, lat = (F.regexp_extract(location, POINT, i).try_cast("double") for i in (1, 2))
    ok = (F.abs(lon) <= 180) & (F.abs(lat) <= 90)
    return F.when(ok, lon), F.when(ok, lat)


def half_chord_squared(a: str, b: str) -> Column:
    """Square of half the straight line between two places on the unit sphere (the haversine)."""
    lat, lon = (F.sin(F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) / 2) for c in ("lat", "lon"))
    return lat * lat + F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat")) * lon * lon


def in_space(spots: DataFrame) -> DataFrame:
    """Rows with their place on the unit sphere, each coordinate from 0 to 2."""
    lon, lat = F.radians("lon"), F.radians("lat")
    return spots.withColumns(dict(zip(AXES, [F.cos(lat) * F.cos(lon) + 1, F.cos(lat) * F.sin(lon) + 1, F.sin(lat) + 1])))


def cube(axis: str, shift: float = 0.0) -> Column:
    """Number of the cube of the row's ``level`` along one axis."""
    return F.floor(F.col(axis) * F.pow(F.lit(2.0), "level") / 4 - shift).cast("int")


def numbered(rows: DataFrame) -> DataFrame:
    """Rows with one number, ``cube``, for their kind, year, level and cube: all that has to be shuffled of these."""
    return rows.withColumn("cube", F.xxhash64("kind", "year", "level", *CUBES))


def with_cubes(spots: DataFrame) -> DataFrame:
    """Rows with the cube of their ``level`` that they lie in."""
    return numbered(spots.withColumns({c: cube(axis) for axis, c in zip(AXES, CUBES)}))


def starting_levels(spots: DataFrame) -> DataFrame:
    """For each kind, year and place the level of the smallest cube around it that holds a crowd; now and then a smaller one.

    Any level is right to start with.  Crowded cubes are looked up in two small
    filters, by the lower and the upper half of their number, so that the places
    aren't shuffled once for every level.
    """
    at = ["kind", "year", "lon", "lat"]
    places = in_space(spots.groupBy(*at).agg(F.count("*").alias("n")))
    steps = with_cubes(places.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS))))).withColumn("upper", F.shiftright("cube", 32))
    crowded = materialize(steps.groupBy("cube").agg(F.sum("n").alias("n")).where(F.col("n") >= CROWD)
                          .select("cube", F.shiftright("cube", 32).alias("upper")), "crowded-cubes")
    found = with_bit_set(with_bit_set(steps, crowded, "cube"), crowded, "upper")
    return found.groupBy(*at).agg(F.max("level").alias("level"))


def nearest_sales(sales: DataFrame, k: int) -> DataFrame:
    """Per kind, day, longitude and latitude: number, median amount and greatest distance of the ``k`` nearest earlier sales.

    ``sales``: kind, day (a number), lon, lat, amount; none of them NULL.
    Sales of one kind, day and place have the same neighbours, and no more than
    ``k`` of them are anybody's: so a place with very many sales is no burden.
    """
    same_spot = Window.partitionBy(*SPOT).orderBy("amount")
    offered = materialize(sales.select(*SPOT, "amount").withColumn("rank", F.row_number().over(same_spot)).where(F.col("rank") <= k)
                          .withColumn("year", F.floor(F.col("day") / DAYS).cast("int")), "offered-sales")
    spots = offered.where(F.col("rank") == 1).select(*SPOT, "year")
    waiting = materialize(spots.join(starting_levels(spots), ["kind", "year", "lon", "lat"], "left")
                          .select(*SPOT, "year", F.coalesce("level", F.lit(0)).alias("level")), "waiting-sales")
    finished = [waiting.select(*SPOT, F.lit(None).cast("array<decimal(12,2)>").alias("amounts"), F.lit(None).cast("double").alias("km")).limit(0)]
    while levels := sorted(row.level for row in waiting.select("level").distinct().collect()):  # at most one per level
        seeking = in_space(waiting)
        for axis, name in zip(AXES, CUBES):
            seeking = seeking.withColumn(name, F.explode(F.array(cube(axis, 0.5), cube(axis, 0.5) + 1)))
        seeking = numbered(seeking)
        # A year's sales are of use to its own sales and to those of the next year.
        held = with_cubes(in_space(offered).withColumn("level", F.explode(F.array(*map(F.lit, levels))))
                          .withColumn("year", F.explode(F.array("year", F.col("year") + 1))))
        # Most sales lie in no cube that is looked into, at most levels: they stay where they are.
        held = with_bit_set(held, seeking, "cube")
        same_cube = F.col("a.cube") == F.col("b.cube")
        earlier = (F.col("b.day") < F.col("a.day")) & (F.col("b.day") >= F.col("a.day") - DAYS)
        # Only sales within half a side are certain to be all there; the widest cubes hold everything.
        sure = (F.col("a.level") == 0) | (half_chord_squared("a", "b") < F.pow(F.lit(0.25), F.col("a.level")) * (1 - 1e-6))
        # Rounded to a micrometre, so that places equally far away count as such.
        km = F.round(2 * EARTH_KM * F.asin(F.least(F.sqrt(half_chord_squared("a", "b")), F.lit(1.0))), 9)
        # Both sides are far larger than the files they come from, which Spark would judge their size by.
        pairs = seeking.alias("a").join(held.alias("b").hint("merge"), same_cube & earlier & sure).select(
            *[F.col(f"a.{c}").alias(c) for c in SPOT], km.alias("km"), F.col("b.day").alias("sold"), F.col("b.amount").alias("amount"))
        by_distance = Window.partitionBy(*SPOT).orderBy("km", F.desc("sold"), "amount")
        nearest = (pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
                   .groupBy(*SPOT).agg(F.sort_array(F.collect_list("amount")).alias("amounts"), F.max("km").alias("km")))
        tried = materialize(waiting.join(nearest, SPOT, "left"), "tried-sales")
        enough = (F.col("level") == 0) | (F.coalesce(F.size("amounts"), F.lit(0)) == k)
        finished.append(tried.where(enough).select(*SPOT, "amounts", "km"))
        waiting = tried.where(~enough).select(*SPOT, "year", F.greatest(F.col("level") - 2, F.lit(0)).alias("level"))
    middle = [F.element_at("amounts", F.expr(f"int({at})")) for at in ("(size(amounts) + 1) div 2", "size(amounts) div 2 + 1")]
    return reduce(DataFrame.unionByName, finished).where(F.col("amounts").isNotNull()).select(
        *SPOT, F.size("amounts").alias("comparables"), ((middle[0] + middle[1]) / 2).cast("double").alias("estimated_price"),
        F.col("km").alias("farthest_km"))


def comparable_sales(silver: DataFrame, k: int = 5) -> DataFrame:
    """Estimated price of each eligible arm's-length sale with a known place, from its ``k`` nearest comparable sales.

    Comparable are sales of the same property type recorded 1 to 365 days
    before; of equally distant ones the latest come first, then the cheapest.
    ``silver`` holds one row per sale.  A sale without comparables, or without
    a property type, keeps its row with NULL estimates.
    """
    lon, lat = coordinates("location")
    sales = materialize(silver.where(is_eligible(arms_length=True)).select(
        "serial_number", "date_recorded", "property_type", "sale_amount", lon.alias("lon"), lat.alias("lat"),
        F.datediff("date_recorded", F.lit("1970-01-01").cast("date")).alias("day")).where("lon is not null"), "located-sales")
    typed = sales.where("property_type is not null").select(
        F.col("property_type").alias("kind"), "day", "lon", "lat", F.col("sale_amount").alias("amount"))
    found = nearest_sales(typed, k).withColumnRenamed("kind", "property_type")
    return sales.join(found, ["property_type", "day", "lon", "lat"], "left").select(
        "serial_number", "date_recorded", "property_type", "sale_amount",
        F.coalesce("comparables", F.lit(0)).alias("comparables"), "estimated_price", "farthest_km")
