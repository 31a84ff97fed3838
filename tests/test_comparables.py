import datetime as dt
import math
import random
from decimal import Decimal
from statistics import median

from deedflow.operators import comparables

COLUMNS = ("serial_number string, date_recorded date, property_type string, sale_amount decimal(12,2), location string, "
           "is_valid_sale boolean, is_arms_length boolean, sale_year int")


def kilometres(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def all_pairs(sales):
    """serial -> (number, median, farthest) by comparing every sale with every other."""
    out = {}
    for serial, day, kind, _, place in sales:
        near = sorted((round(kilometres(place, other), 9), -(when.toordinal()), amount) for _, when, what, amount, other in sales
                      if kind is not None and what == kind and 1 <= (day - when).days <= 365)[:5]
        out[serial] = (len(near), float(median(a for *_, a in near)) if near else None, near[-1][0] if near else None)
    return out


def made_up(seed, n=400):
    """Sales in a crowded town, in a thin country around it, at one address, near both poles and across the date line."""
    rng, out = random.Random(seed), []
    for i in range(n):
        place = rng.choice([
            (rng.gauss(-72.6, 0.01), rng.gauss(41.7, 0.01)), (rng.uniform(-74, -71), rng.uniform(41, 42)), (-72.5, 41.5),
            (rng.uniform(-180, 180), 90 - rng.random() / 10), (rng.uniform(-180, 180), -90), (rng.choice([-180, 180]), rng.uniform(-1, 1)),
            (math.copysign(rng.uniform(179, 180), rng.random() - 0.5), rng.uniform(-1, 1))])
        day = dt.date(2010, 1, 1) + dt.timedelta(rng.randrange(900))
        out.append((f"s{i}", day, rng.choice(["CONDO", "CONDO", "LAND", "", None]), Decimal(rng.randint(20, 60) * 100), place))
    return out


def table(spark, sales):
    return spark.createDataFrame([(s, d, k, a, f"POINT ({p[0]!r} {p[1]!r})", True, True, d.year) for s, d, k, a, p in sales], COLUMNS)


def same(a, b):
    return a[:2] == b[:2] and (a[2] == b[2] or abs(a[2] - b[2]) < 1e-6)


def test_estimates_equal_all_pairs(spark, monkeypatch):
    for crowd in (1, 12):
        monkeypatch.setattr(comparables, "CROWD", crowd)
        sales = made_up(crowd)
        found = {r.serial_number: (r.comparables, r.estimated_price, r.farthest_km) for r in comparables.comparable_sales(table(spark, sales)).collect()}
        wanted = all_pairs(sales)
        assert found.keys() == wanted.keys()
        assert [(s, found[s], wanted[s]) for s in wanted if not same(found[s], wanted[s])] == []


def test_rows_without_a_place_or_not_eligible_are_left_out(spark):
    places = ["POINT (1 2)", "POINT (181 2)", "POINT (1 -91)", "POINT (1)", "", None, "POINT (NaN 2)", "1 2", " point (1 2)"]
    rows = [(str(i), dt.date(2020, 1, i + 1), "LAND", Decimal(5000), p, True, True, 2020) for i, p in enumerate(places)]
    rows += [("a", dt.date(2020, 2, 1), "LAND", Decimal(5000), places[0], False, True, 2020), ("b", dt.date(2020, 2, 1), "LAND", Decimal(5000), places[0], True, False, 2020)]
    found = comparables.comparable_sales(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [(r.serial_number, r.comparables, r.estimated_price) for r in found] == [("0", 0, None)]
    assert comparables.comparable_sales(spark.createDataFrame([], COLUMNS)).count() == 0


def test_starting_levels_are_found_without_shuffling_every_level(spark):
    """A crowd of 12 sales within metres of each other, and one far away: made up.  A cube of level 1 holds the whole globe."""
    places = [(-72.5 + i * 1e-6, 41.5) for i in range(12)] + [(10.0, 10.0)]
    spots = spark.createDataFrame([("House", 100, *place, 0) for place in places], "kind string, day int, lon double, lat double, year int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = comparables.starting_levels(spots)
        levels = {r.lon: r.level for r in found.collect()}
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert levels[10.0] == 1 and min(levels[lon] for lon, _ in places[:12]) > 10
