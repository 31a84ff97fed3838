"""Market studies against plain Python, on real tables and on small made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from deedflow.operators import completeness, price_model, ratio_study, revisions
from deedflow.operators.gold import eligible, town_yearly_stats
from deedflow.operators.silver import to_silver
from deedflow.plans import studies
from deedflow.plans.queries import read_raw, validated
from tests.helpers import same_bag

SALES = ("town string, property_type string, residential_type string, sale_year int, sale_quarter int, sale_month int, serial_number string, "
         "sale_amount decimal(12,2), assessed_value decimal(12,2), sales_ratio double, is_valid_sale boolean, is_arms_length boolean")


def sales(spark, rows):
    """Validated rows from (town, type, year, quarter, amount, assessed)."""
    return spark.createDataFrame([(t, p, None, y, q, 1, "s", Decimal(a), Decimal(v), None, True, True) for t, p, y, q, a, v in rows], SALES)


def dense_index(rows):
    """Least squares with one column per quarter and cell, for quarters tied to the base."""
    quarters = sorted({(r[2], r[3]) for r in rows})
    base = next((q for q in quarters if q[0] == 2001), None)
    cells, linked = defaultdict(set), {base}
    for t, p, y, q, *_ in rows:
        cells[t, p].add((y, q))
    for _ in quarters:
        linked |= {q for some in cells.values() if some & linked for q in some}
    used = [r for r in rows if (r[2], r[3]) in linked]
    names = {x: i for i, x in enumerate(sorted(linked - {base, None}) + sorted({(r[0], str(r[1]), 0) for r in used}))}
    matrix = np.zeros((len(used), len(names)))
    for i, (t, p, y, q, *_) in enumerate(used):
        matrix[i, names[t, str(p), 0]] = 1
        if (y, q) != base:
            matrix[i, names[y, q]] = 1
    effect = np.linalg.lstsq(matrix, np.log([float(r[4]) for r in used]), rcond=None)[0] if used else []
    return [(y, q, sum((r[2], r[3]) == (y, q) for r in rows),
             None if base is None or (y, q) not in linked else 100.0 if (y, q) == base else 100 * math.exp(effect[names[y, q]])) for y, q in quarters]


def test_price_index_equals_dense_solution(spark, sf001):
    rng = random.Random(5)
    rows = [(rng.choice("ABCDE"), rng.choice(["X", "", None]), rng.randint(2001, 2004), rng.randint(1, 4), rng.randint(2000, 9000), 1) for _ in range(300)]
    alone = [("Z", "X", 2009, 1, 5000, 1), ("Z", "X", 2009, 2, 6000, 1)]  # tied to each other only
    for some in (rows + alone, [r for r in rows if r[2] > 2001], []):
        assert same_bag([tuple(r) for r in price_model.mix_adjusted_price_index(sales(spark, some)).collect()], dense_index(some)) == []
    raised = [(*r[:4], r[4] * (7 if r[0] == "A" else 1), 1) for r in rows]
    before, after = (price_model.mix_adjusted_price_index(sales(spark, some)).collect() for some in (rows, raised))
    assert same_bag([tuple(r) for r in before], [tuple(r) for r in after]) == []
    real = [(r.town, r.property_type, r.sale_year, r.sale_quarter, r.sale_amount) for r in eligible(validated(spark, sf001)).collect()]
    assert same_bag([tuple(r) for r in studies.mix_adjusted_price_index(spark, sf001).collect()], dense_index(real), 1e-7) == []


def plain_study(rows):
    groups = defaultdict(list)
    for town, year, amount, assessed in rows:
        if assessed is not None and assessed > 0:
            groups[town, year].append((float(assessed) / float(amount), amount, assessed))
    out = []
    for (town, year), some in groups.items():
        low, high = np.quantile([r[0] for r in some], [0.25, 0.75])
        kept = [r for r in some if low - 3 * (high - low) <= r[0] <= high + 3 * (high - low)]
        ratios = [r[0] for r in kept]
        middle = median(ratios)
        out.append((town, year, len(kept), len(some) - len(kept), middle, sum(abs(r - middle) for r in ratios) / len(kept) / middle * 100,
                    sum(ratios) / len(kept) / float(sum(r[2] for r in kept) / sum(r[1] for r in kept))))
    return out


def test_ratio_study_equals_plain_python(spark, sf001):
    real = [(r.town, r.sale_year, r.sale_amount, r.assessed_value) for r in eligible(validated(spark, sf001), arms_length=True).collect()]
    found = [tuple(r) for r in studies.town_ratio_study(spark, sf001).collect()]
    assert same_bag(found, plain_study(real)) == [] and any(r[3] for r in found)


def test_ratio_study_laws(spark):
    rng = random.Random(6)
    equal = [("A", "X", 2001, 1, a, a // 2) for a in range(2000, 4000, 100)]
    mixed = [("B", "X", 2001, 1, rng.randint(2000, 9000), rng.randint(1, 30000)) for _ in range(200)]
    found = {r.town: r for r in ratio_study.town_ratio_study(sales(spark, equal + mixed)).collect()}
    assert tuple(found["A"])[2:6] == (20, 0, 0.5, 0.0)
    doubled = ratio_study.town_ratio_study(sales(spark, [(*r[:5], r[5] * 2) for r in mixed])).first()
    assert same_bag([tuple(doubled)], [("B", 2001, found["B"].sales, found["B"].outliers, found["B"].median_ratio * 2, *found["B"][5:])]) == []
    assert ratio_study.town_ratio_study(sales(spark, [])).count() == 0


def test_revisions_equal_two_full_builds(spark, sf001):
    before, after = to_silver(read_raw(spark, sf001, "raw_sales_prior")), validated(spark, sf001)
    sides = []
    for silver in (before, after):
        sides.append({(r.town, r.year): (r.total_sales, r.total_volume, r.avg_sale_price, r.median_sale_price) for r in town_yearly_stats(silver).collect()})
    wanted = []
    for key in sides[0].keys() | sides[1].keys():
        a, b = (side.get(key) for side in sides)
        if a != b:
            change = "added" if a is None else "withdrawn" if b is None else "revised"
            wanted.append((*key, change, *[x for pair in zip(a or [None] * 4, b or [None] * 4) for x in pair]))
    found = [tuple(r) for r in revisions.town_stats_revisions(before, after).collect()]
    assert same_bag(found, wanted) == [] and {r[2] for r in found} >= {"revised"}
    other = {"added": "withdrawn", "withdrawn": "added", "revised": "revised"}
    swapped = [(*r[:2], other[r[2]], r[4], r[3], r[6], r[5], r[8], r[7], r[10], r[9]) for r in revisions.town_stats_revisions(after, before).collect()]
    assert same_bag(found, swapped) == []
    assert revisions.town_stats_revisions(after, after).count() == 0


def plain_completeness(rows):
    """(month, loaded month) pairs, both as month numbers."""
    rows = [(m, at) for m, at in rows if at >= m]
    latest, months = max(at for _, at in rows), sorted({m for m, _ in rows})
    out = []
    for month in months:
        expected = arrived = sum(m == month for m, _ in rows)
        for d in range(latest - month, latest - months[0]):
            old = [at - m for m, at in rows if latest - m > d]
            if any(delay <= d for delay in old):
                expected *= sum(delay <= d + 1 for delay in old) / sum(delay <= d for delay in old)
        out.append((dt.date(month // 12, month % 12 + 1, 1), arrived, expected, arrived / expected))
    return out


@pytest.mark.parametrize("late", [0, 1, 6])
def test_completeness_equals_plain_python(spark, late):
    rng = random.Random(late)
    pairs = [(m := 24120 + rng.randrange(20), min(m + rng.choice([-1, 0, 0, *range(late + 1)]) * (late > 0), 24140)) for _ in range(200)]
    rows = [(dt.date(m // 12, m % 12 + 1, 5), dt.datetime(at // 12, at % 12 + 1, 6)) for m, at in pairs]
    found = completeness.reporting_completeness(spark.createDataFrame(rows, "date_recorded date, load_timestamp timestamp"))
    assert same_bag([tuple(r) for r in found.collect()], plain_completeness(pairs)) == []
    if not late:
        assert {r.completeness for r in found.collect()} == {1.0}


def test_completeness_of_real_and_empty_tables(spark, sf001):
    rows = studies.reporting_completeness(spark, sf001).collect()
    assert len(rows) > 100 and all(0 < r.completeness <= 1 for r in rows)
    assert completeness.reporting_completeness(spark.createDataFrame([], "date_recorded date, load_timestamp timestamp")).count() == 0
