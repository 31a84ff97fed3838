import datetime as dt
import itertools
import random

from deedflow.operators import history
from deedflow.plans.queries import read_raw
from deedflow.schemas import BRONZE_SCHEMA, SOURCE_COLUMNS


def plain_versions(rows):
    """(serial, version, valid_from, valid_to, is_current, amount) by walking each serial number's sorted rows."""
    out = []
    kept = [r for r in rows if r["serial_number"] and r["serial_number"].strip(" ")]
    kept.sort(key=lambda r: r["serial_number"])
    for serial, some in itertools.groupby(kept, key=lambda r: r["serial_number"]):
        def values(r):
            return [((r[c] is not None), (r[c] or "").encode()) for c in SOURCE_COLUMNS[1:]]

        some = sorted(some, key=lambda r: (r["load_timestamp"], values(r)))
        starts = [r for i, r in enumerate(some) if not i or values(r) != values(some[i - 1])]
        for i, r in enumerate(starts):
            after = starts[i + 1]["load_timestamp"] if i + 1 < len(starts) else None
            out.append((serial, i + 1, r["load_timestamp"], after, after is None, r["sale_amount"]))
    return sorted(out)


def found_versions(raw):
    return sorted(tuple(r) for r in history.versions(raw).select(
        "serial_number", "version", "valid_from", "valid_to", "is_current", "sale_amount").collect())


def made_up(spark, seed=1):
    """Serial numbers recorded up to twelve times within three months, often with unchanged values."""
    rng, rows = random.Random(seed), []
    for i in range(150):
        for _ in range(rng.randint(1, 12)):
            loaded = dt.datetime(2020, rng.randint(1, 3), rng.choice([1, 28]))
            row = dict.fromkeys(BRONZE_SCHEMA.names) | {
                "serial_number": rng.choice([f"s{i}"] * 20 + [None, "", "  ", f" s{i}"]), "load_timestamp": loaded,
                "sale_amount": rng.choice(["5000", "6000", None, ""]), "town": rng.choice(["A", "A", None]), "source_file": str(rng.random())}
            rows.append(row)
    return rows, spark.createDataFrame([tuple(r[c] for c in BRONZE_SCHEMA.names) for r in rows], BRONZE_SCHEMA)


def test_versions_equal_plain_python(spark, sf001):
    rows, raw = made_up(spark)
    assert found_versions(raw) == plain_versions(rows)
    raw = read_raw(spark, sf001)
    assert found_versions(raw) == plain_versions([r.asDict() for r in raw.collect()])


def test_loading_latest_rows_again_changes_nothing(spark):
    _, raw = made_up(spark, 2)
    latest = history.edge_rows(raw)
    later = latest.selectExpr(*SOURCE_COLUMNS, "load_timestamp + interval 40 days load_timestamp", "'again' source_file")
    assert found_versions(raw.unionByName(later)) == found_versions(raw)


def test_edge_rows_are_first_and_current_versions(spark):
    _, raw = made_up(spark, 3)
    found = history.versions(raw)
    for latest, wanted in ((True, found.where("is_current")), (False, found.where("version = 1"))):
        a, b = history.edge_rows(raw, latest).select(*SOURCE_COLUMNS), wanted.select(*SOURCE_COLUMNS)
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 < b.count()


def test_history_columns(spark):
    _, raw = made_up(spark)
    rows = history.sale_history(raw)
    assert rows.columns[:6] == ["serial_number", "version", "valid_from", "valid_to", "is_current", "list_year"] and len(rows.columns) == 25
    assert rows.where("is_current").count() == rows.select("serial_number").distinct().count()
    assert history.sale_history(raw.limit(0)).count() == 0
