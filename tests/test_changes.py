"""Snapshot comparison: bag laws and hand-built cases."""

from collections import Counter

from pyspark.sql import functions as F

from deedflow.operators import changes
from deedflow.plans import jobs
from deedflow.plans.queries import read_raw
from deedflow.schemas import SOURCE_COLUMNS
from tests.helpers import raw_rows


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_hand_built_feed(spark):
    old = raw_rows(spark, [{"serial_number": "a"}, {"serial_number": "a"}, {"serial_number": "b"},
                           {"serial_number": None, "town": "x"}])
    new = raw_rows(spark, [{"serial_number": "a"}, {"serial_number": "c"}, {"serial_number": None, "town": "x"}])
    feed = changes.change_feed(old, new)
    got = Counter((r.change_type, r.serial_number) for r in feed.collect())
    assert got == Counter({("delete", "a"): 1, ("delete", "b"): 1, ("insert", "c"): 1})
    keys = {r.serial_number: (r.change_type, r.old_rows, r.new_rows) for r in changes.changed_keys(old, new).collect()}
    assert keys == {"a": ("changed", 2, 1), "b": ("removed", 1, 0), "c": ("added", 0, 1)}


def test_value_that_moves_to_an_empty_column_is_a_change(spark):
    old = raw_rows(spark, [{"serial_number": "a", "assessor_remarks": "x", "opm_remarks": None}])
    new = raw_rows(spark, [{"serial_number": "a", "assessor_remarks": None, "opm_remarks": "x"}])
    feed = changes.change_feed(old, new).collect()
    assert {(r.change_type, r.assessor_remarks, r.opm_remarks) for r in feed} == {("delete", "x", None), ("insert", None, "x")}
    assert [r.change_type for r in changes.changed_keys(old, new).collect()] == ["changed"]
    assert jobs.snapshot_id(old) != jobs.snapshot_id(new)


def test_unchanged_rows_are_not_shuffled_with_their_text(spark, sf001):
    keys = changes.changed_keys(read_raw(spark, sf001, "raw_sales_prior"), read_raw(spark, sf001))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert all("remarks" not in line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line)


def test_rows_that_share_a_key_with_removals_stay(spark):
    current = spark.createDataFrame([("s", "a", 1), ("s", "b", 2), ("s", "b", 3), ("t", "a", 4)], "k string, v string, ts int")
    removals = spark.createDataFrame([("s", "b"), ("t", "z")], "k string, v string")
    got = sorted(tuple(r) for r in changes.remove_rows(current, removals, ["k", "v"], "k").collect())
    assert got == [("s", "a", 1), ("s", "b", 3), ("t", "a", 4)]


def test_old_minus_deletes_plus_inserts_is_new(spark, sf001):
    old, new = read_raw(spark, sf001, "raw_sales_prior"), read_raw(spark, sf001)
    feed = changes.change_feed(old, new).cache()
    o = bag(old.select(*SOURCE_COLUMNS).collect())
    n = bag(new.select(*SOURCE_COLUMNS).collect())
    deletes = bag(feed.where(F.col("change_type") == "delete").select(*SOURCE_COLUMNS).collect())
    inserts = bag(feed.where(F.col("change_type") == "insert").select(*SOURCE_COLUMNS).collect())
    assert not (deletes - o)
    assert (o - deletes) + inserts == n


def test_remove_rows_keeps_other_columns(spark):
    cur = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("y", 4), (None, 5)], "k string, ts int")
    rem = spark.createDataFrame([("x",), ("x",), (None,), ("z",)], "k string")
    got = sorted(tuple(r) for r in changes.remove_rows(cur, rem, ["k"], "k").collect())
    assert got == [("x", 3), ("y", 4)]


def test_replicate_small_and_huge_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25_001), ("d", 1)], "k string, n long")
    got = Counter(r.k for r in changes.replicate(df, "n", chunk=1000).collect())
    assert got == Counter({"a": 3, "c": 25_001, "d": 1})
    assert changes.replicate(df, "n", chunk=1000).columns == ["k"]


def test_feed_with_a_heavily_repeated_row(spark):
    # Made-up snapshots: one row copied many times appears in the new snapshot only.
    old = raw_rows(spark, [{"serial_number": "a"}])
    hot = spark.range(30_000).select(F.lit("h").alias("serial_number"))
    new = raw_rows(spark, [{"serial_number": "a"}]).unionByName(
        hot.select(*[F.col("serial_number") if c == "serial_number" else F.lit(None).cast("string").alias(c)
                     for c in SOURCE_COLUMNS], F.lit(None).cast("timestamp").alias("load_timestamp"),
                   F.lit("f.csv").alias("source_file")))
    feed = changes.change_feed(old, new)
    assert Counter((r.change_type, r.serial_number) for r in feed.collect()) == Counter({("insert", "h"): 30_000})


def test_random_bags_match_counter_arithmetic(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    cell = st.sampled_from([None, "", "a", "b"])
    row = st.tuples(st.sampled_from([None, "1", "2", "3"]), cell, cell)

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, max_size=12), st.lists(row, max_size=12))
    def check(old_rows, new_rows):
        def frame(rows):
            return raw_rows(spark, [{"serial_number": s, "town": t, "address": a} for s, t, a in rows])

        old, new = Counter(old_rows), Counter(new_rows)
        feed = changes.change_feed(frame(old_rows), frame(new_rows)).collect()
        got_ins = Counter((r.serial_number, r.town, r.address) for r in feed if r.change_type == "insert")
        got_del = Counter((r.serial_number, r.town, r.address) for r in feed if r.change_type == "delete")
        assert got_ins == new - old and got_del == old - new

        keys = {r.serial_number: (r.change_type, r.old_rows, r.new_rows)
                for r in changes.changed_keys(frame(old_rows), frame(new_rows)).collect()}
        expected = {}
        for s in {r[0] for r in old_rows + new_rows if r[0] is not None}:
            o = Counter(r for r in old_rows if r[0] == s)
            n = Counter(r for r in new_rows if r[0] == s)
            if o != n:
                a, b = sum(o.values()), sum(n.values())
                expected[s] = ("added" if a == 0 else "removed" if b == 0 else "changed", a, b)
        assert keys == expected

    check()


def test_remove_rows_is_bag_difference(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    key = st.sampled_from([None, "x", "y", "z"])

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.tuples(key, st.integers(0, 3)), max_size=12), st.lists(key, max_size=8))
    def check(current, removals):
        cur = spark.createDataFrame(current, "k string, ts int")
        rem = spark.createDataFrame([(k,) for k in removals], "k string")
        got = [tuple(r) for r in changes.remove_rows(cur, rem, ["k"], "k").collect()]
        assert Counter(k for k, _ in got) == Counter(k for k, _ in current) - Counter(removals)
        assert not (Counter(got) - Counter(current))

    check()


def test_rows_are_fetched_by_a_bounded_filter_without_a_shuffle(spark):
    """However many rows differ, unchanged rows must not be shuffled with their text to find them."""
    rows = spark.range(20_000).withColumn("hash", F.xxhash64("id"))
    wanted = rows.where("id % 10 = 0 or id < 100")
    found = {r.id for r in changes.with_bit_set(rows, wanted.select("hash"), "hash").collect()}
    assert {r.id for r in wanted.collect()} <= found and len(found) < 2200
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        old, new = raw_rows(spark, [{"town": "A"}, {"town": "B"}]), raw_rows(spark, [{"town": "B"}, {"town": "B"}])
        feed = changes.change_feed(old, new)
        assert sorted((r.change_type, r.town) for r in feed.collect()) == [("delete", "A"), ("insert", "B")]
        plan = feed._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
