"""The versioned table store: atomic replace, append once, NULL keys rejected."""

import pytest
from pyspark.sql import types as T

from deedflow.sources.tables import TableStore, conform

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_replace_rerun_and_failure_keeps_previous(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    store.replace("t", conform(frame(spark, [("a", 1), ("b", 2)]), SCHEMA, ["k"], "t"))
    store.replace("t", conform(frame(spark, [("a", 1), ("b", 2)]), SCHEMA, ["k"], "t"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1), ("b", 2)]
    with pytest.raises(Exception):
        store.replace("t", conform(frame(spark, [("c", 3), (None, 4)]), SCHEMA, ["k"], "t"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1), ("b", 2)]
    assert store.count("t") == 2


def test_append_is_once_per_marker(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    store.replace("t", frame(spark, [("a", 1)]))
    assert store.append("t", frame(spark, [("b", 2)]), "batch-1").committed
    assert not store.append("t", frame(spark, [("b", 2)]), "batch-1").committed
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1), ("b", 2)]
    store.replace("t", frame(spark, [("z", 9)]))
    assert [tuple(r) for r in store.read("t").collect()] == [("z", 9)]


def test_lookups_after_many_appends_open_no_older_record(spark, tmp_dir, monkeypatch):
    store = TableStore(spark, tmp_dir)
    store.replace("t", frame(spark, [("a", 0)]), state=lambda: {"built": "first"})
    for i in range(1, 6):
        store.append("t", frame(spark, [("b", i)]), f"batch-{i}")
    opened, record = [], store._record
    monkeypatch.setattr(store, "_record", lambda name, commit: opened.append(commit) or record(name, commit))
    assert store.has_marker("t", "batch-1") and not store.has_marker("t", "batch-6")
    assert sorted(r.v for r in store.read("t").collect()) == list(range(6))
    assert not opened
    assert store.count("t") == 6 and store.state("t") == {"built": "first"}
    assert len(opened) == 2


def test_missing_table(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    assert not store.exists("nothing")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
