"""Refresh jobs: reruns, failures that keep the previous table, counts and change application."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedflow.operators import changes, silver
from deedflow.plans import jobs
from deedflow.plans.queries import read_raw
from deedflow.schemas import SILVER_SCHEMA
from deedflow.sources.tables import TableStore
from tests.helpers import raw_rows, same_bag

NO_TIME = [c for c in SILVER_SCHEMA.names if c != "processed_timestamp"]


def test_silver_rerun_same_rows(spark, sf001, tmp_dir):
    store = TableStore(spark, tmp_dir)
    raw = read_raw(spark, sf001)
    first = jobs.refresh_silver(spark, raw, store, run_ts=dt.datetime(2024, 1, 1))
    rows1 = store.read(jobs.VALIDATED).select(*NO_TIME).collect()
    second = jobs.refresh_silver(spark, raw, store)
    rows2 = store.read(jobs.VALIDATED).select(*NO_TIME).collect()
    assert first == second
    assert first.total_records == raw.where(F.col("serial_number").isNotNull()).count()
    assert same_bag(rows1, rows2) == []


def test_null_key_fails_and_keeps_previous_trends(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    good = raw_rows(spark, [{"serial_number": "1", "date_recorded": "04/14/2021", "town": "Avon",
                             "sale_amount": "5000", "property_type": "Condo"}])
    jobs.refresh_silver(spark, good, store)
    assert jobs.refresh_property_trends(spark, store) == 1
    bad = raw_rows(spark, [{"serial_number": "2", "date_recorded": "04/14/2021", "town": "Avon",
                            "sale_amount": "5000", "property_type": None}])
    jobs.refresh_silver(spark, bad, store)
    with pytest.raises(Exception):
        jobs.refresh_property_trends(spark, store)
    kept = store.read("property_type_trends").collect()
    assert [(r.property_type, r.total_sales) for r in kept] == [("CONDO", 1)]
    with pytest.raises(jobs.RefreshError):
        jobs.refresh_gold(spark, store)
    assert store.count("town_yearly_stats") == 1


def sale(number, town="Avon"):
    return {"serial_number": number, "date_recorded": "04/14/2021", "town": town, "sale_amount": "5000"}


def apply_snapshots(spark, store, snapshots):
    """Change sets between successive snapshots, with their feeds."""
    out = []
    for i, (a, b) in enumerate(zip(snapshots, snapshots[1:])):
        name = f"changes_{i}"
        out.append((name, jobs.write_change_set(store, changes.change_feed(a, b), jobs.snapshot_id(a), name)))
    return out


def test_year_partitioned_silver_reads_back_the_same_and_prunes(spark, sf001, tmp_dir):
    raw = read_raw(spark, sf001)
    flat, parted = TableStore(spark, tmp_dir + "/flat"), TableStore(spark, tmp_dir + "/parted")
    jobs.refresh_silver(spark, raw, flat)
    jobs.refresh_silver(spark, raw, parted, partition_by_year=True)
    a = flat.read(jobs.VALIDATED, SILVER_SCHEMA)
    b = parted.read(jobs.VALIDATED, SILVER_SCHEMA)
    assert b.columns == SILVER_SCHEMA.names
    assert same_bag(a.select(*NO_TIME).collect(), b.select(*NO_TIME).collect()) == []
    plan = b.where(F.col("sale_year") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_year" in plan
    counts = {r.table_name: r.record_count for r in jobs.counts_frame(
        spark, {"n": b.where(F.col("sale_year") == 2020).count()}).collect()}
    assert counts["n"] == a.where(F.col("sale_year") == 2020).count()


def test_command_line_apply_changes_and_stream(spark, sf001, tmp_dir, capsys):
    import json
    import os

    from deedflow.__main__ import main

    prior, current = os.path.join(sf001, "raw_sales_prior.parquet"), os.path.join(sf001, "raw_sales.parquet")
    wh = os.path.join(tmp_dir, "wh")
    store = TableStore(spark, wh)
    jobs.refresh_silver(spark, read_raw(spark, sf001, "raw_sales_prior"), store)
    assert main(["apply-changes", "--warehouse", wh, "--prior", prior, "--current", current]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["applied"] is True
    assert first["rows"] == read_raw(spark, sf001).where("serial_number IS NOT NULL").count()
    assert main(["apply-changes", "--warehouse", wh, "--prior", prior, "--current", current]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["applied"] is False

    raw_dir, sink, ckpt = (os.path.join(tmp_dir, p) for p in ("raw", "sink", "ckpt"))
    read_raw(spark, sf001).write.parquet(raw_dir)
    assert main(["stream-silver", "--raw", raw_dir, "--sink", sink, "--checkpoint", ckpt]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rows"] == first["rows"]
