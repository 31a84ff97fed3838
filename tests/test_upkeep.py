import re

import pytest
from pyspark.sql import functions as F

from deedflow.operators import changes
from deedflow.operators.gold import town_yearly_stats
from deedflow.plans import jobs, upkeep
from deedflow.plans.queries import read_raw
from deedflow.schemas import TABLE_SCHEMAS
from deedflow.sources.tables import TableStore
from tests.helpers import raw_rows, same_bag


def figures(df):
    return [tuple(r) for r in df.drop("created_at").collect()]


def sale(town, amount, year=2020, **other):
    return {"serial_number": "1", "town": town, "sale_amount": str(amount), "date_recorded": f"5/6/{year}", "assessed_value": "100", **other}


def test_towns_come_and_go_and_others_keep_their_time(spark, tmp_dir):
    old = raw_rows(spark, [sale("A", 5000), sale("B", 6000), sale("B", 6000), sale("C", 7000, sales_ratio="1e300"), sale("C", 8000, sales_ratio="0.5")])
    new = raw_rows(spark, [sale("B", 6000), sale("B", 9000, non_use_code="7"), sale("C", 8000, sales_ratio="0.5"), sale("D", 4000), sale("E", 4000, 2021)])
    store = TableStore(spark, tmp_dir, TABLE_SCHEMAS)
    start = jobs.snapshot_id(old)
    upkeep.start_town_stats(store, old, start)
    before = {r.town: r.created_at for r in store.read("town_yearly_stats").collect()}
    change_set = jobs.write_change_set(store, changes.change_feed(old, new), start)
    assert upkeep.update_town_stats(spark, store, store.read("raw_changes"), change_set)
    assert same_bag(figures(store.read("town_yearly_stats")), figures(town_yearly_stats(upkeep.to_silver(new)))) == []
    small = raw_rows(spark, [sale("E", 4100, 2021)]).select(F.lit("insert").alias("change_type"), *changes.SOURCE_COLUMNS)
    upkeep.update_town_stats(spark, store, small, jobs.write_change_set(store, small, change_set.end, "more"))
    after = {r.town: r.created_at for r in store.read("town_yearly_stats").collect()}
    assert after["B"] > before["B"] and after["D"] < after["E"]


def test_a_failed_set_leaves_the_statistics_and_can_be_applied_again(spark, tmp_dir, monkeypatch):
    old, new = raw_rows(spark, [sale("A", 5000)]), raw_rows(spark, [sale("A", 5000), sale("A", 7000)])
    store = TableStore(spark, tmp_dir, TABLE_SCHEMAS)
    start = jobs.snapshot_id(old)
    upkeep.start_town_stats(store, old, start)
    feed = changes.change_feed(old, new)
    change_set = jobs.write_change_set(store, feed, start)
    before = store.read("town_yearly_stats").collect()
    for failing in ("stats_of", "counted_sales"):
        with monkeypatch.context() as broken:
            broken.setattr(upkeep, failing, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                upkeep.update_town_stats(spark, store, feed, change_set)
        assert store.read("town_yearly_stats").collect() == before
    assert upkeep.update_town_stats(spark, store, feed, change_set)
    assert figures(store.read("town_yearly_stats")) == figures(town_yearly_stats(upkeep.to_silver(new)))
    assert not upkeep.update_town_stats(spark, store, feed, change_set)


def test_sums_are_combined_per_town_and_year_before_the_shuffle(spark):
    sales = upkeep.counted_sales(upkeep.to_silver(raw_rows(spark, [sale("A", 5000 + i, sales_ratio="0.5") for i in range(4)])))
    plan = upkeep.stats_of(sales, None)._jdf.queryExecution().executedPlan().toString()
    summed = [line for line in plan.splitlines() if re.search(r"partial_sum\(\(sales_ratio", line)]
    assert summed and all(re.search(r"keys=\[town#\d+, year#\d+\]", line) for line in summed)
