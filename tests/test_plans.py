"""Physical plans: no Python evaluation anywhere, narrow scans, filters at the scan."""

import re

import pytest

from deedflow.plans import queries as q

READ_ONLY = [
    "require_key", "parse_list_year", "parse_sale_date", "standardize_text", "parse_money", "price_per_ratio",
    "flag_valid_sale", "flag_arms_length", "quality_score", "quality_tier", "invalid_reason", "eligible_sales",
    "town_yearly_median_approx", "property_type_trends", "property_type_trends_calendar", "monthly_avg_price",
    "base_year_price", "monthly_price_index", "monthly_price_index_calendar", "market_median_approx",
    "quality_summary", "quality_distribution", "invalid_reason_counts", "top_towns_by_volume",
    "property_type_distribution", "bronze_top_towns", "load_counts", "key_audit", "bronze_change_feed",
    "bronze_changed_sales", "rebase_price_index",
]


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_raw_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(q.bronze_top_towns(spark, sf001))
    assert read_schemas(plan) == ["town:string"]
    plan = plan_text(q.monthly_avg_price(spark, sf001))
    cols = {c.split(":")[0] for c in read_schemas(plan)[0].split(",")}
    assert cols == {"serial_number", "date_recorded", "town", "sale_amount", "property_type"}


def test_eligibility_filters_reach_the_scan(spark, sf001):
    plan = plan_text(q.monthly_avg_price(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and "IsNotNull(sale_amount)" in pushed[0] and "IsNotNull(serial_number)" in pushed[0]


def test_top_k_is_planned_as_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(q.top_towns_by_volume(spark, sf001))
