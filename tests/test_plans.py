"""Physical-plan checks: the properties the reports rely on at scale."""

import re

import pytest

from pantry.jobs import activity, approx, orders, places, preferences
from pantry.plans import search
from pantry.plans import places as places_plan
from pantry.sources.tables import Tables

BATCH_JOBS = [
    getattr(module, name)
    for module in (activity, orders, places, preferences, approx)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_pair_products_or_row_udfs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(orders.urgent_order_report(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in plan
    scan = _plan(orders.urgent_orders_of_segment(spark, small_dir))
    assert "EqualTo(o_orderpriority,1-URGENT)" in scan
    assert "EqualTo(c_mktsegment,AUTOMOBILE)" in scan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(places.nearest_supplier_count(spark, small_dir))
    assert "geo_location" not in plan


def test_area_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(places_plan.affected_area_addresses(Tables(spark, small_dir).customer_address))
    assert "In(customer_state" in plan


def test_event_dedupe_spreads_on_the_whole_tuple(spark, small_dir):
    plan = _plan(activity.dedupe_events(spark, small_dir))
    assert "hashpartitioning(session_id" in plan and "event_id" in plan


@pytest.mark.parametrize("job", [activity.daily_session_report, activity.session_kpi_summary,
                                 activity.ordered_session_funnel, activity.searches_before_first_view],
                         ids=lambda job: job.__name__)
def test_log_is_parsed_once(spark, small_dir, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("job", [orders.urgent_order_report, orders.urgent_order_report_full],
                         ids=lambda job: job.__name__)
def test_line_items_are_pruned_by_a_bloom_filter(spark, small_dir, job):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert "might_contain" in _plan(job(spark, small_dir))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_search_tasks_follow_the_number_of_matches(spark, small_dir, monkeypatch):
    t = Tables(spark, small_dir)
    before = {tuple(r) for r in search.search_recipes(t.website_activity, t.recipe).collect()}
    monkeypatch.setattr(search, "MATCHES_PER_TASK", 20)
    found = search.search_recipes(t.website_activity, t.recipe)
    dealt = re.findall(r"hashpartitioning\(recipe_id#\d+L, (\d+)\), REPARTITION_BY_NUM", _plan(found))
    assert dealt and all(int(tasks) > 8 for tasks in dealt)
    assert {tuple(r) for r in found.collect()} == before


def test_repeats_are_removed_where_the_visit_is(spark, small_dir):
    plan = _plan(activity.daily_session_report(spark, small_dir))
    shuffled = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any(re.fullmatch(r"session_id#\d+, __hour#\d+, \d+", keys) for keys in shuffled)
    assert not any("event_id" in keys for keys in shuffled)
