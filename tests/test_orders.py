import pytest

from pantry.jobs import orders as jobs
from pantry.plans import orders as plan
from tests.oracle import check_against_sql

CASES = [
    (jobs.urgent_orders_of_segment, plan.URGENT_ORDERS_OF_SEGMENT_SQL, False),
    (jobs.top_urgent_orders_per_customer, plan.TOP_URGENT_ORDERS_PER_CUSTOMER_SQL, False),
    (jobs.top_urgent_orders_summary, plan.TOP_URGENT_ORDERS_SUMMARY_SQL, False),
    (jobs.last_urgent_order_date, plan.LAST_URGENT_ORDER_DATE_SQL, False),
    (jobs.top_urgent_line_items, plan.TOP_URGENT_LINE_ITEMS_SQL, False),
    (jobs.urgent_order_report, plan.URGENT_ORDER_REPORT_SQL, True),
    (jobs.urgent_order_report_full, plan.URGENT_ORDER_REPORT_FULL_SQL, True),
    (jobs.urgent_orders_by_segment, plan.URGENT_ORDERS_BY_SEGMENT_SQL, False),
    (jobs.suppliers_holding_up_urgent_orders, plan.SUPPLIERS_HOLDING_UP_ORDERS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql, ordered):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, ordered=ordered)


def test_report_columns(spark, small_dir):
    df = jobs.urgent_order_report(spark, small_dir)
    assert df.columns == plan.REPORT_COLUMNS
    assert df.count() > 0


def test_hand_built_cases(spark):
    # Rows made up for the test: customer 1's latest order is outside its top three,
    # one part fills two slots, customer 2's orders have no lines.
    import datetime as dt
    customer = spark.createDataFrame(
        [(1, "AUTOMOBILE"), (2, "AUTOMOBILE"), (3, "BUILDING")], "c_custkey long, c_mktsegment string")
    orders = spark.createDataFrame([
        (10, 1, 100.10, dt.datetime(2020, 1, 1), "1-URGENT"),
        (11, 1, 300.30, dt.datetime(2020, 1, 2), "1-URGENT"),
        (12, 1, 200.20, dt.datetime(2020, 1, 3), "1-URGENT"),
        (13, 1, 50.05, dt.datetime(2021, 6, 1), "1-URGENT"),
        (14, 1, None, dt.datetime(2020, 1, 1), "1-URGENT"),
        (15, 1, 999.0, dt.datetime(2022, 1, 1), "2-HIGH"),
        (20, 2, 10.0, dt.datetime(2020, 1, 1), "1-URGENT"),
        (30, 3, 10.0, dt.datetime(2020, 1, 1), "1-URGENT"),
    ], "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string")
    lineitem = spark.createDataFrame([
        (10, 7, 1.0, 500.0), (11, 7, 2.0, 500.0), (12, 8, 3.0, 100.0), (13, 9, 4.0, 50.0),
        (15, 1, 1.0, 10000.0), (30, 2, 1.0, 10000.0),
    ], "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double")
    rows = plan.urgent_order_report(customer, orders, lineitem).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.customer_key == 1
    assert r.last_order_date == dt.date(2021, 6, 1)
    assert r.order_numbers == "11,12,10"
    assert r.total_spent == pytest.approx(600.60)
    assert (r.part_1_key, r.part_1_quantity) == (7, 1.0)
    assert (r.part_2_key, r.part_2_quantity) == (7, 2.0)
    assert (r.part_3_key, r.part_3_total_spent) == (8, 100.0)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match(spark, data_root, job, sql, ordered):
    import os
    odd = os.path.join(data_root, "odd")
    check_against_sql(job(spark, odd), sql, odd, ordered=ordered)


def test_ties_and_null_prices(spark):
    import datetime as dt
    # Orders made up for the test: equal prices, NULL prices, a customer with only NULLs.
    customer = spark.createDataFrame([(1, "AUTOMOBILE"), (2, "AUTOMOBILE")], "c_custkey long, c_mktsegment string")
    t = dt.datetime(2020, 1, 1)
    orders = spark.createDataFrame([
        (30, 1, 5.0, t, "1-URGENT"), (20, 1, 5.0, t, "1-URGENT"), (10, 1, None, t, "1-URGENT"),
        (40, 1, 1.0, t, "1-URGENT"), (50, 2, None, t, "1-URGENT"), (60, 2, None, None, "1-URGENT"),
    ], "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string")
    top = plan.top_orders_per_customer(plan.urgent_orders_of_segment(customer, orders))
    ranked = sorted((r.customer_key, r.order_rank, r.order_key) for r in top.collect())
    assert ranked == [(1, 1, 20), (1, 2, 30), (1, 3, 40), (2, 1, 50), (2, 2, 60)]
    summary = {r.customer_key: r for r in plan.top_orders_summary(top).collect()}
    assert summary[1].order_numbers == "20,30,40" and summary[1].total_spent == 11.0
    assert summary[2].total_spent is None and summary[2].orders == 2
    latest = {r.customer_key: r.last_order_date for r in
              plan.last_order_date(plan.urgent_orders_of_segment(customer, orders)).collect()}
    assert latest == {1: dt.date(2020, 1, 1), 2: dt.date(2020, 1, 1)}


def test_held_up_orders_on_odd_rows(spark, data_root):
    check_against_sql(jobs.suppliers_holding_up_urgent_orders(spark, f"{data_root}/odd"),
                      plan.SUPPLIERS_HOLDING_UP_ORDERS_SQL, f"{data_root}/odd")


def test_only_a_single_last_supplier_holds_up(spark):
    # Made up: order 1 waits two days for supplier 2, order 2's suppliers finish together, order 3 has one.
    import datetime as dt
    day = lambda d, hour=0: dt.datetime(2024, 5, d, hour)
    orders = spark.createDataFrame([(k, "1-URGENT") for k in (1, 2, 3)] + [(4, "5-LOW")], "o_orderkey long, o_orderpriority string")
    lines = spark.createDataFrame([
        (1, 1, day(1)), (1, 2, day(5)), (1, 2, day(2)), (1, 9, day(3)), (2, 1, day(4, 1)), (2, 2, day(4, 9)),
        (3, 1, day(7)), (4, 1, day(9)), (4, 2, day(1)), (1, 3, None)], "l_orderkey long, l_suppkey long, l_shipdate timestamp_ntz")
    suppliers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "s_suppkey long, s_name string")
    found = plan.suppliers_holding_up_orders(orders, lines, suppliers).collect()
    assert sorted(map(tuple, found)) == [(1, "A", 3, 0, 0), (2, "B", 2, 1, 2)]
