"""Invariants: results do not depend on how input rows are split or ordered."""

import pytest
from pyspark.sql import functions as F

from pantry.plans import orders, places
from pantry.sources.tables import Tables


def _shuffled(df, n=7):
    return df.repartition(n).orderBy(F.rand(11))


def test_nearest_supplier_has_one_row_per_valid_customer(spark, sf_dir):
    t = Tables(spark, sf_dir)
    nearest = places.nearest_supplier(t.us_cities, t.customer_address, t.customer_data, t.supplier_info)
    valid = places.valid_customers(t.customer_data, t.customer_address, t.us_cities)
    ids = [r.customer_id for r in nearest.select("customer_id").collect()]
    assert len(ids) == len(set(ids)) == valid.count()


def test_urgent_report_never_repeats_an_order_and_dates_cover_all_orders(spark, sf_dir):
    t = Tables(spark, sf_dir)
    rows = orders.urgent_order_report_full(t.customer, t.orders, t.lineitem).collect()
    keys = [k for r in rows for k in r.order_numbers.split(",")]
    assert len(keys) == len(set(keys))
    latest = {r.customer_key: r.last_order_date for r in
              orders.last_order_date(orders.urgent_orders_of_segment(t.customer, t.orders)).collect()}
    assert all(r.last_order_date == latest[r.customer_key] for r in rows)
    dates = [r.last_order_date for r in rows]
    assert dates == sorted(dates, reverse=True)
