"""Order reports bound to a folder of Parquet tables: ``f(spark, data_dir, **options)``.

Options are those of the plan functions: ``segment``, ``priority``, ``n`` orders or
lines per customer, and ``limit`` customers, each where the report has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.plans import orders as plan
from pantry.sources.tables import Tables


def urgent_order_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The 100 automobile customers with the newest urgent orders: dates, top orders and lines."""
    t = Tables(spark, data_dir)
    return plan.urgent_order_report(t.customer, t.orders, t.lineitem, **options)


def urgent_order_report_full(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The report for every qualifying customer, newest first, no row limit."""
    t = Tables(spark, data_dir)
    return plan.urgent_order_report_full(t.customer, t.orders, t.lineitem, **options)


def urgent_orders_of_segment(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Orders of one priority placed by customers of one market segment."""
    t = Tables(spark, data_dir)
    return plan.urgent_orders_of_segment(t.customer, t.orders, **options)


def top_urgent_orders_per_customer(spark: SparkSession, data_dir: str, n: int = plan.DEFAULT_TOP_N,
                                   **options) -> DataFrame:
    """Each customer's n dearest orders: price descending, NULLs last, then key."""
    t = Tables(spark, data_dir)
    return plan.top_orders_per_customer(plan.urgent_orders_of_segment(t.customer, t.orders, **options), n)


def top_urgent_orders_summary(spark: SparkSession, data_dir: str, n: int = plan.DEFAULT_TOP_N,
                              **options) -> DataFrame:
    """Per customer: exact total, comma-joined keys in rank order, order count."""
    t = Tables(spark, data_dir)
    return plan.top_orders_summary(
        plan.top_orders_per_customer(plan.urgent_orders_of_segment(t.customer, t.orders, **options), n))


def last_urgent_order_date(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Latest order date per customer over all of the customer's orders."""
    t = Tables(spark, data_dir)
    return plan.last_order_date(plan.urgent_orders_of_segment(t.customer, t.orders, **options))


def top_urgent_line_items(spark: SparkSession, data_dir: str, n: int = plan.DEFAULT_TOP_N,
                          **options) -> DataFrame:
    """Per customer, the n dearest lines side by side (part, quantity, price)."""
    t = Tables(spark, data_dir)
    urgent = plan.urgent_orders_of_segment(t.customer, t.orders, **options)
    return plan.top_line_items(plan.urgent_lines(urgent, t.lineitem), n)


def urgent_orders_by_segment(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Volume of one priority's orders per market segment (NULL is a segment)."""
    t = Tables(spark, data_dir)
    return plan.urgent_orders_by_segment(t.customer, t.orders, **options)


def suppliers_holding_up_urgent_orders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Suppliers that ship last in orders of one priority, how often and for how many days."""
    t = Tables(spark, data_dir)
    return plan.suppliers_holding_up_orders(t.orders, t.lineitem, t.supplier, **options)
