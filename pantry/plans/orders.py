"""Urgent-order reports over the TPC-H ``customer``, ``orders`` and ``lineitem`` tables.

The flagship report lists, for the newest customers of one market segment with
orders of one priority, the date of their latest such order, their three
dearest such orders and their three dearest order lines.  The pieces are
exposed as their own reports.

Plan notes (see ``explain``):

* Segment and priority filters reach the Parquet scans; only the columns used
  are read.
* Orders are ranked per customer with ``row_number``; the rank filter becomes a
  ``WindowGroupLimit``, so each task forwards at most n rows per customer.
* Line items are joined to the qualifying orders on the order key.  Spark's
  runtime bloom filter prunes ``lineitem`` on that key before the shuffle when
  the order side is large; when it is small the join is broadcast (AQE decides
  on measured sizes).
* The three pivots of the original report become one conditional aggregate.
* The qualifying orders feed three branches (top orders, latest date, lines);
  they are checkpointed once to the shared folder, so ``orders`` is scanned
  once rather than three times.
* Money is summed as ``decimal(18,2)`` so totals are exact to the cent
  regardless of summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.ranking import top_k, top_n_per_group
from pantry.operators.reshape import pivot_ranks
from pantry.sources.workdir import shared_dir

DEFAULT_SEGMENT = "AUTOMOBILE"
DEFAULT_PRIORITY = "1-URGENT"
DEFAULT_TOP_N = 3
DEFAULT_LIMIT = 100

_MONEY = "decimal(18,2)"


def urgent_orders_of_segment(customer: DataFrame, orders: DataFrame,
                             segment: str = DEFAULT_SEGMENT,
                             priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Orders of one priority placed by customers of one market segment.

    Both values are compared exactly.  Columns: customer_key, order_key,
    order_date (a date), total_price.
    """
    seg_customers = customer.where(F.col("c_mktsegment") == segment).select("c_custkey")
    return (orders.where(F.col("o_orderpriority") == priority)
                  .join(seg_customers, orders["o_custkey"] == seg_customers["c_custkey"], "left_semi")
                  .select(F.col("o_custkey").alias("customer_key"),
                          F.col("o_orderkey").alias("order_key"),
                          F.to_date("o_orderdate").alias("order_date"),
                          F.col("o_totalprice").alias("total_price")))


def top_orders_per_customer(urgent: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each customer's n dearest orders: price descending, NULLs last, then key."""
    ranked = top_n_per_group(urgent, "customer_key",
                             [F.col("total_price").desc_nulls_last(), F.col("order_key").asc()],
                             n, rank_col="order_rank")
    return ranked.select("customer_key", F.col("order_rank").cast("int"), "order_key", "total_price")


def top_orders_summary(top_orders: DataFrame) -> DataFrame:
    """Per customer: exact total, comma-joined keys in rank order, order count."""
    totals = top_orders.groupBy("customer_key").agg(
        F.sum(F.col("total_price").cast(_MONEY)).cast("double").alias("total_spent"),
        F.count(F.lit(1)).alias("orders"),
        F.sort_array(F.collect_list(F.struct("order_rank", F.col("order_key").cast("string").alias("k"))))
         .alias("__keys"))
    return totals.select("customer_key", "total_spent",
                         F.array_join(F.transform("__keys", lambda s: s["k"]), ",").alias("order_numbers"),
                         "orders")


def last_order_date(urgent: DataFrame) -> DataFrame:
    """Latest order date per customer over all of the customer's orders."""
    return urgent.groupBy("customer_key").agg(F.max("order_date").alias("last_order_date"))


def urgent_lines(urgent: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Every line of the given orders, attributed to the order's customer."""
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice")
    return lines.join(urgent.select("order_key", "customer_key"),
                      lines["l_orderkey"] == F.col("order_key"), "inner")


def top_line_items(lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per customer, the n dearest lines side by side (part, quantity, price)."""
    order = [F.col("l_extendedprice").desc_nulls_last(), F.col("l_partkey").asc_nulls_last(),
             F.col("l_quantity").asc_nulls_last()]
    ranked = top_n_per_group(lines, "customer_key", order, n, rank_col="line_rank")
    return pivot_ranks(ranked, "customer_key", "line_rank",
                       {"part_{n}_key": "l_partkey", "part_{n}_quantity": "l_quantity",
                        "part_{n}_total_spent": "l_extendedprice"}, n)


REPORT_COLUMNS = ["customer_key", "last_order_date", "order_numbers", "total_spent"] + [
    f"part_{i}_{m}" for i in range(1, DEFAULT_TOP_N + 1) for m in ("key", "quantity", "total_spent")]


def urgent_order_report_all(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                            segment: str = DEFAULT_SEGMENT, priority: str = DEFAULT_PRIORITY,
                            n: int = DEFAULT_TOP_N) -> DataFrame:
    """The urgent-order report for every qualifying customer, unordered.

    A customer whose qualifying orders have no lines is absent.
    """
    # Two branches read the qualifying orders (a small fraction of ``orders``)
    # from a checkpoint instead of scanning the table again.
    shared_dir(customer.sparkSession)
    plain = urgent_orders_of_segment(customer, orders, segment, priority)
    urgent = plain.checkpoint()
    summary = top_orders_summary(top_orders_per_customer(urgent, n))
    latest = last_order_date(urgent)
    # The lines join the plain plan: there the optimizer still sees the order
    # filters and can prune line items by a bloom filter of the qualifying keys.
    parts = top_line_items(urgent_lines(plain, lineitem), n)
    part_cols = [f"part_{i}_{m}" for i in range(1, n + 1) for m in ("key", "quantity", "total_spent")]
    return (summary.join(latest, "customer_key").join(parts, "customer_key")
                   .select("customer_key", "last_order_date", "order_numbers", "total_spent", *part_cols))


def _report_order():
    return [F.col("last_order_date").desc_nulls_last(), F.col("customer_key").asc()]


def urgent_order_report(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                        segment: str = DEFAULT_SEGMENT, priority: str = DEFAULT_PRIORITY,
                        n: int = DEFAULT_TOP_N, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` customers with the newest last order date, newest first."""
    return top_k(urgent_order_report_all(customer, orders, lineitem, segment, priority, n),
                 _report_order(), limit)


def urgent_order_report_full(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                             segment: str = DEFAULT_SEGMENT, priority: str = DEFAULT_PRIORITY,
                             n: int = DEFAULT_TOP_N) -> DataFrame:
    """The report for every qualifying customer, newest first, no row limit."""
    return urgent_order_report_all(customer, orders, lineitem, segment, priority, n).orderBy(*_report_order())


def urgent_orders_by_segment(customer: DataFrame, orders: DataFrame,
                             priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Volume of one priority's orders per market segment (NULL is a segment).

    Orders without a matching customer are left out.
    """
    o = orders.where(F.col("o_orderpriority") == priority).select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
    c = customer.select("c_custkey", "c_mktsegment")
    joined = o.join(c, o["o_custkey"] == c["c_custkey"], "inner")
    return joined.groupBy("c_mktsegment").agg(
        F.count_distinct("o_custkey").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("o_totalprice").cast(_MONEY)).cast("double").alias("total_price"),
        F.to_date(F.max("o_orderdate")).alias("last_order_date"))


def suppliers_holding_up_orders(orders: DataFrame, lineitem: DataFrame, supplier: DataFrame,
                                priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Per supplier: orders of one priority it ships for, how many it holds up, and for how many days.

    A supplier finishes an order on the date of its last shipment for it.  It holds the
    order up if all other suppliers of the order finish earlier; the delay counts from the
    latest of them.  Suppliers missing from ``supplier`` count among the others.

    Lines are reduced to one row per order and supplier on the shuffle of the join to the
    orders, and the window over an order needs no other.
    """
    wanted = orders.where(F.col("o_orderpriority") == priority).select("o_orderkey")
    lines = lineitem.where(F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull())
    finished = (lines.join(wanted, lines["l_orderkey"] == wanted["o_orderkey"], "left_semi")
                .groupBy("l_orderkey", "l_suppkey").agg(F.to_date(F.max("l_shipdate")).alias("day")))
    last_first = Window.partitionBy("l_orderkey").orderBy(F.col("day").desc(), "l_suppkey")
    # Only the last to finish can be late: days behind the one before it, 0 if they finish together.
    late = F.when(F.row_number().over(last_first) == 1, F.datediff("day", F.lead("day").over(last_first)))
    figures = (finished.withColumn("late", F.coalesce(late, F.lit(0)))
               .groupBy("l_suppkey").agg(F.count("*").alias("urgent_orders"),
                                         F.count_if(F.col("late") > 0).alias("orders_held_up"),
                                         F.sum("late").alias("days_held_up")))
    return (supplier.join(figures, supplier["s_suppkey"] == figures["l_suppkey"])
            .select("s_suppkey", "s_name", "urgent_orders", "orders_held_up", "days_held_up"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each report returns; tests compare the
# Spark plans with it over the same tables.
# ---------------------------------------------------------------------------

_URGENT_CTE = """
urgent AS (
  SELECT o_custkey AS customer_key, o_orderkey AS order_key,
         CAST(o_orderdate AS DATE) AS order_date, o_totalprice AS total_price
  FROM orders
  WHERE o_orderpriority = '1-URGENT'
    AND o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'AUTOMOBILE')
)"""

URGENT_ORDERS_OF_SEGMENT_SQL = f"""
WITH {_URGENT_CTE}
SELECT CAST(customer_key AS BIGINT) AS customer_key, CAST(order_key AS BIGINT) AS order_key,
       order_date, total_price
FROM urgent
"""

_TOP_ORDERS_CTE = _URGENT_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key
                               ORDER BY total_price DESC NULLS LAST, order_key) AS order_rank
  FROM urgent
),
top_orders AS (SELECT * FROM ranked WHERE order_rank <= 3)"""

TOP_URGENT_ORDERS_PER_CUSTOMER_SQL = f"""
WITH {_TOP_ORDERS_CTE}
SELECT CAST(customer_key AS BIGINT) AS customer_key, CAST(order_rank AS INTEGER) AS order_rank,
       CAST(order_key AS BIGINT) AS order_key, total_price
FROM top_orders
"""

_SUMMARY_CTE = _TOP_ORDERS_CTE + """,
summary AS (
  SELECT customer_key,
         CAST(SUM(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
         string_agg(CAST(order_key AS VARCHAR), ',' ORDER BY order_rank) AS order_numbers,
         CAST(count(*) AS BIGINT) AS orders
  FROM top_orders GROUP BY customer_key
)"""

TOP_URGENT_ORDERS_SUMMARY_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT CAST(customer_key AS BIGINT) AS customer_key, total_spent, order_numbers, orders FROM summary
"""

LAST_URGENT_ORDER_DATE_SQL = f"""
WITH {_URGENT_CTE}
SELECT CAST(customer_key AS BIGINT) AS customer_key, max(order_date) AS last_order_date
FROM urgent GROUP BY customer_key
"""

_PARTS_CTE = """
lines AS (
  SELECT u.customer_key, l.l_partkey, l.l_quantity, l.l_extendedprice,
         row_number() OVER (PARTITION BY u.customer_key
                            ORDER BY l.l_extendedprice DESC NULLS LAST,
                                     l.l_partkey ASC NULLS LAST, l.l_quantity ASC NULLS LAST) AS rn
  FROM lineitem l JOIN urgent u ON l.l_orderkey = u.order_key
),
parts AS (
  SELECT customer_key,
    CAST(max(CASE WHEN rn = 1 THEN l_partkey END) AS BIGINT) AS part_1_key,
    max(CASE WHEN rn = 1 THEN l_quantity END) AS part_1_quantity,
    max(CASE WHEN rn = 1 THEN l_extendedprice END) AS part_1_total_spent,
    CAST(max(CASE WHEN rn = 2 THEN l_partkey END) AS BIGINT) AS part_2_key,
    max(CASE WHEN rn = 2 THEN l_quantity END) AS part_2_quantity,
    max(CASE WHEN rn = 2 THEN l_extendedprice END) AS part_2_total_spent,
    CAST(max(CASE WHEN rn = 3 THEN l_partkey END) AS BIGINT) AS part_3_key,
    max(CASE WHEN rn = 3 THEN l_quantity END) AS part_3_quantity,
    max(CASE WHEN rn = 3 THEN l_extendedprice END) AS part_3_total_spent
  FROM lines WHERE rn <= 3 GROUP BY customer_key
)"""

TOP_URGENT_LINE_ITEMS_SQL = f"""
WITH {_URGENT_CTE}, {_PARTS_CTE}
SELECT CAST(customer_key AS BIGINT) AS customer_key, part_1_key, part_1_quantity, part_1_total_spent,
       part_2_key, part_2_quantity, part_2_total_spent, part_3_key, part_3_quantity, part_3_total_spent
FROM parts
"""

_REPORT_SELECT = """
SELECT CAST(s.customer_key AS BIGINT) AS customer_key, d.last_order_date, s.order_numbers, s.total_spent,
       p.part_1_key, p.part_1_quantity, p.part_1_total_spent,
       p.part_2_key, p.part_2_quantity, p.part_2_total_spent,
       p.part_3_key, p.part_3_quantity, p.part_3_total_spent
FROM summary s
JOIN (SELECT customer_key, max(order_date) AS last_order_date FROM urgent GROUP BY customer_key) d
  ON d.customer_key = s.customer_key
JOIN parts p ON p.customer_key = s.customer_key
ORDER BY d.last_order_date DESC NULLS LAST, s.customer_key"""

URGENT_ORDER_REPORT_SQL = f"WITH {_SUMMARY_CTE}, {_PARTS_CTE} {_REPORT_SELECT} LIMIT 100"

URGENT_ORDER_REPORT_FULL_SQL = f"WITH {_SUMMARY_CTE}, {_PARTS_CTE} {_REPORT_SELECT}"

URGENT_ORDERS_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment,
       CAST(count(DISTINCT o.o_custkey) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(SUM(CAST(o.o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS total_price,
       CAST(max(o.o_orderdate) AS DATE) AS last_order_date
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
WHERE o.o_orderpriority = '1-URGENT'
GROUP BY c.c_mktsegment
"""

ORDERS_SCAN_SQL = """
SELECT CAST(o_orderkey AS BIGINT) AS o_orderkey, CAST(o_custkey AS BIGINT) AS o_custkey, o_orderstatus,
       o_totalprice, o_orderdate, o_orderpriority
FROM orders
"""

SUPPLIERS_HOLDING_UP_ORDERS_SQL = """
WITH finished AS (
  SELECT l_orderkey, l_suppkey, max(CAST(l_shipdate AS DATE)) AS day
  FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    AND l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_orderpriority = '1-URGENT')
  GROUP BY l_orderkey, l_suppkey
), compared AS (
  SELECT f.l_orderkey, f.l_suppkey, f.day - max(other.day) AS ahead
  FROM finished f LEFT JOIN finished other
    ON f.l_orderkey = other.l_orderkey AND f.l_suppkey <> other.l_suppkey
  GROUP BY f.l_orderkey, f.l_suppkey, f.day
)
SELECT s_suppkey, s_name, count(*) AS urgent_orders, count(*) FILTER (ahead > 0) AS orders_held_up,
       CAST(coalesce(sum(ahead) FILTER (ahead > 0), 0) AS BIGINT) AS days_held_up
FROM compared JOIN (SELECT row_number() OVER () AS stored, * FROM supplier) ON l_suppkey = s_suppkey
GROUP BY stored, s_suppkey, s_name
"""
