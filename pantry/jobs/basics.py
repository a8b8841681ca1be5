"""Single-operator jobs over whole tables, each returning the operator's own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.plans import activity, places
from pantry.sources.tables import Tables


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``orders`` table read with its declared schema."""
    return Tables(spark, data_dir).orders


def normalized_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (address row, gazetteer row) pair naming the same normalized place."""
    t = Tables(spark, data_dir)
    return places.address_matches(t.customer_address, t.us_cities).select(
        "customer_id", "customer_city", "customer_state", "lat", "long")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated events that name a recipe (recipe views)."""
    return activity.dedupe_events(Tables(spark, data_dir).website_activity).where(
        F.col("recipe_id").isNotNull())


def place_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gazetteer place with a point built from its longitude and latitude."""
    point = F.when(F.col("long").isNotNull() & F.col("lat").isNotNull(), F.struct("long", "lat"))
    return Tables(spark, data_dir).us_cities.select("city_name", "state_abbr", point.alias("point"))


def order_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order priority: number of orders, and sum, least, greatest and mean price."""
    price = F.col("o_totalprice").cast("decimal(18,2)")
    return Tables(spark, data_dir).orders.groupBy("o_orderpriority").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(price).cast("double").alias("total_price"),
        F.min(price).cast("double").alias("least_price"), F.max(price).cast("double").alias("greatest_price"),
        F.avg(price).cast("double").alias("mean_price"))


PLACE_POINTS_SQL = """
SELECT city_name, state_abbr,
       CASE WHEN long IS NOT NULL AND lat IS NOT NULL THEN {'long': long, 'lat': lat} END AS point
FROM us_cities
"""

ORDER_PRICE_STATISTICS_SQL = """
SELECT o_orderpriority, count(*) AS orders, CAST(sum(p) AS DOUBLE) AS total_price,
       CAST(min(p) AS DOUBLE) AS least_price, CAST(max(p) AS DOUBLE) AS greatest_price,
       round(CAST(sum(p) AS DOUBLE) / count(p), 6) AS mean_price
FROM (SELECT o_orderpriority, CAST(o_totalprice AS DECIMAL(18, 2)) AS p FROM orders) GROUP BY o_orderpriority
"""
