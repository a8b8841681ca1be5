"""Who to warn when an ingredient is recalled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.text import clean_tag
from pantry.operators.events import SESSION_KEYS, distinct_events, is_view
from pantry.plans.places import STORE_DISTANCES_SQL, store_distances

CHECKOUT = "checkout"


def recalled_ingredient_orders(activity: DataFrame, recipes: DataFrame, customers: DataFrame, addresses: DataFrame,
                               cities: DataFrame, ingredient: str = "parsley") -> DataFrame:
    """Customers who checked out after viewing a recipe with ``ingredient`` in the same session.

    Orders carry no recipe, so a view at or before the checkout stands for it.  Views
    and checkouts are compared with the first view and the last checkout of their
    session, which needs no pairs of events.  Distances to the stores that can help
    are NULL for customers without a known place.
    """
    recalled = recipes.where(F.exists("ingredients", lambda i: F.lower(clean_tag(i)) == F.lower(F.lit(ingredient)))) \
                      .select(F.col("recipe_id").cast("string").alias("recalled"))
    ordered, viewed, at = F.col("event_name") == CHECKOUT, F.col("recalled").isNotNull(), F.col("event_timestamp")
    events = distinct_events(activity, SESSION_KEYS).dropna(subset=["user_id", "session_id", "event_timestamp"])
    steps = (events.where(ordered | is_view()).join(recalled, F.col("recipe_id") == F.col("recalled"), "left")
             .where(ordered | viewed))
    session = Window.partitionBy("user_id", "session_id")
    spans = steps.select("*", F.min(F.when(viewed, at)).over(session).alias("first_view"),
                         F.max(F.when(ordered, at)).over(session).alias("last_order"))
    hit = F.when(ordered & (at >= F.col("first_view")), F.col("event_id"))
    orders = spans.where("first_view <= last_order").groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count_distinct(hit).alias("affected_orders"), F.max(F.when(hit.isNotNull(), at)).alias("last_order_at"),
        F.count_distinct(F.when(at <= F.col("last_order"), F.col("recalled"))).alias("recipes"))
    return (customers.select("customer_id", "first_name", "last_name", "email").join(orders, "customer_id")
            .join(store_distances(addresses, cities), "customer_id", "left"))


RECALLED_INGREDIENT_ORDERS_SQL = f"""
WITH recalled AS (
  SELECT DISTINCT CAST(recipe_id AS VARCHAR) AS recipe_id
  FROM (SELECT recipe_id, unnest(ingredients) AS ingredient FROM recipe)
  WHERE lower(trim(replace(ingredient, '"', ''))) = 'parsley'
), steps AS (
  SELECT event_id, session_id, user_id, event_timestamp, details ->> '$.event' AS event,
         details ->> '$.recipe_id' AS recipe_id
  FROM (SELECT *, CASE WHEN json_valid(event_details) THEN CAST(event_details AS JSON) END AS details
        FROM website_activity)
), hits AS (
  SELECT o.user_id, o.event_id, o.event_timestamp, v.recipe_id
  FROM steps o JOIN steps v ON o.user_id = v.user_id AND o.session_id = v.session_id
                           AND v.event_timestamp <= o.event_timestamp
  WHERE o.event = 'checkout' AND v.recipe_id IN (SELECT recipe_id FROM recalled)
), orders AS (
  SELECT user_id AS customer_id, count(DISTINCT event_id) AS affected_orders, max(event_timestamp) AS last_order_at,
         count(DISTINCT recipe_id) AS recipes
  FROM hits GROUP BY user_id
)
SELECT customer_id, first_name, last_name, email, affected_orders, last_order_at, recipes,
       chicago_store_distance_miles, gary_store_distance_miles
FROM customer_data JOIN orders USING (customer_id) LEFT JOIN ({STORE_DISTANCES_SQL}) USING (customer_id)
"""
