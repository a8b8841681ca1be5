"""One row per customer combining the other reports.

Every input customer appears exactly once: each part is an aggregate keyed by
customer, left-joined onto the customer table.  All parts are hash-partitioned
on the customer key, so the joins line up without re-shuffling the customer
side for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.plans.activity import user_activity_summary
from pantry.plans.places import active_preference_counts, address_matches, nearest_supplier_all
from pantry.plans.preferences import top_preferences


def customer_profile(customers: DataFrame, addresses: DataFrame, cities: DataFrame, suppliers: DataFrame,
                     survey: DataFrame, tags: DataFrame, activity: DataFrame) -> DataFrame:
    base = customers.select("customer_id")
    valid = address_matches(addresses, cities).select("customer_id").distinct() \
        .withColumn("has_valid_address", F.lit(True))
    nearest = nearest_supplier_all(cities, addresses, customers, suppliers).select(
        "customer_id", "supplier_id", "miles_from_customer")
    first_pref = top_preferences(survey, tags, n=1).select("customer_id", "food_preference1")
    counts = active_preference_counts(survey)
    web = user_activity_summary(activity).select(
        F.col("user_id").alias("customer_id"), "sessions", "events", "last_event")
    joined = (base.join(valid, "customer_id", "left").join(nearest, "customer_id", "left")
                  .join(first_pref, "customer_id", "left").join(counts, "customer_id", "left")
                  .join(web, "customer_id", "left"))
    return joined.select(
        "customer_id", F.coalesce("has_valid_address", F.lit(False)).alias("has_valid_address"),
        "supplier_id", "miles_from_customer", "food_preference1",
        F.coalesce("food_pref_count", F.lit(0)).alias("food_pref_count"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"), F.coalesce("events", F.lit(0)).alias("events"),
        "last_event")


def _profile_sql() -> str:
    from pantry.plans.activity import _EV6
    from pantry.plans.places import _NEAREST_CTE
    from pantry.plans.preferences import _prefs_cte
    return f"""
WITH {_NEAREST_CTE}, {_prefs_cte('tag_property')}, {_EV6},
web AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS events,
               max(event_timestamp) AS last_event FROM ev WHERE user_id IS NOT NULL GROUP BY user_id),
counts AS (SELECT customer_id, count(*) AS n FROM customer_survey WHERE is_active GROUP BY customer_id)
SELECT CAST(d.customer_id AS BIGINT) AS customer_id,
       d.customer_id IN (SELECT customer_id FROM matches) AS has_valid_address,
       CAST(n.supplier_id AS BIGINT) AS supplier_id,
       CAST(round(n.distance_m / 1609) AS BIGINT) AS miles_from_customer,
       t.food_preference1, CAST(coalesce(c.n, 0) AS BIGINT) AS food_pref_count,
       CAST(coalesce(w.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(w.events, 0) AS BIGINT) AS events,
       w.last_event
FROM customer_data d
LEFT JOIN nearest n ON n.customer_id = d.customer_id
LEFT JOIN top3 t ON t.customer_id = d.customer_id
LEFT JOIN counts c ON c.customer_id = d.customer_id
LEFT JOIN web w ON w.user_id = d.customer_id
"""


CUSTOMER_PROFILE_SQL = _profile_sql()
