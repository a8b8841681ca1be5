"""Approximate daily measures for very large event logs.

* Distinct sessions and users per day use HyperLogLog++
  (``approx_count_distinct``) with a 1% relative standard deviation, a few
  kilobytes of state per day regardless of volume.
* Session-length percentiles use ``percentile_approx`` (a Greenwald-Khanna
  style summary) with accuracy 10,000, i.e. rank error 0.01% of n.
* The most viewed recipes per day use Spark's ``approx_top_k`` sketch, which keeps
  up to 10,000 recipes per day and is exact as long as a day has fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.time import event_day
from pantry.operators.events import is_view, with_day
from pantry.plans.activity import daily_session_durations, dedupe_events

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10000
TRACKED_RECIPES = 10000
TOP_RECIPES = 10


def approx_daily_unique(activity: DataFrame, column: str, name: str) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per calendar day."""
    return (activity.where(F.col("event_timestamp").isNotNull())
                    .groupBy(event_day("event_timestamp").alias("event_day"))
                    .agg(F.approx_count_distinct(column, HLL_RSD).cast("double").alias(name)))


def approx_session_length_quantiles(activity: DataFrame) -> DataFrame:
    """Per day: session count, and approximate median, p90 and p99 length."""
    d = daily_session_durations(activity).where(
        F.col("event_day").isNotNull() & F.col("session_id").isNotNull() & F.col("session_length").isNotNull())
    q = F.percentile_approx("session_length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (d.groupBy("event_day").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
             .select("event_day", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                     F.col("q")[2].alias("p99")))


def approx_top_recipes_per_day(activity: DataFrame) -> DataFrame:
    """Up to ten heavy-hitter recipes per day with estimated view counts."""
    views = with_day(dedupe_events(activity).where(is_view() & F.col("event_timestamp").isNotNull()))
    sketch = F.expr(f"approx_top_k(recipe_id, {TOP_RECIPES}, {TRACKED_RECIPES})")
    # Equal counts are ranked by id, so the order does not depend on the sketch.
    ranked = F.sort_array(F.transform("top", lambda x: F.struct((-x["count"]).alias("n"), x["item"].alias("id"))))
    top = views.groupBy("event_day").agg(sketch.alias("top")).select("event_day", F.posexplode(ranked))
    return top.select("event_day", (F.col("pos") + 1).alias("rank_in_day"), F.col("col.id").alias("recipe_id"),
                      (-F.col("col.n")).cast("double").alias("est_views"))


#: Buckets of a day's user summary as a power of two: 0.8% standard error, 16 KB a day at most.
SUMMARY_BUCKETS = 14


def summarise_daily_users(activity: DataFrame) -> DataFrame:
    """Per day with events: a mergeable summary of its signed-in users, NULL if there were none."""
    return (activity.where("event_timestamp IS NOT NULL").groupBy(event_day("event_timestamp").alias("event_day"))
            .agg(F.hll_sketch_agg("user_id", SUMMARY_BUCKETS).alias("users"), F.count("user_id").alias("signed_in"))
            .select("event_day", F.when(F.col("signed_in") > 0, F.col("users")).alias("users")))


def distinct_users(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """One row: estimated distinct users from ``first_day`` to ``last_day``, from stored summaries alone."""
    users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    kept = summaries.where(F.col("event_day").between(F.lit(first_day), F.lit(last_day)) & F.col("users").isNotNull())
    return kept.agg(F.count("*").alias("days"), users.alias("users")).select(
        F.when(F.col("days") > 0, F.col("users")).otherwise(0).cast("double").alias("approx_users"))


def approx_trailing_active_users(summaries: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per day: estimated distinct users of the last 7 and 28 days, from :func:`summarise_daily_users`."""
    longest = max(ranges)
    ahead = summaries.select("users", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"),
                             F.date_add("event_day", F.col("age")).alias("event_day")).where("users IS NOT NULL")
    within = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("users"))))
    found = ahead.groupBy("event_day").agg(
        *[F.when(F.count_if(F.col("age") < days) > 0, within(days)).cast("double").alias(f"approx_users_{days}") for days in ranges])
    return summaries.select("event_day").join(found, "event_day", "left").fillna(0.0)
