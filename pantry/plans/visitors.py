"""What visitors search for, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.time import event_day
from pantry.operators.events import DAILY_KEYS, extract_event_fields, is_search, is_view


def search_term_outcomes(activity: DataFrame) -> DataFrame:
    """Per search term: searches, sessions, and searches whose next step was a recipe view.

    Terms are compared in lower case with single spaces.  A search led to a view if a
    recipe was viewed at the first later moment at which its session searched or
    viewed; without a session or a time it never did.  Searches and views are counted
    per moment first, then each session is read once from its end backwards.
    """
    term = F.trim(F.regexp_replace(F.lower("query"), " +", " "))
    steps = (extract_event_fields(activity, ("query",)).select(*DAILY_KEYS, "query").distinct()
             .where(is_search() | is_view())
             .groupBy("session_id", "event_timestamp", F.when(is_search(), term).alias("term"))
             .agg(F.count_if(is_search()).alias("searches"), F.max(is_view()).alias("viewed")))
    placed = F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
    # Rows without a session or time have nothing to follow them; they are spread out.
    following = steps.withColumn("__lone", F.when(~placed, F.xxhash64("event_timestamp", "term"))).withColumn(
        "__next", F.expr("""min(struct(event_timestamp, NOT viewed AS other)) OVER (
            PARTITION BY session_id, __lone ORDER BY event_timestamp DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"""))
    led = F.coalesce(placed & ~F.col("__next.other"), F.lit(False))
    return (following.where(F.col("term") != "").groupBy("term", "session_id")
            .agg(F.sum("searches").alias("searches"), F.sum(F.when(led, F.col("searches")).otherwise(0)).alias("led"))
            .groupBy("term").agg(F.sum("searches").alias("searches"), F.count("session_id").alias("sessions"),
                                 F.sum("led").alias("led_to_view")))


def weekly_user_retention(activity: DataFrame) -> DataFrame:
    """Per week in which users first came: how many of them were active in each later week.

    Weeks start on Monday.  The log is reduced to one row per user and week before
    users are followed through time.
    """
    weeks = (activity.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
             .select("user_id", F.trunc(event_day("event_timestamp"), "week").alias("week")).distinct())
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = (cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count("*").alias("active_users")))
    # All users of a cohort are active in its first week, so its size is the largest count.
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", size.alias("cohort_users"), "active_users")


SEARCH_TERM_OUTCOMES_SQL = """
WITH steps AS (
  SELECT DISTINCT event_id, session_id, event_timestamp, details ->> '$.event' AS event,
         details ->> '$.recipe_id' AS recipe_id, details ->> '$.query' AS query
  FROM (SELECT *, CASE WHEN json_valid(event_details) THEN CAST(event_details AS JSON) END AS details
        FROM website_activity)
), moments AS (
  SELECT session_id, event_timestamp, count(recipe_id) > 0 AS viewed FROM steps
  WHERE (event = 'search' OR recipe_id IS NOT NULL) AND session_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY ALL
), followed AS (
  SELECT session_id, event_timestamp,
         lead(viewed) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS led
  FROM moments
), searches AS (
  SELECT trim(regexp_replace(lower(query), ' +', ' ', 'g')) AS term, session_id, led
  FROM steps LEFT JOIN followed USING (session_id, event_timestamp) WHERE event = 'search'
)
SELECT term, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(*) FILTER (led) AS led_to_view
FROM searches WHERE term <> '' GROUP BY term
"""

WEEKLY_USER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week
  FROM website_activity WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), firsts AS (
  SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""
