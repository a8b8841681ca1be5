"""How long web events take to reach the collector, per day.

A day's figures are complete once its late events are in; the lag distribution
says when that is.  Events and arrivals are reduced to one row per event before
they are joined, and lags are counted per (day, second) before they are ranked,
so a day is ranked over its distinct lags and not over its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.time import epoch_second, event_day

PERCENTILES = {"median_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def late_event_lag(activity: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per calendar day: events, those never seen to arrive, and their lag in seconds.

    An event happened at its earliest timestamp and arrived at its earliest
    arrival.  A percentile is the smallest lag that enough events do not exceed.
    """
    happened = (activity.groupBy("event_id").agg(F.min("event_timestamp").alias("happened"))
                .where(F.col("happened").isNotNull()))
    arrived = arrivals.groupBy("event_id").agg(F.min("arrived_at").alias("arrived"))
    lags = happened.join(arrived, "event_id", "left").select(
        event_day("happened").alias("event_day"), event_day("arrived").alias("arrival_day"),
        (epoch_second("arrived") - epoch_second("happened")).alias("lag"))
    counted = lags.groupBy("event_day", "lag").agg(
        F.count("*").alias("n"), F.count_if(F.col("arrival_day") > F.col("event_day")).alias("later"))
    day = Window.partitionBy("event_day")
    known = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    ranked = (counted.withColumn("upto", F.sum("n").over(day.orderBy(F.col("lag").asc_nulls_last())))
              .withColumn("known", F.sum(known).over(day)))
    return ranked.groupBy("event_day").agg(
        F.sum("n").alias("events"), F.sum(F.when(F.col("lag").isNull(), F.col("n")).otherwise(0)).alias("no_arrival"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("known") * p, F.col("lag"))).alias(name)
          for name, p in PERCENTILES.items()],
        F.max("lag").alias("max_seconds"), F.sum("later").alias("next_day_or_later"))


LATE_EVENT_LAG_SQL = """
WITH happened AS (
  SELECT event_id, min(event_timestamp) AS h FROM website_activity GROUP BY event_id HAVING h IS NOT NULL
), arrived AS (
  SELECT event_id, min(arrived_at) AS a FROM event_arrivals GROUP BY event_id
), lags AS (
  SELECT CAST(h AS DATE) AS event_day, CAST(a AS DATE) > CAST(h AS DATE) AS later,
         CAST(epoch_us(a) // 1000000 - epoch_us(h) // 1000000 AS BIGINT) AS lag
  FROM happened LEFT JOIN arrived USING (event_id)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY lag NULLS LAST) AS place,
         count(lag) OVER (PARTITION BY event_day) AS known
  FROM lags
)
SELECT event_day, count(*) AS events, count(*) - count(lag) AS no_arrival,
       min(lag) FILTER (place * 100 >= known * 50) AS median_seconds,
       min(lag) FILTER (place * 100 >= known * 90) AS p90_seconds,
       min(lag) FILTER (place * 100 >= known * 99) AS p99_seconds,
       max(lag) AS max_seconds, count(*) FILTER (later) AS next_day_or_later
FROM placed GROUP BY event_day
"""
