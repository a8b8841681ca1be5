"""Event-log operators: field extraction, de-duplication and session grains.

The tracker delivers some events more than once, sometimes with extra JSON
keys.  Events are therefore de-duplicated *after* extracting the fields the
reports use, so copies that differ only in unused keys, key order or spacing
merge.  Two key sets are used, as the reports define them:

* ``DAILY_KEYS`` -- (event_id, session_id, event_timestamp, event_name,
  recipe_id): the daily reports, where copies differing only in user merge;
* ``SESSION_KEYS`` -- the same plus user_id: all-time session measures.

For de-duplication Spark shuffles on the session and the hour.  Events of a visit
stay together, so later per-session aggregates shrink to about a row a visit before
they are shuffled, while a session that holds a large share of all rows is still
spread over its hours (on the session alone it would land in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions.events import payload_field, payload_objects, with_fields
from pantry.functions.time import event_day, second_boundaries_between

DAILY_KEYS = ["event_id", "session_id", "event_timestamp", "event_name", "recipe_id"]
SESSION_KEYS = ["event_id", "session_id", "user_id", "event_timestamp", "event_name", "recipe_id"]

SEARCH = "search"

#: Events a task works on.  Stored events take a small part of the memory that they need in a
#: task, so tasks sized by what they read would hold ever more of a growing log.
EVENTS_PER_TASK = 500_000


def extract_event_fields(activity: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """Event columns with ``event_name`` and ``recipe_id`` from the JSON details (NULL if unparseable).

    ``further`` names more keys of the details to extract.
    """
    parsed = activity.withColumn("__payload", payload_objects("event_details", ("event", "recipe_id", *further)))
    return with_fields(parsed, ["event_id", "session_id", "user_id", "event_timestamp"],
                       payload_field("__payload", "event_details", "event").alias("event_name"),
                       payload_field("__payload", "event_details", "recipe_id").alias("recipe_id"),
                       *[payload_field("__payload", "event_details", key).alias(key) for key in further])


def event_tasks(activity: DataFrame) -> int:
    """How many tasks the events are dealt to."""
    return max(activity.sparkSession.sparkContext.defaultParallelism, -(-activity.count() // EVENTS_PER_TASK))


def distinct_events(activity: DataFrame, keys: list[str] = DAILY_KEYS, tasks: int | None = None) -> DataFrame:
    """Distinct extracted events on ``keys`` (NULL equals NULL), in ``tasks`` or :func:`event_tasks`."""
    hour = F.date_trunc("hour", "event_timestamp").alias("__hour")
    events = extract_event_fields(activity).select(*keys, hour)
    return events.repartition(tasks or event_tasks(activity), "session_id", "__hour").distinct().select(*keys)


def with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("event_day", event_day("event_timestamp"))


def is_search() -> Column:
    return F.col("event_name") == F.lit(SEARCH)


def is_view() -> Column:
    return F.col("recipe_id").isNotNull()


def day_session_grain(events: DataFrame) -> DataFrame:
    """One row per (event_day, session_id) with its span and activity counts.

    NULL day and NULL session form their own groups.  ``session_length`` is
    the number of whole-second boundaries from the first to the last event.
    """
    return (with_day(events).groupBy("event_day", "session_id")
            .agg(F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at"),
                 F.count_if(is_search()).alias("searches"), F.count_if(is_view()).alias("views"),
                 F.count(F.lit(1)).alias("events"))
            .withColumn("session_length", second_boundaries_between("first_at", "last_at")))


def merge_day_session_grain(parts: DataFrame) -> DataFrame:
    """:func:`day_session_grain` of all events, from that of separate sets of events."""
    return (parts.groupBy("event_day", "session_id")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                 *[F.sum(c).alias(c) for c in ("searches", "views", "events")])
            .withColumn("session_length", second_boundaries_between("first_at", "last_at")))


def session_grain(events: DataFrame) -> DataFrame:
    """One row per session_id over all time (NULL session is one group)."""
    return (events.groupBy("session_id")
            .agg(F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at"),
                 F.count_if(is_search()).alias("searches"), F.count_if(is_view()).alias("views"),
                 F.count(F.lit(1)).alias("events"))
            .withColumn("session_length", second_boundaries_between("first_at", "last_at")))


def exact_mean(c: str | Column, scale: int = 6) -> Column:
    """Mean of a whole-number column in decimal arithmetic, rounded half up.

    Integer sums are exact, so the result does not depend on summation order.
    Returns a ``decimal(38, scale)``; NULL when there is nothing to average.
    """
    c = F.col(c) if isinstance(c, str) else c
    mean = F.try_divide(F.sum(c).cast("decimal(38,0)"), F.count(c).cast("decimal(38,0)"))
    return F.round(mean, scale).cast(f"decimal(38,{scale})")
