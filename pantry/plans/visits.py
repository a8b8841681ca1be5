"""Sessions as visits: how many at once, what is viewed together, and what leads to checkout."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.time import event_day
from pantry.operators.events import distinct_events
from pantry.plans.activity import _EV5

CHECKOUT = "checkout"
#: Names of the common start and end of all paths; event names can't be NULL there.
START, END = "start", "end"


def peak_open_sessions(activity: DataFrame) -> DataFrame:
    """Per day with new sessions: how many were open, the most at one moment, and when first.

    Starts and ends are summed by moment, minute and day.  What is open at a moment is
    what was open before its day, its minute and itself, so every running sum is short
    and no task sees all sessions.
    """
    sessions = (activity.where("session_id IS NOT NULL AND event_timestamp IS NOT NULL").groupBy("session_id")
                .agg(F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at")))
    moments = (sessions.select(F.explode(F.array(F.struct(F.col("first_at").alias("at"), F.lit(1).alias("starts")),
                                                 F.struct(F.col("last_at").alias("at"), F.lit(0).alias("starts")))).alias("m"))
               .select("m.*").groupBy("at").agg(F.sum("starts").alias("starts"), F.sum(1 - F.col("starts")).alias("ends"))
               .withColumns({"event_day": event_day("at"), "minute": F.hour("at") * 60 + F.minute("at")}))
    minutes = moments.groupBy("event_day", "minute").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    days = minutes.groupBy("event_day").agg(F.sum("starts").alias("day_starts"), F.sum("ends").alias("day_ends"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda change, window: F.coalesce(F.sum(change).over(before(window)), F.lit(0))
    days = days.withColumn("carried", earlier(F.col("day_starts") - F.col("day_ends"), Window.orderBy("event_day")))
    change = F.col("starts") - F.col("ends")
    minutes = (minutes.withColumn("earlier", earlier(change, Window.partitionBy("event_day").orderBy("minute")))
               .select("event_day", "minute", "earlier"))
    in_minute = Window.partitionBy("event_day", "minute").orderBy("at")
    highest = (moments.withColumn("since", earlier(change, in_minute)).join(minutes, ["event_day", "minute"])
               .where("starts > 0").groupBy("event_day")
               .agg(F.min(F.struct((-(F.col("earlier") + F.col("since") + F.col("starts"))).alias("less"), "at")).alias("top")))
    peak = F.col("carried") - F.col("top.less")
    at_midnight = F.col("top.less") >= 0
    return days.join(highest, "event_day").select(
        "event_day", (F.col("carried") + F.col("day_starts")).alias("open_sessions"),
        F.when(at_midnight, F.col("carried")).otherwise(peak).alias("peak_sessions"),
        F.when(at_midnight, F.col("event_day").cast("timestamp_ntz")).otherwise(F.col("top.at")).alias("peak_at"))


def recipes_viewed_together(activity: DataFrame, least: int = 2, share: float = 0.001) -> DataFrame:
    """Pairs of recipes viewed in at least ``least`` sessions and ``share`` of all viewing sessions.

    Only recipes that are as frequent themselves are paired.  There are never more of
    them than the mean number of recipes a session views, divided by ``share``, so one
    endless session adds a bounded number of pairs.
    """
    views = (distinct_events(activity).where("session_id IS NOT NULL AND recipe_id IS NOT NULL")
             .select("session_id", "recipe_id").distinct())
    total = views.agg(F.count_distinct("session_id")).first()[0]
    needed = F.lit(max(float(least), share * total))
    single = views.groupBy("recipe_id").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= needed)
    frequent = views.join(single, "recipe_id")
    side = lambda name: frequent.select("session_id", F.col("recipe_id").alias(f"recipe_{name}"),
                                        F.col("sessions").alias(f"sessions_{name}"))
    pairs = (side("a").join(side("b"), "session_id").where("recipe_a < recipe_b")
             .groupBy("recipe_a", "recipe_b", "sessions_a", "sessions_b").agg(F.count("*").alias("sessions"))
             .where(F.col("sessions") >= needed))
    lift = F.col("sessions").cast("double") * total / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return pairs.select("recipe_a", "recipe_b", "sessions", "sessions_a", "sessions_b", lift.alias("lift"))


def checkout_steps(activity: DataFrame) -> DataFrame:
    """How often each event is followed by each other one on the way to the first checkout.

    Columns: step and next_step, structs of a kind (start, event, end) and the event's name.
    """
    events = distinct_events(activity).where(
        "session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL")
    in_order = Window.partitionBy("session_id").orderBy("event_timestamp", "event_id", "event_name")
    bought = F.count_if(F.col("event_name") == CHECKOUT).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    named = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    name, following = F.col("event_name"), F.lead("event_name").over(in_order)
    steps = events.select(name, bought.alias("bought"), F.row_number().over(in_order).alias("place"),
                          F.when(following.isNotNull(), named("event", following))
                          .otherwise(named(END, F.lit(None).cast("string"))).alias("following")).where("bought = 0")
    first = F.when(F.col("place") == 1, F.struct(named(START, F.lit(None).cast("string")).alias("step"),
                                                 named("event", name).alias("next_step")))
    later = F.when(name != CHECKOUT, F.struct(named("event", name).alias("step"), F.col("following").alias("next_step")))
    return (steps.select(F.explode(F.array_compact(F.array(first, later))).alias("move")).select("move.*")
            .groupBy("step", "next_step").agg(F.count("*").alias("times")))


def checkout_step_effects(activity: DataFrame) -> DataFrame:
    """Per event name: visits, chance of a later checkout, and checkouts lost without it.

    Next steps depend on the present one only.  Their counts, one row a pair of names,
    are solved as one small system: with v(i, j) visits to j expected from i, a name j is
    ever reached from the start with v(start, j) / v(j, j), and what its checkouts add to
    the start's chance is lost when it leads nowhere.
    """
    moves = [(tuple(r.step), tuple(r.next_step), r.times) for r in checkout_steps(activity).collect()]
    names = sorted({step for step, _, _ in moves}, key=lambda s: (s[0] != START, s[1] or ""))
    place = {step: i for i, step in enumerate(names)}
    between, checkout = np.zeros((len(names), len(names))), np.zeros(len(names))
    times = np.zeros(len(names))
    for step, following, n in moves:
        times[place[step]] += n
        if following == ("event", CHECKOUT):
            checkout[place[step]] += n
        elif following[0] == "event":
            between[place[step], place[following]] += n
    spark = activity.sparkSession
    schema = "event_name string, visits bigint, checkout_chance double, removal_effect double"
    if not names:
        return spark.createDataFrame([], schema)
    visits = np.linalg.inv(np.eye(len(names)) - between / times[:, None])
    chance = visits @ (checkout / times)
    lost = visits[0] / np.diag(visits) * chance / chance[0] if chance[0] else [None] * len(names)
    return spark.createDataFrame([(name, int(times[i]), float(chance[i]), None if lost[i] is None else float(lost[i]))
                                  for (kind, name), i in place.items() if kind != START], schema)


PEAK_OPEN_SESSIONS_SQL = """
WITH sessions AS (
  SELECT min(event_timestamp) AS a, max(event_timestamp) AS b FROM website_activity
  WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY session_id
), moments AS (
  SELECT DISTINCT CAST(a AS DATE) AS event_day, a AS t FROM sessions
  UNION SELECT DISTINCT CAST(a AS DATE), CAST(CAST(a AS DATE) AS TIMESTAMP) FROM sessions
), counted AS (
  SELECT event_day, t, count(*) AS n FROM moments JOIN sessions ON a <= t AND b >= t GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY n DESC, t) AS rn FROM counted
)
SELECT event_day, (SELECT count(*) FROM sessions WHERE CAST(a AS DATE) <= event_day AND CAST(b AS DATE) >= event_day) AS open_sessions,
       n AS peak_sessions, t AS peak_at
FROM best WHERE rn = 1
"""

RECIPES_VIEWED_TOGETHER_SQL = f"""
WITH {_EV5}, views AS (
  SELECT DISTINCT session_id, recipe_id FROM ev WHERE session_id IS NOT NULL AND recipe_id IS NOT NULL
), single AS (SELECT recipe_id, count(*) AS n FROM views GROUP BY 1),
total AS (SELECT count(DISTINCT session_id) AS total FROM views),
pairs AS (
  SELECT a.recipe_id AS recipe_a, b.recipe_id AS recipe_b, count(*) AS sessions
  FROM views a JOIN views b ON a.session_id = b.session_id AND a.recipe_id < b.recipe_id GROUP BY ALL
)
SELECT recipe_a, recipe_b, sessions, a.n AS sessions_a, b.n AS sessions_b, sessions * total / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.recipe_id = recipe_a JOIN single b ON b.recipe_id = recipe_b, total
WHERE sessions >= 2 AND sessions * 1000 >= total
"""
