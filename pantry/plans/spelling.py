"""Known places that were probably meant by addresses whose place is unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.plans.places import normalized_places, validate_addresses

EDITS = 2


def shortened(text: str, most: int) -> Column:
    """All texts that up to ``most`` deletions of single characters leave of a text."""
    found = F.array(text)
    for _ in range(most):
        less = F.transform(found, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1))))
        found = F.array_distinct(F.concat(found, F.flatten(less)))
    return found


def suggest_known_places(addresses: DataFrame, cities: DataFrame, edits: int = EDITS) -> DataFrame:
    """Per unknown place of the addresses, the known one of its state with the nearest spelling.

    Two names at most ``edits`` insertions, deletions or replacements apart have a common
    text left after as many deletions each, so names meet on those instead of all with
    all; the edit distance then decides, ties to the smaller name.  ``equally_near``
    counts the names at that distance: 1 means a clear suggestion, 0 none.
    """
    unknown = (validate_addresses(addresses, cities).where("reason = 'unknown_place'")
               .groupBy("city_norm", "state_norm").agg(F.count("*").alias("address_rows")))
    known = normalized_places(cities).select(F.col("place_city").alias("suggested_city"),
                                             F.col("place_state").alias("state_norm")).distinct()
    # Names longer than any known one by more than the edits can't match; they may be very long.
    longest = known.agg(F.coalesce(F.max(F.length("suggested_city")), F.lit(0))).first()[0]
    left = lambda rows, name: rows.withColumn("left", F.explode(shortened(name, edits)))
    near = (left(unknown.where(F.length("city_norm") <= longest + edits).select("city_norm", "state_norm"), "city_norm")
            .join(left(known, "suggested_city"), ["state_norm", "left"])
            .select("city_norm", "state_norm", "suggested_city").distinct()
            .withColumn("edits", F.levenshtein("city_norm", "suggested_city")).where(F.col("edits") <= edits))
    counted = near.groupBy("city_norm", "state_norm", "edits").agg(
        F.min("suggested_city").alias("suggested_city"), F.count("*").alias("equally_near"))
    best = (counted.groupBy("city_norm", "state_norm")
            .agg(F.min(F.struct("edits", "suggested_city", "equally_near")).alias("best")))
    return unknown.join(best, ["city_norm", "state_norm"], "left").select(
        "city_norm", "state_norm", "address_rows", "best.suggested_city", "best.edits",
        F.coalesce("best.equally_near", F.lit(0)).cast("long").alias("equally_near"))
