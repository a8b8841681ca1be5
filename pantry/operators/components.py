"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.sources.workdir import shared_dir


def links_of_shared_keys(members: DataFrame) -> DataFrame:
    """Links ``a < b`` that join all ``id`` values with the same ``key``.

    Everyone is linked to the smallest id of the key, so a key shared by n rows
    gives n - 1 links and not all pairs.
    """
    first = members.groupBy("key").agg(F.min("id").alias("a"))
    return members.join(first, "key").where("a < id").select("a", F.col("id").alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node of ``links`` (a, b).

    Two contractions alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours, so even a long chain
    takes few turns.  Each is a minimum, combined before the shuffle, and a join;
    no task ever holds the neighbours of a node.
    """
    shared_dir(links.sparkSession)
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .where("a < b").distinct().checkpoint())
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(least, "b")
        links = (small.select(F.col("least").alias("a"), "b")
                 .union(small.select(F.col("least").alias("a"), F.col("a").alias("b")))
                 .where("a < b").distinct().checkpoint())
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select("a", "a").distinct())
