"""Mix sources to target weights by repeating documents.

Sizes (words) are summed per source, each source gets a target number of words,
and ``rate = target / size of the source`` says how often its documents appear:
``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``,
drawn from a seeded hash of the document, so reruns agree.

Everything is native Spark.  Words are counted once, into a stored table with a few
numbers a document; sources are summed from that with map-side combined
aggregates.  What was decided per source is stored too, so Spark knows how small
that table is and sends it to the documents instead of shuffling texts by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.sources.workdir import new_output_dir

#: Seeds tried per source; the one whose draws land nearest the target is used.
SEEDS = 16


def size_in_words(text: Column) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    spaced = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     "))
    return F.when(spaced == "", F.lit(0)).otherwise(F.size(F.split(spaced, " +"))).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   max_rate: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` for a table of ``source`` and ``size`` sums.

    Sources in code-point order (NULL last) take ``weights`` in turn and share
    ``share`` times the total size by weight.  No target exceeds ``max_rate``
    times its source; what a capped source leaves over is shared among the rest.
    The level ``x`` at which ``min(max_rate * size, x * weight)`` sums to the total
    follows from running sums over sources by ``size / weight``: sources below the
    level are capped.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(place) - 1) % len(weights)
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    weighed = (sizes.withColumn("weight", w)
               .withColumn("cap", F.col("source_size") * F.lit(float(max_rate)))
               .withColumn("room", F.col("cap") / F.col("weight")))
    before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / left
    # The first source whose room reaches the level, and all after it, share that level.
    found = weighed.withColumn("level", level).withColumn(
        "shared_level", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "source", "level")))
        .over(everything)["level"])
    return found.select("source", "source_size", F.when(
        F.col("shared_level").isNull(), F.col("cap")).otherwise(
        F.least("cap", F.col("shared_level") * F.col("weight"))).alias("target"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, which tells Spark its size."""
    path = new_output_dir(df.sparkSession, "mixing")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sized(df: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
           source: str = "source") -> DataFrame:
    """Every row as struct ``row``, with its source, size and the number its draws are made from."""
    return df.select(F.struct(*keep).alias("row"), F.col(source).alias("of"),
                     F.xxhash64(F.col(key), F.col(text), F.lit(17)).alias("draw"),
                     size_in_words(F.col(text)).alias("size"))


def _drawn(seed: Column, part: Column) -> Column:
    """True with probability ``part``."""
    return F.shiftrightunsigned(F.xxhash64("draw", seed), 11) / F.lit(float(2 ** 53)) < part


def _source_plan(sized: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5,
                 max_rate: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and ``seed`` of every source.

    ``sized`` holds ``of``, ``draw`` and ``size`` of every document.
    """
    totals = sized.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = _stored(source_targets(totals, weights, share, max_rate).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    part = F.col("rate") - F.floor("rate")
    chosen = [F.sum(F.when(_drawn(F.lit(s), part), F.col("size")).otherwise(0)).alias(f"s{s}") for s in range(SEEDS)]
    trials = (sized.join(targets, F.col("of").eqNullSafe(F.col("source")))
              .groupBy("source", "source_size", "target", "rate").agg(*chosen))
    misses = [F.struct(F.abs(F.col(f"s{s}") - part * F.col("source_size")).alias("miss"), F.lit(s).alias("seed"))
              for s in range(SEEDS)]
    return _stored(trials.select("source", "source_size", "target", "rate",
                                 F.array_min(F.array(*misses))["seed"].alias("seed")))


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.floor("rate") + _drawn(F.col("seed"), F.col("rate") - F.floor("rate")).cast("int")
    return sized.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("copies", copies.cast("int"))


def copy_counts(df: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", source: str = "source",
                **options) -> DataFrame:
    """``keep`` columns of every row plus ``size``, ``source_size``, ``target``, ``copies``.

    A NULL source is a source of its own; an empty text has size 0 and is drawn
    like any other.  Texts under one key are drawn separately; exact repeats of a
    key and text share one draw.  ``options`` are those of :func:`source_targets`.
    """
    sized = _stored(_sized(df, keep, key, text, source))
    return _with_copies(sized, _source_plan(sized, **options)).select(
        "row.*", "size", "source_size", "target", "copies")


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: every row of ``df`` as often as its copies, same columns."""
    sized = _sized(df, df.columns, key, text, source)
    plan = _source_plan(_stored(sized.drop("row")), **options)
    return _with_copies(sized, plan).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
