"""Order MinHash fingerprints of documents, in native Spark expressions.

A text is a sequence of words, its k-mers are pairs of adjacent words (the last
word stands alone), and equal k-mers are numbered in text order, so repeats
count.  The hashes of all numbered k-mers lie on a ring.  Each of ``FUNCTIONS``
orders starts at a point of its own on that ring and takes the two k-mers that
come first from there, puts them back in text order and hashes the tuple.  Since
hashes are spread evenly, every k-mer is as likely as any other to come first in an
order; and since the ring is sorted once, an order costs a binary search and not
another pass over the text.  Two texts agree on a tuple only if they
share both k-mers in the same order, so the share of agreeing tuples falls with
edits that move text as well as with edits that replace it.

All steps are array functions inside one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.sources.workdir import shared_dir

FUNCTIONS = 32
#: Low bits of a packed value hold the word position, high bits the hash.
POSITION_BITS = 26
_LOW = (1 << POSITION_BITS) - 1


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_LOW)).bitwiseOR(position.bitwiseAND(F.lit(_LOW)))


def _same(a: Column, b: Column) -> Column:
    return F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)


def _occurrence(ordered: Column, x: Column, i: Column) -> Column:
    """How many equal k-mers stand before place ``i`` of the sorted array: the start
    of the run is found by halving steps, and only where there is a run."""
    steps = F.array(*[F.lit(1 << b) for b in range(POSITION_BITS, -1, -1)])
    start = F.aggregate(steps, i, lambda at, step: F.when(
        (at >= step) & _same(F.get(ordered, at - step), x), at - step).otherwise(at))
    return F.when((i > 0) & _same(F.get(ordered, i - 1), x), i - start).otherwise(F.lit(0))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the fingerprint of column ``text``, as hex digits, four per
    function.  A NULL text counts as empty; equal texts have equal fingerprints."""
    words = F.split(F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", "     ")), " +")
    df = df.withColumn("__words", words)
    df = df.withColumn("__kmers", F.sort_array(F.transform("__words", lambda w, i: _packed(
        F.xxhash64(w, F.get("__words", i + 1)), i.cast("long")))))
    df = df.withColumn("__ring", F.sort_array(F.transform("__kmers", lambda x, i: _packed(
        F.xxhash64(F.shiftright(x, POSITION_BITS), _occurrence(F.col("__kmers"), x, i)), x))))
    df = df.withColumn("__steps", F.filter(F.array(*[F.lit(1 << b) for b in range(POSITION_BITS, -1, -1)]),
                                           lambda step: step <= F.size("__ring")))

    def tuple_hash(order: Column) -> Column:
        start = order * F.lit(2 ** 64 // FUNCTIONS)
        before = F.aggregate("__steps", F.lit(0), lambda at, step: F.when(
            F.get("__ring", at + step - 1) < start, at + step).otherwise(at))
        two = F.flatten(F.transform(F.array(before), lambda i: F.array(*[
            F.get("__ring", (i + further) % F.size("__ring")) for further in (0, 1)])))
        # Sorting by position first restores text order.
        in_order = F.sort_array(F.transform(two, lambda x: F.struct(
            x.bitwiseAND(F.lit(_LOW)).alias("at"), F.shiftright(x, POSITION_BITS).alias("h"))))
        return F.xxhash64(in_order["h"])

    digits = F.transform(F.sequence(F.lit(-FUNCTIONS // 2), F.lit(FUNCTIONS // 2 - 1)), lambda order: F.lpad(
        F.hex(tuple_hash(order.cast("long")).bitwiseAND(F.lit(0xFFFF))), 4, "0"))
    return df.withColumn(name, F.lower(F.array_join(digits, ""))).drop("__words", "__kmers", "__ring", "__steps")


def likeness(a: Column, b: Column) -> Column:
    """Share of functions on which two fingerprints agree, 0 to 1."""
    agree = F.aggregate(F.sequence(F.lit(0), F.lit(FUNCTIONS - 1)), F.lit(0), lambda n, i: n + (
        F.substring(a, 4 * i + 1, F.lit(4)) == F.substring(b, 4 * i + 1, F.lit(4))).cast("int"))
    return agree / F.lit(float(FUNCTIONS))


def next_in_order(keys: DataFrame, order: list[Column]) -> DataFrame:
    """Each row of ``keys`` with the row that follows it in ``order``, as struct
    ``next``; the first row follows the last.

    Rows are dealt by ranges of the order and each range is sorted on its own; only
    the first row of every range is compared across ranges.  The dealt rows are
    checkpointed, since range bounds are drawn anew when a plan is run again.
    """
    shared_dir(keys.sparkSession)
    row = F.struct(*keys.columns)
    dealt = (keys.repartitionByRange(*order).withColumn("__range", F.spark_partition_id())
             .checkpoint())
    inside = Window.partitionBy("__range").orderBy(*order)
    firsts = (dealt.withColumn("__n", F.row_number().over(inside)).where("__n = 1")
              .select("__range", row.alias("first")))
    ranges = Window.orderBy("__range")
    everything = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onward = firsts.select("__range", F.coalesce(
        F.lead("first").over(ranges), F.first("first").over(everything)).alias("onward"))
    return (dealt.withColumn("next", F.lead(row).over(inside)).join(onward, "__range")
            .select(*keys.columns, F.coalesce("next", "onward").alias("next")))


def edit_sensitivity(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, with likenesses.

    The edited copy has its last third of characters replaced by the first as many
    of the next document in descending ``key`` order (after the last: the first).
    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Rows that share ``key`` are ordered by a hash of their text, exact repeats count
    as one document in that order, and NULL keys come last.  A lone document is its
    own next one.

    Texts are shuffled once, with their fingerprints; both joins read that shuffle,
    and only the borrowed beginnings travel again.
    """
    base = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    base = base.withColumn("h", F.xxhash64("body"))
    keys = base.select("id", "h", F.length("body").alias("n")).distinct()
    links = next_in_order(keys, [F.col("id").desc_nulls_last(), F.col("h"), F.col("n")]).select(
        F.col("id").alias("to_id"), F.col("h").alias("to_h"), F.floor(F.col("n") / 3).cast("int").alias("need"),
        F.col("next.id").alias("from_id"), F.col("next.h").alias("from_h"))
    base = with_fingerprint(base, "body", "fingerprint")
    lenders = base.join(links, base["id"].eqNullSafe(links["from_id"]) & (base["h"] == links["from_h"]))
    lent = (lenders.select("to_id", "to_h", F.expr("substring(body, 1, need)").alias("lent"),
                           F.col("fingerprint").alias("next_fingerprint"))
            .dropDuplicates(["to_id", "to_h"]))
    edited = base.join(lent, base["id"].eqNullSafe(lent["to_id"]) & (base["h"] == lent["to_h"]))
    n = F.length("body")
    edited = edited.select(
        "id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("body", F.lit(1), (n - F.floor(n / 3)).cast("int")), "lent").alias("edited"))
    edited = with_fingerprint(edited, "edited", "edited_fingerprint")
    return edited.select(
        F.col("id").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
