"""SimHash near-duplicates: fingerprints, pigeonhole blocks, connected groups.

Two 64-bit fingerprints that differ in at most ``d`` bits, cut into ``d + 3``
blocks, agree on at least three whole blocks.  Every fingerprint is therefore
filed under each choice of three blocks (about 27 bits for d = 4), pairs that
share a file are compared bit by bit, and each pair is kept only in the first
file it shares.  No pair within the distance can be missed.

Equal fingerprints are merged before the join, so thousands of copies are one
row there.  Groups follow from the pairs by repeated star contractions in Spark.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.llm.rows import map_texts
from pantry.operators.components import connected
from pantry.sources.workdir import shared_dir

SEED = 42
#: Shingles hashed at once, which bounds the bit table of a very long text.
_CHUNK = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of lower-cased (A-Z) word shingles, repeats included, as a signed
    64-bit number; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        hashes = np.array([digest(b" ".join(words[i:i + shingle]), SEED)
                           for i in range(start, min(n, start + _CHUNK))], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, keep: list[str], shingle: int = 4, text: str = "text") -> DataFrame:
    """``keep`` columns and ``fp`` of every row."""
    return map_texts(docs, keep, lambda: lambda t: (fingerprint(t, shingle),), "fp bigint", text)


def _blocks(distance: int) -> list[int]:
    """Bit masks of the ``distance + 3`` blocks, as signed 64-bit numbers."""
    count = distance + 3
    edges = [round(64 * i / count) for i in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(fps: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs ``a < b`` of distinct values of ``fp`` that differ in 1 to ``distance`` bits."""
    masks = _blocks(distance)
    choices = list(combinations(range(len(masks)), 3))
    joined = [0] * len(choices)
    for c, chosen in enumerate(choices):
        for i in chosen:
            joined[c] |= masks[i]
    filed = fps.select("fp", F.posexplode(F.array(*[
        F.xxhash64(F.col("fp").bitwiseAND(F.lit(m)), F.lit(c)) for c, m in enumerate(joined)])).alias("file", "key"))
    a, b = filed.select(F.col("fp").alias("a"), "file", "key"), filed.select(F.col("fp").alias("b"), "file", "key")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # The blocks a pair agrees on name the first file it shares.
    agree = F.filter(F.array(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)]),
                     lambda x: x.isNotNull())
    files = F.array(*[F.lit("".join(map(str, c))) for c in choices]) if len(masks) <= 10 else None
    if files is None:
        raise ValueError("distance must be at most 7")
    first = F.array_join(F.slice(agree, 1, 3), "")
    return (a.join(b, ["file", "key"]).where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= distance)
                                             & (F.element_at(files, F.col("file") + 1) == first))
            .select("a", "b"))


def _rooted(fps: DataFrame, order: Column, distance: int) -> DataFrame:
    """``fp``, ``first`` (its smallest ``order``) and ``root``, the smallest fingerprint
    reachable over links, of every distinct ``fp``."""
    firsts = fps.groupBy("fp").agg(F.min(order).alias("first")).checkpoint()
    roots = connected(close_pairs(firsts, distance))
    return firsts.join(roots, firsts["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fp`` and ``component_id`` (smallest key reachable over links) of every row.

    Texts without words all have fingerprint 0 and link to each other.  Rows with a
    NULL key take part; their group's id is its smallest non-NULL key, if any.
    """
    shared_dir(docs.sparkSession)
    fps = with_fingerprints(docs, [key], shingle, text).checkpoint()
    placed = _rooted(fps, F.col(key), distance)
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(groups, "root").select("fp", "component_id")
    return fps.join(named, "fp").select(key, "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row of every near-duplicate group, with all columns: the one with the
    smallest key, NULL last.

    Groups follow from the texts alone, so unrelated texts are all kept even if their
    keys are NULL or the same.  Key and text together name the row.
    """
    shared_dir(docs.sparkSession)
    hashed = docs.withColumn("__hash", F.xxhash64(text))
    fps = with_fingerprints(hashed, [key, "__hash"], shingle, text)
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("__hash").alias("hash"))
    kept = _rooted(fps, order, distance).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    rows = hashed.join(kept, (hashed["__hash"] == kept["hash"]) & hashed[key].eqNullSafe(kept["key"]), "left_semi")
    # Repeats of the chosen row are reduced to one.
    turn = Window.partitionBy(key, "__hash").orderBy("__hash")
    return rows.withColumn("__turn", F.row_number().over(turn)).where("__turn = 1").select(*docs.columns)


def hex_digits(fp: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
