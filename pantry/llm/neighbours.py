"""Nearest neighbours by inner product through a tree of k-means.

The tree is fitted on a bounded sample and its leaves partition all vectors.  A
query walks the tree best bin first: a priority queue holds the branches seen so
far, the nearest is opened next, and leaves come out in order of promise.  How
many leaves are visited is calibrated: some queries are answered by brute force,
and visits widen until the leaves hold the wanted share of their true neighbours.

Inner products become distances by one more coordinate that lifts all vectors to
the same length, so the tree is right for vectors of any length.  Neighbouring leaves
share a shelf, and Spark groups vectors and queries by shelf: a query travels once to a
shelf, with the list of leaves it visits there, and not once to every leaf.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.sources.workdir import shared_dir

#: Vectors the tree is fitted on, at most about.
SAMPLE = 20_000
#: Queries answered by brute force for the calibration, at most about.
PROBES = 200
BRANCHES = 16
#: Share of true neighbours the visited leaves must hold for the probes.
RECALL = 0.98
#: Groups of leaves that vectors are dealt to; every query travels once to each that it
#: visits.  More are made where a group would hold more than ``MOST`` vectors, fewer where
#: it would hold less than ``BLOCK``.
SHELVES, BLOCK, MOST = 16, 4_096, 500_000
#: Inner products held at once.
PRODUCTS = 8_000_000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


class Tree:
    """Centres of nested k-means; node i has children ``first[i]`` on, leaves have none."""

    def __init__(self, sample: np.ndarray, leaf_size: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = float(np.sqrt((sample ** 2).sum(1).max()))
        self.centres, self.children, self.leaf = [np.zeros(sample.shape[1] + 1)], [[]], [-1]
        self.leaves = 0
        todo = [(0, self.lift(sample))]
        while todo:
            node, rows = todo.pop()
            groups = self._split(rows, rng) if len(rows) > leaf_size else []
            if len(groups) < 2:
                self.leaf[node] = self.leaves
                self.leaves += 1
                continue
            for centre, part in groups:
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), part))
                self.centres.append(centre)
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that gives all of them the length of the longest."""
        rest = np.maximum(0.0, self.longest ** 2 - (rows ** 2).sum(1))
        return np.hstack([rows, np.sqrt(rest)[:, None]])

    @staticmethod
    def _split(rows: np.ndarray, rng) -> list[tuple[np.ndarray, np.ndarray]]:
        centres = rows[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(8):
            owner = ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)
            centres = np.array([rows[owner == c].mean(0) for c in np.unique(owner)])
        owner = ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)
        return [(centres[c], rows[owner == c]) for c in np.unique(owner)]

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each vector: the nearest child at every level."""
        rows, at = self.lift(rows), np.zeros(len(rows), np.int64)
        moving = np.arange(len(rows))
        while len(moving):
            onward = []
            for node in np.unique(at[moving]):
                here = moving[at[moving] == node]
                if kids := self.children[node]:
                    c = self.centres[kids]
                    at[here] = np.array(kids)[((c ** 2).sum(1) - 2 * rows[here] @ c.T).argmin(1)]
                    onward.append(here)
            moving = np.concatenate(onward) if onward else moving[:0]
        return np.array(self.leaf)[at]

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        q = np.append(query * (self.longest / max(np.sqrt(query @ query), 1e-300)), 0.0)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if kids := self.children[node]:
                for distance, kid in zip(((self.centres[kids] - q) ** 2).sum(1).tolist(), kids):
                    heapq.heappush(queue, (distance, kid))
            else:
                found.append(self.leaf[node])
        return found


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
            rough: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` best rows, its own id left out.

    A fast product selects, with room for rounding; the selected pairs are then
    scored one dimension after the other, so equal vectors get equal scores.
    ``rough`` may give that product, minus infinity for pairs to leave out.
    """
    rough = queries @ rows.T if rough is None else rough
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if rough.shape[1] > k:
        bar = np.partition(rough, -k, axis=1)[:, -k]
        picked = rough >= (bar - 1e-9 * (1 + np.abs(bar)))[:, None]
    else:
        picked = np.ones(rough.shape, bool)
    q, r = np.nonzero(picked & (rough > -np.inf))
    score = np.zeros(len(q))
    for d in range(rows.shape[1]):
        score += queries[q, d] * rows[r, d]
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return query_ids[q[keep]], ids[r[keep]], score[keep]


class Shelves:
    """Neighbouring leaves put together until they hold an equal share of all vectors.

    The vectors stand in one line, leaf after leaf, which is cut into equal lengths: a
    leaf with many copies of one vector spreads over several shelves.
    """

    def __init__(self, sizes: np.ndarray):
        self.count = int(max(1, min(SHELVES, sizes.sum() // BLOCK), -(-sizes.sum() // MOST)))
        self.start, self.length = (np.cumsum(sizes) - sizes) * (self.count / sizes.sum()), sizes * (self.count / sizes.sum())

    def of(self, leaves: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Shelf of vectors that lie at ``place``, from 0 to 1, of their leaves."""
        return np.minimum(self.start[leaves] + place * self.length[leaves], self.count - 1).astype(np.int32)

    def holding(self, leaves: list[int]) -> dict[int, list[int]]:
        """The shelves with a part of ``leaves``, and which of them each has."""
        found: dict[int, list[int]] = {}
        at = np.array(leaves)
        for leaf, first, last in zip(leaves, self.of(at, 0.0).tolist(), self.of(at, 1.0).tolist()):
            for shelf in range(first, last + 1):
                found.setdefault(shelf, []).append(leaf)
        return found


def search_shelf(rows: pa.Table, asking: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`best_of` for a shelf's rows, every query looking only into the leaves it visits."""
    order = np.argsort(rows["leaf"].to_numpy(), kind="stable")
    leaf, ids, v = rows["leaf"].to_numpy()[order], rows["id"].to_numpy()[order], _matrix(rows["v"])[order]
    leaves, starts = np.unique(leaf, return_index=True)
    ends, step, parts = [*starts[1:], len(leaf)], max(1, PRODUCTS // len(leaf)), []
    for first in range(0, asking.num_rows, step):
        some = asking.slice(first, step)
        q, visited = _matrix(some["v"]), some["leaves"].combine_chunks()
        asker = np.repeat(np.arange(len(q)), visited.value_lengths().to_numpy())
        wanted = visited.flatten().to_numpy()
        at = np.minimum(np.searchsorted(leaves, wanted), len(leaves) - 1)
        visits = np.zeros((len(leaves), len(q)), bool)
        visits[at, asker] = leaves[at] == wanted
        rough = np.full((len(q), len(v)), -np.inf)
        for who, start, end in zip(visits, starts, ends):
            if who.all():
                rough[:, start:end] = q @ v[start:end].T
            elif who.any():
                rough[who, start:end] = q[who] @ v[start:end].T
        parts.append(best_of(q, some["id"].to_numpy(), v, ids, k, rough))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every query; rows found twice share a rank, so that tasks
    can drop all but their own best before the shuffle, and are merged after it."""
    by_query = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.dense_rank().over(by_query)).where(F.col("rank") <= k).distinct()


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, leaf_size: int = 256, key: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest of every vector
    whose ``key`` is divisible by ``every``, among all others.

    NULL vectors, zero vectors and those with NULL or non-finite components take no
    part, nor do rows without a key.  Ties go to the smaller key.  Vectors must have
    one length; repeats of a key and vector count once.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    # Single precision is kept while vectors travel; all products are in double precision.
    kind = "float" if vectors.schema[embedding].dataType.simpleString() == "array<float>" else "double"
    v = F.col(embedding).cast(f"array<{kind}>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = (vectors.where(F.col(key).isNotNull() & F.col(embedding).isNotNull())
            .where(~bad & F.exists(v, lambda x: x != 0)).select(F.col(key).cast("long").alias("id"), v.alias("v")))
    # Repeats of a row would take the places of other neighbours in their leaf.
    rows, distinct = good.groupBy("id", F.xxhash64("v")).agg(F.count("*").alias("n")).agg(F.sum("n"), F.count("*")).first()
    if rows != distinct and rows:
        # Compared as doubles, so that either precision gives one order of rows and one tree.
        good = (good.withColumn("v", F.col("v").cast("array<double>")).distinct()
                .withColumn("v", F.col("v").cast(f"array<{kind}>")).checkpoint())
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    total, longest = good.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    if not total:
        return empty
    share = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, n / total))
    sample = _matrix(good.where(share(SAMPLE, 1)).select("v").toArrow()["v"]) if total > 1 else None
    if sample is None or not len(sample):
        sample = _matrix(good.limit(1).toArrow()["v"])
    tree = Tree(sample, max(8.0, leaf_size * len(sample) / total))
    tree.longest = float(np.sqrt(longest))
    shared = spark.sparkContext.broadcast(tree)

    visits = _calibrate(good, good.where(F.col("id") % every == 0), shared, k, total / every)

    def leaves_of(batches):
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(shared.value.place(_matrix(b.column(0))), pa.int32())], ["leaf"])

    # Leaves are few (set by the sample), so their sizes are a small table.
    sizes = np.zeros(tree.leaves, np.int64)
    for row in good.select("v").mapInArrow(leaves_of, "leaf int").groupBy("leaf").count().collect():
        sizes[row.leaf] = row["count"]
    shelves = Shelves(sizes)
    blocks = int(-(-total // (every * MOST)))

    def shelve(batches):
        for b in batches:
            if b.num_rows:
                leaf = shared.value.place(_matrix(b.column(1)))
                shelf = shelves.of(leaf, b.column(2).to_numpy())
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(leaf, pa.int32()), pa.array(shelf)],
                                                 ["id", "v", "leaf", "shelf"])

    def route(batches):
        for b in batches:
            found = [shelves.holding(shared.value.visit(q, visits)) for q in _matrix(b.column(1))] if b.num_rows else []
            asker = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(asker), b.column(1).take(asker), pa.array([x for f in found for x in f.values()], pa.list_(pa.int32())),
                 pa.array([x for f in found for x in f], pa.int32())], ["id", "v", "leaves", "shelf"])

    # Where in its leaf a vector lies is drawn from its key.
    place = (F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)).alias("place")
    left = (good.select("id", "v", place).mapInArrow(shelve, f"id bigint, v array<{kind}>, leaf int, shelf int")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    right = (good.where(F.col("id") % every == 0)
             .mapInArrow(route, f"id bigint, v array<{kind}>, leaves array<int>, shelf int")
             .withColumn("block", F.pmod(F.xxhash64("id", F.lit(6)), F.lit(blocks)).cast("int")))

    def compare(rows: pa.Table, asking: pa.Table) -> pa.Table:
        got = search_shelf(rows, asking, k) if rows.num_rows and asking.num_rows else ([], [], [])
        return pa.table([pa.array(got[0], pa.int64()), pa.array(got[1], pa.int64()), pa.array(got[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    found = left.groupBy("shelf", "block").cogroup(right.groupBy("shelf", "block")).applyInArrow(
        compare, "query_id bigint, vec_id bigint, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrate(vectors: DataFrame, queries: DataFrame, shared, k: int, expected: float) -> int:
    """Leaves to visit so that the probes' true neighbours are found at the wanted rate."""
    part = int((1 << 30) * min(1.0, PROBES / max(expected, 1.0)))
    probes = queries.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) < part).toArrow()
    tree = shared.value
    if not probes.num_rows:
        return tree.leaves
    q, ids = _matrix(probes["v"]), probes["id"].to_numpy()

    def scan(batches):
        for b in batches:
            if b.num_rows:
                rows, keys = _matrix(b.column(1)), b.column(0).to_numpy()
                a, c, s = best_of(q, ids, rows, keys, k)
                order = np.argsort(keys)
                leaf = shared.value.place(rows)[order[np.searchsorted(keys, c, sorter=order)]]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(c), pa.array(s), pa.array(leaf, pa.int32())],
                    ["query_id", "vec_id", "score", "leaf"])

    true = _top(vectors.mapInArrow(scan, "query_id bigint, vec_id bigint, score double, leaf int"), k).collect()
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(x, tree.leaves))} for i, x in zip(ids.tolist(), q)}
    needed = sorted(order[r.query_id][r.leaf] + 1 for r in true)
    return needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))] if needed else tree.leaves
