"""Hard negatives: rows of another label that score a little below an anchor's positives.

Scores are inner products of whole numbers.  The anchors are joined by a spanning tree
of short edges.  Where a row's score at a parent anchor is known, its score at the child
can differ by no more than the edge's length times the row's own length; only rows whose
bounds meet the scores still wanted are scored there.  The results are exact.

Anchors are taken in blocks of at most ``ANCHORS``, so what is sent to every task has a
fixed size; each block meets all rows where they lie, and only the best rows of each
task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.sources.workdir import new_output_dir

#: Anchors handled in one pass over the rows, at most.
ANCHORS = 2_048
#: Rows bounded and scored at once.
ROWS = 2_048
#: A hundred times a score stays exact in doubles below this product of lengths; 64-bit integers serve beyond it.
EXACT = 2.0 ** 46
#: Squared length of the longest usable vector; a hundred times its scores still fit 64 bits.
LONGEST = 2.0 ** 55

RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


@dataclass
class Anchors:
    """A block of anchors in an order that names parents before children."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: list[int] = field(default_factory=list)
    edge: list[float] = field(default_factory=list)

    def __post_init__(self):
        order, parent, edge = _spanning_tree(self.vectors)
        place = {node: i for i, node in enumerate(order)}
        self.ids, self.labels, self.vectors = self.ids[order], self.labels[order], self.vectors[order]
        self.parent = [place.get(parent[node], -1) for node in order]
        self.edge = [float(edge[node]) for node in order]


def _spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Order of visit, parent and edge length of every point of the shortest spanning tree."""
    n = len(points)
    parent, edge = np.full(n, -1), np.zeros(n)
    nearest, order = np.full(n, np.inf), []
    open_ = np.ones(n, bool)
    node = 0
    for _ in range(n):
        order.append(node)
        open_[node] = False
        edge[node] = nearest[node] if parent[node] >= 0 else 0.0
        distance = np.sqrt(((points - points[node]) ** 2).sum(1))
        closer = open_ & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], node
        node = int(np.where(open_, nearest, np.inf).argmin())
    return order, parent, edge


class _Best:
    """The ``k`` best (score, id) pairs offered so far; an id counts once, by its best score."""

    def __init__(self, k: int):
        self.k, self.pairs = k, []

    @property
    def bar(self) -> float:
        """Scores below this can't enter any more."""
        return -self.pairs[-1][0] if len(self.pairs) == self.k else -np.inf

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        best = {i: s for s, i in self.pairs}
        for score, i in zip(scores.tolist(), ids.tolist()):
            best[i] = min(best.get(i, np.inf), -score)
        self.pairs = sorted((s, i) for i, s in best.items())[:self.k]


def _scored(anchors: Anchors, vectors: np.ndarray, windows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor: its place, and the rows whose bounds meet ``windows(place)`` with their scores."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    longest = float(lengths.max(initial=0)) * float(np.sqrt((anchors.vectors ** 2).sum(1)).max(initial=0))
    exact = np.float64 if longest < EXACT else np.int64
    rows, points = vectors.astype(exact), anchors.vectors.astype(exact)
    slack = 1e-9 * (1 + longest)
    low, high = {}, {}
    children = np.bincount([p for p in anchors.parent if p >= 0], minlength=len(anchors.ids))
    for place, (parent, edge) in enumerate(zip(anchors.parent, anchors.edge)):
        if parent < 0:
            least, most = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
        else:
            reach = edge * lengths + slack
            least, most = low[parent] - reach, high[parent] + reach
            children[parent] -= 1
            if not children[parent]:
                del low[parent], high[parent]
        start, end = windows(place)
        wanted = np.flatnonzero((most >= start) & (least <= end)) if parent >= 0 else np.arange(len(rows))
        scores = rows[wanted] @ points[place]
        if children[place]:
            least[wanted] = most[wanted] = scores.astype(float)
            low[place], high[place] = least, most
        yield place, wanted, scores


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            ids, labels, vectors = batch.slice(start, ROWS).columns
            yield (ids.to_numpy(zero_copy_only=False), labels.to_numpy(zero_copy_only=False),
                   vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), width))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kind = pa.schema([(c.split()[0], pa.int64()) for c in FOUND.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], schema=kind)


def _positives(rows: DataFrame, block, k: int) -> DataFrame:
    """The best rows of each anchor's own label, found in every task."""

    def search(batches):
        anchors: Anchors = block.value
        best = [_Best(k) for _ in anchors.ids]
        for ids, labels, vectors in _blocks(batches, anchors.vectors.shape[1]):
            for place, wanted, scores in _scored(anchors, vectors, lambda a: (best[a].bar, np.inf)):
                fits = ((labels[wanted] == anchors.labels[place]) & (ids[wanted] != anchors.ids[place])
                        & (scores >= best[place].bar))
                if fits.any():
                    best[place].offer(scores[fits], ids[wanted][fits])
        if found := [(int(a), None, None, i, int(-s)) for a, b in zip(anchors.ids, best) for s, i in b.pairs]:
            yield _batch(found)

    return _best_of_tasks(rows.mapInArrow(search, FOUND), k)


def _negatives(rows: DataFrame, block, positives, k: int, low: int, high: int) -> DataFrame:
    """The best rows of other labels within each positive's window, found in every task."""

    def search(batches):
        anchors: Anchors = block.value
        wanted_at = positives.value
        best = {(a, p): _Best(k) for a, found in wanted_at.items() for p, _ in found}

        def windows(place):
            """The span of scores that any positive of the anchor still wants."""
            anchor = int(anchors.ids[place])
            spans = [(max(low * s / 100, best[anchor, p].bar), high * s / 100) for p, s in wanted_at.get(anchor, [])]
            spans = [(a - 1, b + 1) for a, b in spans if a <= b]
            return min((a for a, _ in spans), default=np.inf), max((b for _, b in spans), default=-np.inf)

        for ids, labels, vectors in _blocks(batches, anchors.vectors.shape[1]):
            for place, wanted, scores in _scored(anchors, vectors, windows):
                anchor, other = int(anchors.ids[place]), labels[wanted] != anchors.labels[place]
                for positive, score in wanted_at.get(anchor, []):
                    top = best[anchor, positive]
                    fits = other & (100 * scores >= low * score) & (100 * scores <= high * score) & (scores >= top.bar)
                    if fits.any():
                        top.offer(scores[fits], ids[wanted][fits])
        if found := [(a, p, score, i, int(-s)) for a, those in wanted_at.items() for p, score in those
                     for s, i in best[a, p].pairs]:
            yield _batch(found)

    return _best_of_tasks(rows.mapInArrow(search, FOUND), k)


def _best_of_tasks(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what the tasks found for each anchor and positive, each id once; ranks from 1."""
    keys = ["anchor_id", "positive_id", "positive_score"]
    each = found.groupBy(*keys, "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """id, label and whole-number vector of the rows that have all three.

    Rows with a NULL id or label, a NULL or empty vector, a NULL or non-finite component,
    or a vector longer than ``LONGEST`` are left out.
    """
    scaled = F.transform("vector", lambda x: x.cast("double") * scale)
    squares = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & (squares < LONGEST))
            .select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                    F.transform(scaled, lambda x: F.floor(x).cast("double")).alias("vector")))


def mine(embeddings: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector: str = "embedding",
         label: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its ``positives`` best rows of the same label.

    Components count as ``floor(scale * x)``.  A negative has another label and a score
    between ``low`` and ``high`` percent of the positive's; the ``negatives`` best are
    returned, ties to the smaller id, with ranks from 1.  An id that occurs on several
    rows counts once, by its best score, and as an anchor by its smallest row.  Vectors
    whose length differs from that of most anchors take no part.
    """
    spark = embeddings.sparkSession
    columns = [F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")]
    rows = usable(embeddings.select(*columns), scale)
    folder = new_output_dir(spark, "hard-negatives")
    (usable(embeddings.where(is_anchor).select(*columns), scale)
     .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
     .write.parquet(f"{folder}/anchors"))
    anchors = spark.read.parquet(f"{folder}/anchors")
    widths = anchors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], RESULT)
    same_width = F.size("vector") == widths.width
    for block in _anchor_blocks(anchors.where(same_width)):
        _mine_block(rows.where(same_width), block, positives, negatives, low, high).write.mode("append").parquet(
            f"{folder}/found")
    return spark.read.schema(RESULT).parquet(f"{folder}/found")


def _anchor_blocks(anchors: DataFrame) -> Iterator[Anchors]:
    """All anchors, at most ``ANCHORS`` at a time."""
    blocks = -(-anchors.count() // (ANCHORS * 3 // 4))
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    for number in range(blocks):
        rows = dealt.where(F.col("block") == number).orderBy("id").collect()
        for start in range(0, len(rows), ANCHORS):
            part = rows[start:start + ANCHORS]
            yield Anchors(np.array([r.id for r in part]), np.array([r.label for r in part]),
                          np.array([r.vector for r in part], float))


def _mine_block(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    block = context.broadcast(anchors)
    wanted: dict[int, list[tuple[int, int]]] = {}
    for r in _positives(rows, block, positives).collect():  # At most ``positives`` rows an anchor.
        wanted.setdefault(r.anchor_id, []).append((r.id, r.score))
    found = _negatives(rows, block, context.broadcast(wanted), negatives, low, high)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
