"""Hard-negative mining against all scores.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pantry.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score double, anchor int"


def plainly(rows, anchors):
    """Expected rows from every anchor's scores with all rows."""
    usable = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (a for a in anchors if a in usable):
        vector, label = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in usable.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(s, i) for s, i, other in scores if other != label and 50 * -ps <= 100 * -s <= 95 * -ps]
            found |= {(a, p, rank, i, -ps, -s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return found


def vectors(seed, n, spread, length=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, length))
    return [(i, (centres[i % 5] + spread * rng.normal(size=length)).tolist(), int(rng.integers(3))) for i in range(n)]


@pytest.mark.parametrize("spread, block", [(0.02, 2048), (1.0, 2048), (0.3, 8)])
def test_equals_all_scores(spark, monkeypatch, spread, block):
    monkeypatch.setattr(negatives, "ANCHORS", block)
    odd = [(1001, None, 1), (1002, [1.0] * 8, None), (1003, [math.nan] * 8, 1), (1004, [math.inf] * 8, 1),
           (1005, [None] * 8, 2), (1006, [], 2), (1007, [0.0] * 8, 2)]
    rows = vectors(3, 400, spread) + [(500 + i, [0.5] * 8, i % 2) for i in range(40)] + odd
    table = spark.createDataFrame([(*r, "x", 0.0, 1) for r in rows], SCHEMA).repartition(3)
    found = negatives.mine(table, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == plainly(rows, [i for i, _, _ in rows if i % 20 == 0])


def test_long_vectors_repeats_and_empty_tables(spark):
    rows = [(i, [c * 50_000.0 for c in v], label) for i, v, label in vectors(4, 60, 0.2)]
    table = spark.createDataFrame([(*r, "x", 0.0, 1) for r in rows * 2], SCHEMA)
    found = negatives.mine(table, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plainly(rows, [0, 20, 40])
    assert negatives.mine(table.limit(0), F.lit(True)).collect() == []


def test_bounds_leave_rows_unscored():
    rng = np.random.default_rng(1)
    points = np.round(256 * np.repeat(rng.normal(size=(4, 16)), 25, 0) + rng.normal(size=(100, 16)))
    anchors = negatives.Anchors(np.arange(100), np.zeros(100, int), points)
    best = (points @ points.T).max(1)
    scored = sum(len(wanted) for _, wanted, _ in negatives._scored(
        anchors, points, lambda a: (0.99 * best[anchors.ids[a]], np.inf)))
    assert scored < 0.5 * 100 * 100
