"""Toxicity by a support vector machine over a subsequence string kernel.

Two strings are alike if they share subsequences of four characters, where gaps
are allowed and each skipped character halves the weight.  An insult with letters
inserted, doubled or split by dots therefore stays close to the plain one.  The
kernel is approximated from landmark strings (Nystroem), the machine is linear in
that space, and both fold into one table of weights per subsequence, so scoring a
string is a sum of table entries.

Labels belong to documents.  A toxic sentence is toxic through its worst word, so
training alternates: score the words of the labelled documents' sentences, take
the worst of each toxic document as its witnesses, and fit them against the words
of clean documents.  A logistic curve over a document's worst words gives its
probability.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.llm.rows import map_texts

#: Labelled documents of each class the machine is fitted on, at most.
PER_CLASS = 800
LANDMARKS = 256
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: Largest step from one character of a subsequence to the next.
GAP = 2
DECAY = 0.5
#: Longer strings are scored in overlapping parts of this length.
LONGEST = 24
#: Single letters in a row are read as one word: "s c u m".
SPELLED = re.compile(r"(?<!\S)(?:\S[ .*_-]){3,}\S(?!\S)")


def strings(text: str) -> set[str]:
    """The distinct lower-case words of a text, long ones in parts."""
    text = text.lower()
    found = set(text.split())
    for run in SPELLED.finditer(text):
        found.add(re.sub(r"[ .*_-]", "", run[0]))
    for word in [w for w in found if len(w) > LONGEST]:
        found.discard(word)
        found.update(word[i:i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return found


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, weight) of each word's gapped subsequences, one row per word.

    Weights are scaled by length so that long words do not score higher; the start
    of a word counts as a character.
    """
    codes = np.array(["^" + w for w in words])
    codes = codes.view(np.uint32).reshape(len(words), -1)
    width = codes.shape[1]
    codes = np.pad(codes, ((0, 0), (0, 3 * GAP)))
    buckets, weights = [], []
    for steps in product(range(1, GAP + 1), repeat=3):
        ends = np.cumsum((0, *steps))
        mixed = np.zeros((len(words), width), np.uint32)
        for end in ends:
            mixed = (mixed ^ codes[:, end:end + width]) * np.uint32(2_654_435_761)
            mixed ^= mixed >> np.uint32(15)
        buckets.append((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
        weights.append((codes[:, ends[-1]:ends[-1] + width] > 0) * np.float32(DECAY ** (ends[-1] - 3)))
    buckets, weights = np.hstack(buckets), np.hstack(weights)
    weights /= np.sqrt((weights ** 2).sum(1, keepdims=True)) + 1e-6
    return buckets, weights


def margins(words: list[str], table: np.ndarray) -> np.ndarray:
    buckets, weights = subsequences(words)
    return (table[buckets] * weights).sum(1)


def _fit_machine(positive: list[str], negative: list[str], rng) -> tuple[np.ndarray, float]:
    """Weight per subsequence, and bias, of the machine that parts the two lists."""
    half = LANDMARKS // 2
    pick = lambda xs: [xs[i] for i in rng.choice(len(xs), min(half, len(xs)), replace=False)]
    marks = subsequences(pick(positive) + pick(negative))
    # Only subsequences of landmarks can count towards a kernel value.
    held = np.unique(marks[0][marks[1] > 0])

    def dense(buckets, weights):
        rows = np.zeros((len(buckets), len(held) + 1), np.float32)
        at = np.searchsorted(held, buckets)
        at[held[np.minimum(at, len(held) - 1)] != buckets] = len(held)
        np.add.at(rows, (np.arange(len(buckets))[:, None], at), weights)
        return rows[:, :-1]

    table = dense(*marks)
    values, vectors = np.linalg.eigh((table @ table.T).astype(np.float64))
    kept = values > 1e-4 * values[-1]
    root = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    fold, words = table.T @ root, positive + negative
    x = [dense(*subsequences(words[i:i + 256])) @ fold for i in range(0, len(words), 256)]
    x = np.hstack([np.vstack(x), np.ones((len(words), 1), np.float32)])
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    weight = np.where(y > 0, 0.5 / len(positive), 0.5 / len(negative))
    # Squared hinge loss by Newton steps over the points inside the margin.
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        a = x[inside].astype(np.float64)
        aw = a * weight[inside, None]
        fresh = np.linalg.solve(aw.T @ a + 1e-5 * np.eye(len(w)), aw.T @ y[inside])
        if np.allclose(fresh, w, atol=1e-6):
            break
        w = fresh
    whole = np.zeros(BUCKETS, np.float32)
    whole[held] = fold @ w[:-1].astype(np.float32)
    return whole, float(w[-1])


class Model:
    """The folded machine and the curve from a document's worst words to 0..1."""

    def __init__(self, toxic: list[list[str]], clean: list[list[str]], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.table, self.bias, self.curve = np.zeros(BUCKETS, np.float32), 0.0, np.array([-3.0, 0, 0, 0, 0])
        toxic, clean = [w for w in toxic if w], [w for w in clean if w]
        if not toxic or not clean:
            return
        # To begin with, a subsequence weighs by how surely toxic documents hold it more often.
        share, size = [], len(toxic) + len(clean)
        for docs in (toxic, clean):
            held = np.zeros(BUCKETS)
            for words in docs:
                buckets, weights = subsequences(words)
                held[np.unique(buckets[weights >= 1e-6])] += 1
            share.append(held / len(docs))
        both = (share[0] * len(toxic) + share[1] * len(clean) + 1) / (size + 2)
        sure = (share[0] - share[1]) / np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(clean)))
        self.table = np.maximum(sure - 2, 0).astype(np.float32)
        pool = sorted({w for words in clean for w in words})
        innocent = set(pool)
        for _ in range(3):
            witnesses = set()
            for words in toxic:
                suspects = [w for w in words if w not in innocent]
                if suspects:
                    worst = margins(suspects, self.table)
                    witnesses.update(suspects[i] for i in np.argsort(-worst)[:2])
            if not witnesses:
                break
            hardest = np.argsort(-margins(pool, self.table))[:1_500]
            others = rng.choice(len(pool), min(1_500, len(pool)), replace=False)
            self.table, self.bias = _fit_machine(
                sorted(witnesses), [pool[i] for i in sorted({*hardest, *others})], rng)
        x = np.array([self.summary(words) for words in toxic + clean])
        y = np.r_[np.ones(len(toxic)), np.zeros(len(clean))]
        # The classes were drawn to be equally large; the curve is fitted on that balance.
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
            slope = x.T @ (p - y) + 0.1 * w
            w = w - np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        self.curve = w

    def summary(self, words: list[str]) -> np.ndarray:
        """One, the three worst margins and the logarithm of the number of words."""
        worst = np.full(3, -2.0)
        if words:
            top = -np.sort(-(margins(words, self.table) + self.bias))[:3]
            worst[:len(top)] = top
        return np.r_[1.0, worst, np.log1p(len(words)) / 5]

    def score(self, words: list[str]) -> float:
        return float(1 / (1 + np.exp(-(self.summary(words) @ self.curve).clip(-30, 30))))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic") -> Model:
    """Learn from up to ``PER_CLASS`` labelled documents of each class, chosen by a
    hash of their key.  A key labelled twice counts as toxic if either label does."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("__y"))
    drawn = [known.where(F.col("__y") == y).orderBy(F.xxhash64(key), key).limit(PER_CLASS) for y in (1, 0)]
    # The sample is at most 2 * PER_CLASS keys, so it is safe to broadcast.
    sample = F.broadcast(drawn[0].union(drawn[1]).withColumnRenamed(key, "__key"))
    rows = docs.join(sample, F.col(key) == F.col("__key")).select("__y", F.col(text).alias("__t"))
    found = map_texts(rows, ["__y"], lambda: lambda t: (sorted(strings(t)),), "words array<string>", "__t").toArrow()
    of = lambda y: [w.as_py() for w, is_y in zip(found["words"], found["__y"].to_pylist()) if is_y == y]
    return Model(of(1), of(0))


def score_toxicity(docs: DataFrame, keep: list[str], model: Model, text: str = "text") -> DataFrame:
    """``keep`` columns and ``score``, the probability that the document is toxic.

    Every distinct word of the whole text counts; empty texts are scored too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m, seen = shared.value, {}

        def per_text(t):
            words = strings(t)
            fresh = [w for w in words if w not in seen]
            if len(seen) + len(fresh) > 300_000:
                seen.clear()
                fresh = list(words)
            for i in range(0, len(fresh), 2_000):
                part = fresh[i:i + 2_000]
                seen.update(zip(part, (margins(part, m.table) + m.bias).tolist()))
            worst = sorted((seen[w] for w in words), reverse=True)[:3]
            x = np.r_[1.0, worst, [-2.0] * (3 - len(worst)), np.log1p(len(words)) / 5]
            return (float(1 / (1 + np.exp(-(x @ m.curve).clip(-30, 30)))),)

        return per_text

    return map_texts(docs, keep, make, "score double", text)


def keep_clean(docs: DataFrame, model: Model, limit: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with their columns."""
    scored = score_toxicity(docs.withColumn("__whole", F.struct(*docs.columns)), ["__whole"], model, text)
    return scored.where(F.col("score") < limit).select("__whole.*")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row, from its key written as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds
