"""Document quality without labels: voting heuristics, EM, and a hashed linear scorer.

Each labeller looks at one trait of a text and votes good, bad or nothing.  How
often every pattern of votes occurs is counted over all documents in Spark; there
are at most ``3 ** labellers`` patterns, so the table that reaches the driver is
bounded.  Expectation-maximisation finds from it how reliable each labeller is
and, for each pattern, the probability that the document is good.  Those
probabilities are the labels of a logistic scorer over hashed features, fitted on
a bounded sample of the distinct texts and applied to every document.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.rows import map_texts

#: Distinct texts the scorer is fitted on, never more; with ``BUCKETS`` floats each
#: they take 65 MB on the driver.
SAMPLE = 4_000
BUCKETS = 4_096
SENTENCE = re.compile(rb"[.!?\n]+")
_PROSE_MARKS = b".,;:'\"-()?"


def _byte_kinds() -> np.ndarray:
    """A small number per byte: letter case, digit, space, and marks that matter."""
    kinds = np.full(256, 1, np.int64)
    for b in range(128):
        c = chr(b)
        kinds[b] = (1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 5 if c == "\n" else
                    4 if c.isspace() else 6 + ".,!|".index(c) if c in ".,!|" else 10 if b in _PROSE_MARKS else 11)
    return kinds


_KINDS = _byte_kinds()
_ODD_ENDS = bytes(b for b in range(33, 127) if _KINDS[b] in (8, 9, 11))
#: Bucket of every run of four kinds.
_HASHED = np.arange(12 ** 4) * 2_654_435_761 % 4_294_967_291 % BUCKETS


def traits(data: bytes) -> np.ndarray:
    """Shares between 0 and 1 (or small rates) the labellers judge by."""
    words = data.split()
    n = max(1, len(words))
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=12)
    letters, size = max(1, kinds[1] + kinds[2]), max(1, len(data))
    sentences = [s for s in SENTENCE.split(data) if len(s) > 8]
    return np.array([
        kinds[11] / size,                                                  # symbols that prose lacks
        kinds[2] / letters,                                                # capitals
        sum(map(bytes.__eq__, words, words[1:])) / n,                      # a word said twice in a row
        1 - len(set(words)) / n if n >= 40 else np.nan,                    # words said before
        kinds[9] / n,                                                      # column bars
        kinds[8] / n,                                                      # exclamation marks
        1 - len(set(sentences)) / len(sentences) if len(sentences) > 3 else np.nan,  # sentences said before
        sum(w[-1] in _ODD_ENDS for w in words) / n,                        # words that end oddly
        sum(map(bytes.isupper, words)) / n,                                # words all in capitals
    ])


#: Per trait: at most this is good, at least that is bad; between them, or where a
#: text is too short to tell, there is no vote.
LIMITS = np.array([[.01, .05], [.15, .40], [.05, .20], [.45, .70], [.02, .10], [.05, .30], [.30, .60], [.05, .20],
                   [.15, .50]])


def votes(values: np.ndarray) -> np.ndarray:
    """0 bad, 1 no vote, 2 good, per labeller."""
    return 1 + (values <= LIMITS[:, 0]).astype(int) - (values >= LIMITS[:, 1])


def pattern(text: str) -> int:
    """All votes on a text as one number in base 3."""
    return int(votes(traits(text.encode())) @ 3 ** np.arange(len(LIMITS)))


def label_patterns(patterns: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Probability of good quality for each pattern, by expectation-maximisation over
    how often each labeller that votes calls good and bad documents bad."""
    cast = patterns[:, None] // 3 ** np.arange(len(LIMITS)) % 3
    bad, voted = (cast == 0).astype(float), cast != 1
    good = np.where(bad.any(1), 0.05, 0.95)
    for _ in range(rounds):
        chance = []
        for belief in (1 - good, good):
            weight = belief * counts
            rate = (weight @ bad + 0.1) / (weight @ voted + 1)
            chance.append(np.log(weight.sum() + 1) + (np.where(bad > 0, np.log(rate), np.log1p(-rate)) * voted).sum(1))
        good = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return good


def features(text: str) -> np.ndarray:
    """Hashed features: runs of four character kinds, and each trait's size class."""
    data = text.encode()
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    found = np.zeros(BUCKETS, np.float32)
    if len(kinds) >= 4:
        grams = ((kinds[:-3] * 12 + kinds[1:-2]) * 12 + kinds[2:-1]) * 12 + kinds[3:]
        found += np.sqrt(np.bincount(_HASHED[grams], minlength=BUCKETS) / len(grams))
    steps = np.floor(np.sqrt(np.nan_to_num(traits(data), nan=1.2)).clip(0, 1.1) * 12).astype(np.int64)
    np.add.at(found, (np.arange(len(steps)) * 7_919 + steps * 104_729 + 17) % BUCKETS, 1.0)
    return found


def fit_scorer(x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) of a logistic scorer for labels in 0..1."""
    x, y = np.hstack([x, np.ones((len(x), 1), np.float32)]), y.astype(np.float32)
    w, speed, seen = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-(x @ w).clip(-30, 30))) - y) / len(x) + decay * w
        speed = 0.9 * speed + 0.1 * slope
        seen = 0.99 * seen + 0.01 * slope ** 2
        w = w - 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(seen / (1 - 0.99 ** step)) + 1e-8)
    return w


def distinct_sample(docs: DataFrame, most: int, text: str = "text") -> DataFrame:
    """``text`` of ``most`` distinct texts, or of all if there are fewer.

    Every distinct text is as likely to be drawn as any other, however many copies it
    has; NULL and empty texts together count as one.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    last = texts.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    return texts.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text")).select("text")


def score_quality(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and ``score``, the probability that the document is good.

    A NULL or empty text gets the votes its traits of zero earn and is scored like
    any other.
    """
    seen = (map_texts(docs, [], lambda: lambda t: (pattern(t),), "pattern int", text)
            .groupBy("pattern").count().toPandas())
    if seen.empty:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    known = dict(zip(seen["pattern"], label_patterns(seen["pattern"].to_numpy(), seen["count"].to_numpy(float))))

    def learned(t):
        x = features(t)
        at = np.flatnonzero(x)
        return float(known[pattern(t)]), at.tolist(), x[at].tolist()

    rows = map_texts(distinct_sample(docs, SAMPLE, text), [], lambda: learned,
                     "label double, at array<int>, x array<float>").toArrow()
    x = np.zeros((rows.num_rows, BUCKETS), np.float32)
    for row, at, values in zip(x, rows["at"], rows["x"]):
        row[at.values.to_numpy()] = values.values.to_numpy()
    weights = fit_scorer(x, rows["label"].to_numpy())

    def scored(t):
        return (float(1 / (1 + np.exp(-np.clip(features(t) @ weights[:-1] + weights[-1], -30, 30)))),)

    return map_texts(docs, keep, lambda: scored, "score double", text)


def keep_good(docs: DataFrame, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their columns."""
    scored = score_quality(docs.withColumn("__whole", F.struct(*docs.columns)), ["__whole"], text)
    return scored.where(F.col("score") >= least).select("__whole.*")
