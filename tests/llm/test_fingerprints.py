"""Order MinHash and source targets against plain Python.  All rows are made up for the tests."""

import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from pantry.llm import fingerprints, mixing

LOW = (1 << fingerprints.POSITION_BITS) - 1


def xx(value, seed=42):
    """Spark's xxhash64 of one value, as a signed number; integers carry their width."""
    data = value.encode() if isinstance(value, str) else value[0].to_bytes(value[1], "little", signed=True)
    return int.from_bytes(xxhash.xxh64_digest(data, seed % 2 ** 64), "big", signed=True)


def plain_fingerprint(text):
    """Every order tried on every k-mer."""
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = [w for w in text.split(" ") if w] or [""]
    seen, kmers = Counter(), []
    for i, word in enumerate(words):
        pair = xx(words[i + 1], xx(word)) if i + 1 < len(words) else xx(word)
        pair >>= fingerprints.POSITION_BITS
        kmers.append((xx((seen[pair], 4), xx((pair, 8))) & ~LOW | i))
        seen[pair] += 1
    digits = ""
    for order in range(fingerprints.FUNCTIONS):
        start = -2 ** 63 + order * 2 ** 64 // fingerprints.FUNCTIONS
        first = sorted(kmers, key=lambda x: (x - start) % 2 ** 64)[:2]
        first = sorted(first * (1 if len(first) == 2 else 2), key=lambda x: x & LOW)
        h = 42
        for x in first:
            h = xx((x >> fingerprints.POSITION_BITS, 8), h)
        digits += f"{h & 0xFFFF:04x}"
    return digits


def test_fingerprints_equal_plain_ones(spark):
    rng = random.Random(3)
    texts = ["", " ", "one", "a b", "a a a a a a", "tab\tand\nline  twice", "é ü ß 漢字",
             *[" ".join(rng.choice(["a", "bee", "sea", f"w{rng.randrange(900)}"]) for _ in range(n))
               for n in (3, 7, 31, 32, 33, 200, 3000)]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(len(texts), None)], "n int, text string")
    found = {r.n: r.fp for r in fingerprints.with_fingerprint(df, "text", "fp").collect()}
    assert found == {i: plain_fingerprint(t) for i, t in enumerate([*texts, ""])}


def test_small_edits_show_in_long_texts(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(5000)}" for _ in range(4000)]
    moved = words[2000:] + words[:2000]
    few = [w if i % 100 else "new" for i, w in enumerate(words)]
    df = spark.createDataFrame([(" ".join(words), " ".join(moved), " ".join(few))], "a string, b string, c string")
    for name in "abc":
        df = fingerprints.with_fingerprint(df, name, f"f{name}")
    moved, few = df.select(fingerprints.likeness(F.col("fa"), F.col("fb")), fingerprints.likeness(F.col("fa"), F.col("fc"))).first()
    assert moved < 0.8 < few < 1


def plain_targets(sizes, weights, share, max_rate):
    """Cap the sources above their limit and share the rest anew, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        each = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if each[s] > max_rate * sizes[s]}
        if not above:
            return target | each
        for s in above:
            target[s] = max_rate * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def test_targets_equal_plain_sharing(spark):
    rng = random.Random(5)
    for _ in range(6):
        sizes = {s: rng.choice([0, 5, 40, 300, 9000]) for s in rng.sample(["a", "B", "é", "", "zz", "c", "d"], 5)}
        sizes[None] = 70
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        found = {r.source: r.target for r in mixing.source_targets(table, [3, 1, 2], 1.5, 2.0).collect()}
        expected = plain_targets(sizes, [3, 1, 2], 1.5, 2.0)
        assert found.keys() == expected.keys()
        assert all(abs(found[s] - expected[s]) < 1e-6 * max(1, expected[s]) for s in found), (sizes, found, expected)
