"""Archives written and read back, whole and damaged.  All pages are made up for the tests."""

import gzip
import hashlib
import random

from pantry.llm import warc

LONG = "<p>" + "same text " * 30 + "</p>"
PAGES = [(3, "http://a.example/ü x\r\nInjected: 1", LONG), (1, "http://b.example/", LONG), (2, None, LONG + "é"), (4, "", "short"),
         (5, "http://a.example/5", "short"), (6, "http://a.example/6", None), (7, "http://a.example/7", "WARC/1.1\r\n\r\n" * 40),
         (8, "http://a.example/8", "x" * 300_000)]


def test_archives_hold_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id bigint, url string, html string, digest string, first int")
    warc.write_archives(pages.repartition(2), str(tmp_path / "archives"))
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        r, payload = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:1>") if page_id == 3 else ("response", None))
        assert r.payload == (b"" if page_id == 3 else payload)
    for path in (tmp_path / "archives").glob("part-*"):
        assert gzip.decompress(path.read_bytes()).count(b"WARC-Type: ") >= 1
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def records(n, seed=5):
    rng = random.Random(seed)
    for i in range(n):
        body = bytes(rng.randrange(256) for _ in range(rng.randrange(400)))
        yield warc.record(str(i), "http://a.example/", body, hashlib.sha256(body).hexdigest(), len(body), None, "2026-01-01T00:00:00Z")


def test_damage_costs_only_the_records_it_hits():
    for pack in (lambda r: gzip.compress(r, mtime=0), lambda r: r):
        parts = [pack(r) for r in records(30)]
        ends = [sum(map(len, parts[:i + 1])) for i in range(30)]
        rng = random.Random(6)
        for _ in range(60):
            data, hit = bytearray(b"".join(parts)), set()
            for _ in range(3):  # Deliberately corrupted bytes.
                at = rng.randrange(len(data))
                data[at] ^= 1 + rng.randrange(255)
                hit.add(next(i for i, end in enumerate(ends) if at < end))
            found = list(warc.salvage(bytes(data)))
            kept = {int(r.record_id[10:-1]) for _, _, r in found if r.record_type == "response" and r.record_id and r.record_id[10:-1].isdigit()}
            assert kept >= set(range(30)) - hit
            covered = sorted((o, length) for o, length, _ in found)
            assert sum(length for _, length in covered) == len(data)
            assert all(a + length == b for (a, length), (b, _) in zip(covered, covered[1:]))


def test_cut_and_foreign_bytes():
    parts = [gzip.compress(r, mtime=0) for r in records(4)]
    whole = [(o, r.record_type) for o, _, r in warc.salvage(b"junk" + b"".join(parts)[:-5])]
    assert [kind for _, kind in whole] == ["gap", "response", "response", "response", "gap"]
    one_member = list(warc.salvage(gzip.compress(b"".join(records(4)))))
    assert len(one_member) == 4
