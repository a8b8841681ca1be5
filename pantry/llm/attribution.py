"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, so
sums over sections drift from what a model reads.  Here the document is encoded
once, every token keeps the character span it covers, and spans are joined to
the section intervals by binary search over sorted bounds.

Boundary rule: a token belongs to the section that holds its first character; a
token that holds no first byte of a character (the tail of a split character)
goes with the character it continues.  Counts therefore always add up to the
document's token count.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.bpe import Vocabulary, with_encoder

#: A section ends with a run of line ends, which belongs to it.
SECTION = re.compile(r"[^\n]*\n+|[^\n]+")


def section_bounds(text: str) -> list[int]:
    """Start of every section and the end of the last; [0, 0] for an empty text."""
    return [0, *(m.end() for m in SECTION.finditer(text))] if text else [0, 0]


def section_token_counts(df: DataFrame, keep: list[str], vocabulary: Vocabulary,
                         text: str = "text") -> DataFrame:
    """One row per section: ``keep`` columns, ``section`` (from 0), ``start_char``,
    ``end_char``, ``n_tokens``, ``n_crossing`` (its tokens that reach into the next
    section) and ``doc_tokens``.

    A NULL or empty text is one empty section without tokens.
    """
    # Characters that begin inside each token: all bytes but UTF-8 continuations.
    chars = np.array([sum(b & 0xC0 != 0x80 for b in t) for t in vocabulary.bytes], np.int64)
    shared = df.sparkSession.sparkContext.broadcast(chars)

    def per_text(encoder, t):
        bounds = np.array(section_bounds(t), np.int64)
        widths = shared.value[np.array(encoder.encode(t), np.int64)]
        ends = np.cumsum(widths)
        starts = np.where(widths > 0, ends - widths, ends - 1)
        owner = np.searchsorted(bounds[1:], starts, side="right")
        crossing = owner[ends > bounds[1:][owner]] if len(ends) else owner
        n = len(bounds) - 1
        counts, crossed = np.bincount(owner, minlength=n), np.bincount(crossing, minlength=n)
        rows = zip(range(n), bounds[:-1].tolist(), bounds[1:].tolist(), counts.tolist(), crossed.tolist())
        return [dict(zip(("section", "start_char", "end_char", "n_tokens", "n_crossing"), r))
                for r in rows], len(widths)

    fields = ("sections array<struct<section:int,start_char:bigint,end_char:bigint,"
              "n_tokens:bigint,n_crossing:bigint>>, doc_tokens bigint")
    counted = with_encoder(df, keep, per_text, fields, vocabulary, text)
    return counted.select(*keep, F.inline("sections"), "doc_tokens")
