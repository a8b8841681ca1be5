"""Byte-pair encoding and decoding by forced boundaries.

If no vocabulary token holds byte ``a`` directly followed by byte ``b``, no merge
can ever join them, so a text can be cut between them with certainty, whatever
stands around them.  The pairs are read off the vocabulary.  Where a cut can't change the
split into words either, the fragments on both sides are encoded on their own and
their ids are concatenated.  Each call encodes one fragment, however long the text is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import pairwise

import regex
import tiktoken
from pyspark.sql import DataFrame

from pantry.llm.rows import map_texts

#: The split pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Places where a cut can't change how the pattern splits what stands beside it: before
#: white space, and between other characters well clear of an apostrophe.
CUTTABLE = regex.compile(r"(?<=\S)(?=\s)|(?<=[^\s'][^\s'][^\s'])(?=[^\s'])")
#: Characters after which the next certain cut is taken.
FRAGMENT = 256


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a printable letter: itself where it
    prints, else the next free code point from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes and special strings of a byte-level BPE file, and the byte pairs
    that occur inside its tokens.  Ids of ordinary tokens must follow merge order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        self.ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes = [b""] * (max([*self.ranks.values(), *self.special.values()]) + 1)
        for token, i in [*self.ranks.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.bytes[i] = token
        self.inner_pairs = {pair for token in self.ranks for pair in pairwise(token)}


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 50k byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


class Encoder:
    """Encodes whole texts, one certain fragment after the other."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merge = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=vocabulary.ranks,
                                       special_tokens={}).encode_ordinary
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def fragments(self, text: str):
        """``text`` in pieces that end at certain cuts, each a little over ``FRAGMENT`` long."""
        start, inner = 0, self.vocabulary.inner_pairs
        while len(text) - start > FRAGMENT:
            for found in CUTTABLE.finditer(text, start + FRAGMENT):
                cut = found.start()
                if (text[cut - 1].encode()[-1], text[cut].encode()[0]) not in inner:
                    break
            else:
                break
            yield text[start:cut]
            start = cut
        yield text[start:]

    def encode(self, text: str) -> list[int]:
        """Token ids; strings of special tokens inside the text become those tokens."""
        special, ids = self.vocabulary.special, []
        parts = self.special.split(text) if any(s in text for s in special) else [text]
        for part in parts:
            if part in special:
                ids.append(special[part])
            else:
                for fragment in self.fragments(part):
                    ids += self.merge(fragment)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 bytes the ids stand for."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids))


def with_encoder(df: DataFrame, keep: list[str], per_text: Callable[[Encoder, str], tuple],
                 fields: str, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``keep`` columns plus ``per_text(encoder, text)`` of each row.

    The vocabulary travels as a broadcast; its size is that of the file.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = Encoder(shared.value)
        return lambda t: per_text(encoder, t)

    return map_texts(df, keep, make, fields, text)


def encode_documents(df: DataFrame, keep: list[str], vocabulary: Vocabulary,
                     text: str = "text") -> DataFrame:
    """``keep`` columns, ``ids`` (token ids of the whole text) and ``decoded``.

    A NULL or empty text has no ids and decodes to an empty string.
    """
    def per_text(encoder, t):
        ids = encoder.encode(t)
        return ids, encoder.decode(ids).decode()

    return with_encoder(df, keep, per_text, "ids array<int>, decoded string", vocabulary, text)
