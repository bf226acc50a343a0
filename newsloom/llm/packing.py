"""Packing documents into training sequences of equal length and balanced attention cost.

A document's cost in a sequence grows with its length and, through attention, with its square.
Documents are placed in descending order, each into the cheapest sequence that still has room
for all of it. Sequences hold exactly as many tokens as there are, so a document that fits
nowhere whole is cut to fill what room is left, and nothing is padded: what doesn't fill a last
sequence goes to shorter ones whose lengths are powers of two.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

END_ID = 1
WINDOW_TOKENS = 4_000_000

# How byte-level BPE splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")


# Longer runs of white space exhaust the stack of the fast tokenizer's pattern matching.
LONG_RUN = 50_000
_LONG_RUN = re.compile(rf"\s{{{LONG_RUN}}}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary of a byte-level BPE.

    Printable characters of Latin-1 stand for themselves, the letters from code
    point 256 on for the other bytes in ascending order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Texts to token ids by the byte-level BPE of a ``tokenizers`` JSON file.

    Two programs give the same ids: a fast one for nearly all texts, and
    ``tokenizers`` itself for those that hold a special token's name or a very long run of white
    space.
    """

    def __init__(self, file: bytes):
        content = json.loads(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte = byte_letters()
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in special}
        self.names, self.file, self.whole = tuple(special), file, None
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks=ranks)

    def __call__(self, text: str) -> np.ndarray:
        if (any(name in text for name in self.names)
                or len(text) >= LONG_RUN and _LONG_RUN.search(text)):
            self.whole = self.whole or Tokenizer.from_buffer(self.file)
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


def capacities(tokens: int, length: int) -> np.ndarray:
    """Sequence lengths that hold ``tokens`` exactly: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return np.array([length] * full + powers, np.int64)


def place(lengths: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover all documents."""
    room = capacities(int(lengths.sum()), length)
    size, cost, pieces = room.copy(), np.zeros(len(room)), []

    def put(doc: int, start: int, n: int, sequence: int) -> None:
        pieces.append((doc, start, n, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= n
        cost[sequence] += n + n * n / length

    whole, rest = np.divmod(lengths, length)
    sequence = 0
    for doc in np.flatnonzero(whole):
        for i in range(whole[doc]):
            put(int(doc), i * length, length, sequence)
            sequence += 1
    for doc in np.argsort(-rest, kind="stable")[:np.count_nonzero(rest)]:
        start, left = int(whole[doc] * length), int(rest[doc])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            best = int(fits.argmin())
            if fits[best] == np.inf:
                best = int(room.argmax())
            n = min(left, int(room[best]))
            put(int(doc), start, n, best)
            start, left = start + n, left - n
    return pieces


def pack_documents(docs: DataFrame, tokenizer: bytes, length: int = 2048,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the content of a JSON file
    of the ``tokenizers`` library with a byte-level BPE. A document is its text's token ids
    and an end id; a null text counts as empty. Returns ``doc_id``, ``start`` and
    ``length`` of the piece in the document, ``ids`` (its token ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Every task packs the documents it reads, in windows of ``window_tokens`` or
    one longer document, so nothing is shuffled and memory stays bounded. A window
    leaves what doesn't fill a whole sequence to the next one, so only the last sequences of a task
    are short. Sequence ids follow the order of the partitions and of the windows in them.
    Repeated rows are packed as often as they occur; an empty table gives no
    pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        window, tokens = [], 0  # documents as (id, token ids, start of what is left of them)

        def packed(spare: int) -> pd.DataFrame:
            """All of the window but its last ``spare`` tokens, which stay in it."""
            nonlocal sequence, window
            lengths = np.array([len(ids) - begin for _, ids, begin in window])
            left = np.minimum(lengths, np.maximum(0, lengths.cumsum() - (lengths.sum() - spare)))
            pieces = place(lengths - left, length)
            rows = [(window[d][0], window[d][2] + start, n,
                     window[d][1][window[d][2] + start:window[d][2] + start + n].tobytes(),
                     len(window[d][1]), sequence + s, offset) for d, start, n, s, offset in pieces]
            sequence += 1 + max(p[3] for p in pieces)
            window = [(doc_id, ids, len(ids) - n)
                      for (doc_id, ids, _), n in zip(window, left.tolist(), strict=True) if n]
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens",
                                               "sequence_id", "offset"]).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text or ""), END_ID).astype("<u4")
                window.append((None if pd.isna(doc_id) else int(doc_id), ids, 0))
                tokens += len(ids)
                if tokens >= max(length, window_tokens):
                    tokens %= length
                    yield packed(tokens)
        if window:
            yield packed(0)

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")
