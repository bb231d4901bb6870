"""Pack tokenised documents into training sequences of fixed length with best-fit decreasing.

Each task packs the documents it reads, in buffers of bounded size, so token
ids are never shuffled. A document longer than a sequence is first cut into
full sequences; what is left goes, longest first, into the open sequence with
the least room that still holds it. In the end the emptiest sequences are taken
apart to fill the rooms of the others, so that little padding remains however
few documents a task reads.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Remainders packed together, at most: their ids are held in memory meanwhile.
BUFFER_TOKENS = 16_000_000

SMALL_ROOM = 8  # tokens of padding that are not worth cutting a document for

# How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by remaining room, with a segment tree over the rooms that have any."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.present = [False] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def _mark(self, room: int, value: bool) -> None:
        node = room + self.leaves
        self.present[node] = value
        while node > 1:
            node //= 2
            self.present[node] = self.present[2 * node] or self.present[2 * node + 1]

    def put(self, room: int, sequence: int) -> None:
        if not self.by_room[room]:
            self._mark(room, True)
        self.by_room[room].append(sequence)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of at least ``length``: (room, sequence), or None."""
        node = length + self.leaves
        if not self.present[node]:
            while node > 1 and (node % 2 or not self.present[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.present[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self._mark(room, False)
        return room, sequence


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset of each piece (1 to ``capacity`` tokens long), and the number of sequences."""
    open_, used = OpenSequences(capacity), 0
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_.tightest(lengths[i])
        if found is None:
            found = (capacity, used)
            used += 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > lengths[i]:
            open_.put(room - lengths[i], sequence[i])
    return sequence, offset, used


def _take(parts: list[tuple[int, int, int]], tokens: int) -> list[tuple[int, int, int]]:
    """Remove up to so many tokens from the end of a list of parts (piece, start, length) and return them."""
    taken = []
    while parts and tokens:
        piece, start, length = parts.pop()
        now = min(length, tokens)
        taken.append((piece, start, now))
        if now < length:
            parts.append((piece, start + now, length - now))
        tokens -= now
    return taken


def fill_rooms(sequences: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Fill the rooms of the fullest sequences with parts of the emptiest ones.

    At most one sequence is left with much room; it is cut into sequences whose
    lengths are powers of two, which need no padding.
    """
    size = lambda parts: sum(length for _, _, length in parts)
    waiting, filled, left = deque(sorted(sequences, key=size)), [], []
    while waiting or left:
        target = waiting.pop() if waiting else []
        room = capacity - size(target)
        while room >= SMALL_ROOM and (left or waiting):
            left = left or waiting.popleft()
            more = _take(left, room)
            target += more
            room -= size(more)
        filled.append(target)
    if filled and capacity - size(filled[-1]) >= SMALL_ROOM:
        last = filled.pop()
        tokens = size(last)
        filled += [_take(last, 1 << bit) for bit in range(tokens.bit_length()) if tokens >> bit & 1]
    return filled


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level ``tokenizers`` file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    byte = _byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(path: str, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit numbers; special tokens written out in it count as such."""
    try:
        ids = load_encoder(path).encode(text, allowed_special="all")
    except ValueError:  # the fast encoder can't split runs of about a million blanks
        ids = _load_tokenizer(path).encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes()


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece of a document.

    A document's tokens are its text's ids (null and empty texts: none)
    followed by ``end_id``. Returns ``doc_id``, ``start`` (the document's tokens
    before the piece), ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence. Rows are packed one by one, so repeated rows and rows without
    an id are packed too; texts of any length are encoded whole. An empty table
    gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 36
        held, rest, tokens = [], [], 0
        end = end_id.to_bytes(4, "little")

        def placed() -> pd.DataFrame:
            nonlocal first, held, rest, tokens
            sequence, _, used = best_fit_decreasing([len(p[2]) // 4 for p in rest], capacity)
            sequences, rows = [[] for _ in range(used)], held
            for i, s in enumerate(sequence):
                sequences[s].append((i, 0, len(rest[i][2]) // 4))
            for parts in fill_rooms(sequences, capacity):
                offset = 0
                for i, start, length in parts:
                    doc_id, before, ids, n = rest[i]
                    rows.append((doc_id, before + start, ids[4 * start : 4 * (start + length)], n, first, offset))
                    offset += length
                first += 1
            held, rest, tokens = [], [], 0
            return pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, body in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = (encode(tokenizer_path, body) if isinstance(body, str) else b"") + end
                n = len(ids) // 4
                full = n - n % capacity
                for start in range(0, full, capacity):
                    held.append((doc_id, start, ids[4 * start : 4 * (start + capacity)], n, first, 0))
                    first += 1
                if full < n:
                    rest.append((doc_id, full, ids[4 * full :], n))
                tokens += n
                if tokens >= BUFFER_TOKENS:
                    yield placed()
        if held or rest:
            yield placed()

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, PIECES)
