"""Packing tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are cut into whole sequences as far as they fill them. What remains of each is gathered into
groups of about `GROUP` sequences, and differencing spreads a group over the least number of windows that
can hold it: it keeps merging the two partial partitions with the largest imbalances, the heaviest windows
of one onto the lightest of the other. The window count rises whenever the group exceeds the capacity. Few
windows end up a little too full; what they have too much moves to windows with room.

Each partition of the documents is packed on its own, without a shuffle, and holds one group in memory.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import in_small_batches, released, slices, text as text_of

SEQUENCE_TOKENS = 4096
GROUP = 128
END_OF_DOCUMENT = 2
#: A special token of the tokenizer that parts texts, and how many texts it parts at once.
SEPARATOR, AT_ONCE = "<|endoftext|>", 1000
#: Stretches of text whose ids a task remembers.
MOST_PARTS = 300_000
#: Characters of text whose tokens are in memory at once, give or take one document.
TEXT_BYTES = 4 << 20


@dataclass
class Piece:
    """Consecutive tokens of a document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length]),
                Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]))


def spread(sizes: list[int], k: int) -> list[list[int]]:
    """Items in k windows of nearly equal sums, by Karmarkar-Karp differencing."""
    n = len(sizes)
    halves: list[tuple[int, int]] = []
    heap = []
    for item, size in enumerate(sizes):
        sums, cells = np.zeros(k, np.int64), np.full(k, -1, np.int64)
        sums[0], cells[0] = size, item
        heap.append((-size, item, sums, cells))
    heapq.heapify(heap)
    for merge in range(n - 1):
        _, _, sums, cells = heapq.heappop(heap)
        _, _, others, other_cells = heap[0]
        sums, other_cells = sums + others[::-1], other_cells[::-1]
        both = np.flatnonzero((cells >= 0) & (other_cells >= 0))
        merged = np.maximum(cells, other_cells)
        merged[both] = n + len(halves) + np.arange(len(both))
        halves += zip(cells[both].tolist(), other_cells[both].tolist(), strict=True)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), n + merge, sums, merged[order]))
    windows = []
    for cell in heap[0][3].tolist() if heap else []:
        items, open_cells = [], [cell] if cell >= 0 else []
        while open_cells:
            cell = open_cells.pop()
            if cell < n:
                items.append(cell)
            else:
                open_cells += halves[cell - n]
        windows.append(items)
    return windows


def fill(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """The pieces in as few windows as can hold them, cut where a window would be too full."""
    sizes = [len(p.ids) for p in pieces]
    windows = [[pieces[i] for i in w] for w in spread(sizes, -(-sum(sizes) // capacity))]
    room = [capacity - sum(len(p.ids) for p in w) for w in windows]
    excess = []
    for w, window in enumerate(windows):
        while room[w] < 0:
            last = window.pop()
            kept, moved = last.cut(max(0, len(last.ids) + room[w]))
            room[w] += len(moved.ids)
            window += [kept] if len(kept.ids) else []
            excess.append(moved)
    free = sorted((w for w in range(len(windows)) if room[w] > 0), key=lambda w: room[w])
    while excess:
        piece = excess.pop()
        w = free[-1]
        placed, rest = piece.cut(min(room[w], len(piece.ids)))
        windows[w].append(placed)
        room[w] -= len(placed.ids)
        if not room[w]:
            free.pop()
        if len(rest.ids):
            excess.append(rest)
    return windows


def encoded(parts: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all parts, and where those of each start and how many they are.

    Parts go to the tokenizer many at a time, between special tokens; those that hold it go alone."""
    special = tokenizer.token_to_id(SEPARATOR)
    alone = {i: tokenizer.encode(p, add_special_tokens=False).ids for i, p in enumerate(parts) if SEPARATOR in p}
    clean = ["" if i in alone else p for i, p in enumerate(parts)] if alone else parts
    texts = [SEPARATOR.join([*clean[i : i + AT_ONCE], ""]) for i in range(0, len(clean), AT_ONCE)]
    ids = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4") for t in texts]
    table = np.concatenate([*ids, np.zeros(0, "<u4")])
    ends = np.flatnonzero(table == special)
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    lengths = ends - starts
    for i, own in alone.items():
        starts[i], lengths[i] = len(table), len(own)
        table = np.append(table, np.array(own, "<u4"))
    return table, starts, lengths


class Vocabulary:
    """The ids of the stretches between blanks that a task has met. The tokenizer must ignore the case of
    ASCII letters, drop blanks and never join what they part, or letters with the points and commas behind."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.table, self.starts, self.lengths = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, parts: list[str]) -> np.ndarray:
        """The number of each part."""
        if len(self.numbers) > MOST_PARTS:
            self.forget()
        new = [p for p in parts if p not in self.numbers]
        if new:
            table, starts, lengths = encoded(new, self.tokenizer)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.starts = np.concatenate((self.starts, starts + len(self.table)))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.table = np.concatenate((self.table, table))
        return np.fromiter((self.numbers[p] for p in parts), np.int64, len(parts))

    def token_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        plain = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        plain = pc.replace_substring_regex(plain, r"([a-z])([.,]+) ", r"\1 \2 ")
        # Special tokens are told by their case.
        parts = pc.split_pattern(pc.if_else(pc.match_substring(texts, "<|"), texts, plain), " ")
        coded = parts.flatten().dictionary_encode()
        codes = self.learn(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(parts).to_numpy())
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            own = codes[start:end]
            size = self.lengths[own]
            yield self.table[np.arange(size.sum()) + np.repeat(self.starts[own] - np.cumsum(size) + size, size)]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
    end: int = END_OF_DOCUMENT,
) -> DataFrame:
    """A row for each piece of a document: doc_id, start (tokens of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, and offset in that sequence.

    A document is its text's ids and the id `end`; a null or empty text has just that one. Repeated rows are
    packed each. `tokenizer_file` is a word-level-split tokenizer that every executor can read.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(tokenizer_file)
        number = TaskContext.get().partitionId() << 33

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in range(7)]
            for window in windows:
                offset = 0
                for p in window:
                    row = (p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += len(p.ids)
                number += 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        waiting, size = [], 0
        for whole in batches:
            for batch in slices(whole, TEXT_BYTES):
                full = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), known.token_ids(batch.column(1)), strict=True):
                    piece = Piece(doc_id, len(ids) + 1, 0, np.append(ids, np.array(end, "<u4")))
                    while len(piece.ids) >= capacity:
                        first, piece = piece.cut(capacity)
                        full.append([first])
                    if len(piece.ids):
                        waiting.append(piece)
                        size += len(piece.ids)
                    if size >= GROUP * capacity:
                        yield rows(fill(waiting, capacity))
                        waiting, size = [], 0
                if full:
                    yield rows(full)
        if waiting:
            yield rows(fill(waiting, capacity))

    names = [part.split()[0] for part in schema.split(", ")]
    return in_small_batches(docs.select(F.col(id).cast("long"), text_of(text))).mapInArrow(lambda batches: released(run(batches)), schema)
