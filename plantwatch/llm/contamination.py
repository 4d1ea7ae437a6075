"""Benchmark decontamination: an FM-index over each shard of training text finds benchmark phrases.

A phrase is `size` consecutive words of a benchmark item; a shorter item is one phrase. Words are runs of
ASCII letters and digits (lower-cased) and non-ASCII characters. Every shard of documents is indexed as a
sequence of word numbers: the Burrows-Wheeler transform lies in a wavelet matrix, all phrases are searched
backwards at once through its ranks, and occurrences are located by walking back to sampled suffix
positions. Overlapping occurrences merge into removal spans.

Words that no phrase has, and stretches between them that are shorter than the shortest phrase, can't
be part of an occurrence and aren't indexed. The benchmark is handed to the tasks in blocks of at most
`BLOCK_WORDS` words, so its size doesn't limit the search: each further block is one more pass over the
same rows, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import extend, utf8

PHRASE_WORDS = 10
BLOCK_WORDS = 1_000_000
SAMPLE_EVERY = 16
#: Maps the bytes of a text to lower-case word bytes and blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
WORD = re.compile(rb"[^ ]+")
FOUND = "n_words long, item_ids array<string>, removal_spans array<struct<start: long, end: long>>"


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Bits:
    """A bit sequence that counts the ones before any position."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self.blocks = np.zeros(len(flags) // 64 + 1, "<u8")
        self.blocks.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.blocks[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletMatrix:
    """Symbols in levels of bits, the highest first; ones stand behind zeros on the next level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            flags = (symbols >> bit) & 1 == 1
            self.levels.append((bit, Bits(flags), len(symbols) - int(flags.sum())))
            symbols = np.concatenate((symbols[~flags], symbols[flags]))

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the next of each symbol from that position on stands behind the last level."""
        for bit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def get(self, at: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(at), np.int64)
        for bit, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.ones(at)
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return symbols


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Each 0 is a gap that differs from all others and sorts first."""
    n, gaps = len(symbols), symbols == 0
    key = np.where(gaps, np.cumsum(gaps) - 1, gaps.sum() + symbols).astype(np.int64)
    order, step = np.argsort(key, kind="stable"), 0
    while True:
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = places = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        if places[-1] == n - 1:
            return order
        step = step * 2 or 1
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")


class FMIndex:
    """Counts and locates symbol phrases in a text of positive symbols with gaps (0), the last one included."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.size = len(symbols)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        self.matrix = WaveletMatrix(last, largest)
        every = np.arange(largest + 1)
        self.origin = self.matrix.follow(every, np.zeros(largest + 1, np.int64))
        # A walk ends behind a gap at the latest, so that it never has to step over one.
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.sampled, self.positions = Bits(sampled), order[sampled]

    def back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The row that the symbol and the row's suffix would have."""
        return self.first[symbols] + self.matrix.follow(symbols, rows) - self.origin[symbols]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the phrases, which are rows of symbols that end in the last column."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for j in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > j) & (low < high))
            symbols = phrases[live, -1 - j]
            low[live], high[live] = self.back(symbols, low[live]), self.back(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in these rows."""
        found, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            done = self.sampled.get(rows)
            found[walking[done]] = self.positions[self.sampled.ones(rows[done])] + steps
            walking, rows, steps = walking[~done], rows[~done], steps + 1
            rows = self.back(self.matrix.get(rows), rows)
        return found


@dataclass
class PhraseBlock:
    """Phrases of some benchmark items, as numbers of their words."""

    size: int
    numbers: dict[bytes, int] = field(default_factory=dict)
    items: dict[tuple[int, ...], set[str]] = field(default_factory=dict)
    n_words: int = 0

    def add(self, item_id: str, item_words: list[bytes]) -> None:
        ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in item_words]
        for start in range(max(1, len(ids) - self.size + 1)):
            self.items.setdefault(tuple(ids[start : start + self.size]), set()).add(item_id)
        self.n_words += len(ids)

    def table(self) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        lengths = np.array([len(p) for p in self.items], np.int64)
        phrases = np.zeros((len(self.items), self.size), np.int64)
        for row, phrase in zip(phrases, self.items, strict=True):
            row[self.size - len(phrase) :] = phrase
        return phrases, lengths, [sorted(x) for x in self.items.values()]


def phrase_blocks(items: DataFrame, item_id: str, text: str, size: int) -> Iterator[PhraseBlock]:
    """Reads the benchmark partition by partition; items without words have no phrases."""
    block = PhraseBlock(size)
    for row in items.select(F.col(item_id).cast("string"), utf8(text)).toLocalIterator():
        if found := words(bytes(row[1])):
            block.add(row[0] if row[0] is not None else "", found)
        if block.n_words >= BLOCK_WORDS:
            yield block
            block = PhraseBlock(size)
    if block.items:
        yield block


def stretches(numbers: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least `shortest` positive numbers with a 0 behind each, and the place of each entry."""
    gaps = np.flatnonzero(np.concatenate(([0], numbers, [0])) == 0)
    lengths = np.diff(gaps) - 1
    long = lengths >= shortest
    starts, lengths = gaps[:-1][long], lengths[long] + 1
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    return np.append(numbers, 0)[places], places


def occurrences(numbers: np.ndarray, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start places and phrase rows of every occurrence in a sequence of word numbers."""
    symbols, places = stretches(numbers, int(lengths.min()))
    if not len(symbols):
        return places, places
    index = FMIndex(symbols, int(phrases.max()))
    low, high = index.search(phrases, lengths)
    counts = high - low
    which = np.repeat(np.arange(len(phrases)), counts)
    rows = np.arange(len(which)) + np.repeat(low - np.cumsum(counts) + counts, counts)
    return places[index.locate(rows)], which


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = PHRASE_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds n_words, item_ids (of items with occurring phrases, sorted) and removal_spans (word positions,
    end exclusive, in order, apart from each other) to the kept columns of every row.

    A null text has no words. Repeated rows are searched each. Repeated items count once; an item without
    an id goes by the empty id. Without documents the result is empty, without items it has no findings.
    """
    blocks = list(phrase_blocks(items, item_id, item_text, size)) or [PhraseBlock(size)]
    carried = [c for c in (docs.columns if keep is None else keep) if c.lower() not in FOUND_NAMES]
    found = docs.select(*(F.col(f"`{c}`") for c in carried), utf8(text).alias("__text"))
    for last, block in reversed(list(enumerate(reversed(blocks)))):
        found = _search(found, block, [*carried, "__text"] if last else carried, found.columns[len(carried) + 1 :])
    return found


FOUND_NAMES = ("n_words", "item_ids", "removal_spans")


def _search(found: DataFrame, block: PhraseBlock, keep: list[str], earlier: list[str]) -> DataFrame:
    spark = found.sparkSession
    shared = spark.sparkContext.broadcast((block.numbers, *block.table()))

    def compute(texts: pa.Array, ids: pa.Array | None = None, spans: pa.Array | None = None) -> list:
        numbers, phrases, lengths, phrase_items = shared.value
        counts, parts = [], []
        for text in texts.to_pylist():
            parts.append(np.array([numbers.get(w, 0) for w in words(text)] + [0], np.int32))
            counts.append(len(parts[-1]) - 1)
        starts = np.cumsum([0, *map(len, parts)])
        covered = np.zeros(starts[-1] + 1, np.int32)
        items = [set(x) for x in ids.to_pylist()] if ids else [set() for _ in counts]
        if len(phrases):
            at, which = occurrences(np.concatenate(parts), phrases, lengths)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + lengths[which], -1)
            doc = np.searchsorted(starts, at, "right") - 1
            for d, p in np.unique(np.stack((doc, which), 1), axis=0).tolist():
                items[d].update(phrase_items[p])
        for d, old in enumerate(spans.to_pylist() if spans else []):
            for span in old:
                covered[starts[d] + span["start"]] += 1
                covered[starts[d] + span["end"]] -= 1
        edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False)).reshape(-1, 2)
        merged: list[list] = [[] for _ in counts]
        for d, (start, end) in zip(np.searchsorted(starts, edges[:, 0], "right") - 1, edges, strict=True):
            merged[d].append({"start": int(start - starts[d]), "end": int(end - starts[d])})
        return [counts, [sorted(x) for x in items], merged]

    inputs = [F.col("__text"), *(F.col(c) for c in earlier if c != "n_words")]
    return extend(found, inputs, FOUND, compute, keep)


def without_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words in the spans and what stands between them; a line break marks each cut."""
    if not spans:
        return text
    places = [m.span() for m in WORD.finditer(text.translate(WORD_BYTES))]
    pieces, at = [], 0
    for span in spans:
        pieces.append(text[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"\n".join([*pieces, text[at:]])


def remove_contamination(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without benchmark passages, with all their columns, whatever these are called. Untouched texts
    stay as they are; a document that loses all its words goes."""
    names = [f"__column_{i}" for i in range(len(docs.columns))]
    own = names[docs.columns.index(text)]
    found = find_contamination(docs.toDF(*names), items, own, **options)

    def cut(texts: pa.Array, spans: pa.Array) -> list:
        return [[without_spans(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)]]

    hit = F.size("removal_spans") > 0
    lost = F.aggregate("removal_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    left = found.where(~hit | (lost < F.col("n_words")))
    clean = extend(left, [F.when(hit, utf8(own)).otherwise(F.lit(b"")), F.col("removal_spans")], "__clean binary", cut)
    return clean.withColumn(own, F.when(hit, F.col("__clean").cast("string")).otherwise(F.col(own))).select(*names).toDF(*docs.columns)
