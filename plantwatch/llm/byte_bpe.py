"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

Words that a task has not met before are encoded together. An index holds, for each token that two neighbours
would make, the places of such neighbours in all these words. Tokens are made in the order of their ranks, each at
all its places; only the neighbours of a place then change their entries. What a word became is remembered, so
each word is encoded about once a task, whatever its count. Rows stay where they are.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import extend, slices, text as text_of

#: How texts are split into words that are encoded apart.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: A blank with white space (or nothing more) on both sides. Any other blank starts a word.
INNER_BLANK = r"[\t-\r\x{85}\p{Z}] (?:[\t-\r\x{85}\p{Z}]|$)"
#: Words that a worker remembers.
MOST_WORDS = 500_000
#: Words, or stretches of a table, that are worked on at once.
AT_ONCE = 100_000
#: Characters of text that are encoded at once, give or take one text.
TEXT_BYTES = 6 << 20
#: Bytes up to which words are encoded together. A longer one, of which one place after the other changes, goes alone.
SHORT = 100


def merged(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each word, one place after the other; every single byte must have a rank."""
    data = b"\0".join([*words, b""])
    stop = list(range(1, len(data) + 1))  # where the token that starts at a place ends; 0 where none starts
    before = list(range(-1, len(data) - 1))  # where the token before it starts
    starts, at = [], 0
    places: dict[int, list[int]] = {}
    for word in words:
        starts.append(at)
        for i in range(at, at + len(word) - 1):
            rank = ranks.get(data[i : i + 2])
            if rank is not None:
                places.setdefault(rank, []).append(i)
        at += len(word) + 1
        stop[at - 1] = 0
    sizes = {rank: len(token) for token, rank in ranks.items()} if places else {}
    order = list(places)
    heapify(order)
    while order:
        rank = heappop(order)
        waiting, size = places.pop(rank), sizes[rank]
        while waiting:
            i = heappop(waiting)
            middle = stop[i]
            end = stop[middle] if middle else 0
            if end != i + size:
                continue
            stop[i], stop[middle], before[end] = end, 0, i
            least = rank
            for first, last in ((before[i], end), (i, stop[end])):
                if last and stop[first]:
                    made = ranks.get(data[first:last])
                    if made is not None:
                        if made == rank:
                            heappush(waiting, first)
                            continue
                        if made not in places:
                            places[made] = []
                            heappush(order, made)
                        heappush(places[made], first)
                        least = min(least, made)
            if least < rank and waiting:  # the new neighbours go first
                places[rank] = waiting
                heappush(order, rank)
                break
    found = []
    for start, word in zip(starts, words, strict=True):
        ids, end = [], start + len(word)
        while start < end:
            ids.append(ranks[data[start : stop[start]]])
            start = stop[start]
        found.append(ids)
    return found


class Pairs:
    """What two tokens make, for whole arrays of them."""

    def __init__(self, ranks: dict[bytes, int]):
        made = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                      if t[:i] in ranks and t[i:] in ranks)
        self.keys, self.made = np.array([*made, (1 << 62, -1)], np.int64).T.copy()
        self.bytes = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.made[at], -1)


def merged_together(words: list[bytes], pairs: Pairs) -> list[list[int]]:
    """The token ids of each word; each step makes one token in all words that wait for it."""
    data = b"\0".join([b"", *words, b""])
    ends = np.cumsum([0, *(len(w) + 1 for w in words)])  # a word lies between two of these places
    token = pairs.bytes[np.frombuffer(data, np.uint8)]
    token[ends] = -1
    word = np.repeat(np.arange(len(ends)), np.diff(ends, append=len(data)))
    after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    makes = np.append(pairs(token[:-1], token[1:]), -1)
    by_rank = np.argsort(makes, kind="stable")
    by_rank = by_rank[np.searchsorted(makes[by_rank], 0) :]
    order, first = np.unique(makes[by_rank], return_index=True)
    places = dict(zip(order.tolist(), np.split(by_rank, first[1:]), strict=False))
    later: dict[int, list[int]] = {}
    order = order.tolist()
    while order:
        rank = heappop(order)
        at = np.concatenate((places.pop(rank, ends[:0]), np.array(later.pop(rank, []), np.int64)))
        at = at[makes[at] == rank]
        if len(at) > 1:
            at.sort()
            leads = np.append(True, word[at[1:]] != word[at[:-1]])
            if not leads.all():  # in each word the leftmost goes first
                places[rank] = at[~leads]
                heappush(order, rank)
                at = at[leads]
        if not len(at):
            continue
        gone = after[at]
        right, left = after[gone], before[at]
        token[at], token[gone], makes[gone] = rank, -2, -1
        after[at], before[right] = right, at
        makes[at], makes[left] = pairs(token[at], token[right]), pairs(token[left], token[at])
        touched = np.concatenate((at, left))
        made = makes[touched]
        for i, next_rank in zip(touched[made >= 0].tolist(), made[made >= 0].tolist(), strict=True):
            if next_rank not in later:
                later[next_rank] = []
                if next_rank not in places:
                    heappush(order, next_rank)
            later[next_rank].append(i)
    ids = token[token != -2]
    cuts = np.flatnonzero(ids == -1)
    ids = ids.tolist()
    return [ids[start + 1 : end] for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


class Vocabulary:
    """Tokens by rank, and the ids of the words that a worker has met."""

    def __init__(self, file: str, split: str):
        with open(file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.pairs = Pairs(self.ranks)
        self.split = regex.compile(split)
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.table, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, parts: list[str]) -> np.ndarray:
        """The number of each part of a text; a part holds whole words."""
        new = [p for p in dict.fromkeys(parts) if p not in self.numbers]
        if new:
            split = [[w.encode() for w in self.split.findall(p)] for p in new]
            words = list({w for own in split for w in own})
            known = {w: [self.ranks[w]] for w in words if w in self.ranks}
            short = [w for w in words if w not in known and len(w) <= SHORT]
            long = [w for w in words if w not in known and len(w) > SHORT]
            for i in range(0, len(short), AT_ONCE):
                known.update(zip(short[i : i + AT_ONCE], merged_together(short[i : i + AT_ONCE], self.pairs), strict=True))
            known.update(zip(long, merged(long, self.ranks), strict=True))
            ids = [[i for w in own for i in known[w]] for own in split]
            sizes = np.array([len(x) for x in ids], np.int64)
            self.numbers.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
            self.starts = np.concatenate((self.starts, len(self.table) + np.cumsum(sizes) - sizes))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.table = np.concatenate((self.table, np.array([i for x in ids for i in x], np.int32)))
        return np.fromiter((self.numbers[p] for p in parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [self.encode_slice(piece.column(0)) for piece in slices(batch, TEXT_BYTES)]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    def encode_slice(self, texts: pa.Array) -> pa.Array:
        plain = pc.invert(pc.match_substring_regex(texts, INNER_BLANK)).to_numpy(zero_copy_only=False)
        easy, hard = np.flatnonzero(plain), np.flatnonzero(~plain)
        if len(self.numbers) > MOST_WORDS:
            self.forget()
        codes, counts = [], []
        if len(easy):
            parts = pc.split_pattern(texts.take(pa.array(easy)), " ")
            count = pc.list_value_length(parts).to_numpy().astype(np.int64)
            flat = parts.flatten()
            coded = flat.dictionary_encode()
            own = self.learn([f" {p}" for p in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
            first = np.cumsum(count) - count
            own[first] = self.learn(flat.take(pa.array(first)).to_pylist())
            codes.append(own)
            counts.append(count)
        for i in hard:
            words = self.split.findall(texts[i].as_py())
            codes.append(self.learn(words))
            counts.append([len(words)])
        code = np.concatenate([*codes, np.zeros(0, np.int64)])
        count = np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64)
        sizes = self.sizes[code]
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(count)))]
        ids = gathered(self.table, self.starts[code], sizes)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        return lists.take(pa.array(np.argsort(np.concatenate((easy, hard)), kind="stable")))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes of each list of ids."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        sizes = self.token_sizes[ids]
        data = gathered(self.token_bytes, self.token_starts[ids], sizes)
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(count)))].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def gathered(table: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of a table, one behind the other."""
    found = [table[:0]]
    for i in range(0, len(sizes), AT_ONCE):
        size = sizes[i : i + AT_ONCE]
        found.append(table[np.arange(size.sum()) + np.repeat(starts[i : i + AT_ONCE] - np.cumsum(size) + size, size)])
    return np.concatenate(found)


@lru_cache(2)
def vocabulary(file: str, split: str) -> Vocabulary:
    return Vocabulary(file, split)


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", split: str = SPLIT, keep: list[str] | None = None) -> DataFrame:
    """Adds token_ids (array<int>), the ids of each text, to the columns that `keep` names (default: all).

    `ranks_file` lists each token in base64 and its rank; every executor must be able to read it. A null or empty
    text has no ids, text that looks like a special token is ordinary text, repeated rows are encoded each, and an
    empty table gives an empty one. Texts and words may have any length. An input column token_ids is replaced.
    """
    return extend(docs, [text_of(text)], "token_ids array<int>", lambda texts: [vocabulary(ranks_file, split).encode(texts)], keep)


def round_trips(docs: DataFrame, ranks_file: str, text: str = "text", split: str = SPLIT, keep: list[str] | None = None) -> DataFrame:
    """Adds token_ids as `encode_texts` does, and decoded (binary), the bytes that they stand for.

    For checking a vocabulary against a corpus, in one pass over the texts.
    """
    def both(texts: pa.Array) -> list[pa.Array]:
        known = vocabulary(ranks_file, split)
        ids = known.encode(texts)
        return [ids, known.decode(ids)]

    return extend(docs, [text_of(text)], "token_ids array<int>, decoded binary", both, keep)


def decode_ids(docs: DataFrame, ranks_file: str, ids: Column | str = "token_ids", split: str = SPLIT, keep: list[str] | None = None) -> DataFrame:
    """Adds decoded (binary), the bytes that each list of ids stands for; null stands for none.

    An id of no token is an error. Bytes need not be valid UTF-8, since a token may hold part of a character.
    """
    column = F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>"))
    return extend(docs, [column], "decoded binary", lambda lists: [vocabulary(ranks_file, split).decode(lists)], keep)
