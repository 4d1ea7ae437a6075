"""Runs: stretches of a text in which the same words come round again and again.

A run of period q is told by two places q words apart from which the text reads alike for as long as the run
lasts, with different words on their left: a maximal pair. The words of many texts are sorted by what follows
them; places that share their next words form an interval of that order, and intervals nest like a tree. The tree
is climbed from below. Each interval lists its places, and the word on the left of a place is its class. Where two
intervals join, a place of the smaller list and its neighbour in the larger one are a maximal pair if their classes
differ. If they are close enough together for the words that they share, the pair is a run as it stands.

Only places whose next `LEAST_SHARED` words occur again in their text can begin a run, so most texts are never sorted.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import extend, slices, text as text_of

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Characters of text that are sorted at once, give or take one document.
TEXT_BYTES = 4 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def least_shared(words: int, periods: int) -> int:
    """How many words the two places of the shortest run share."""
    return min(max(words, periods * q) - q for q in range(1, words + 1))


def sharing_texts(codes: np.ndarray, owner: np.ndarray, shared: int) -> np.ndarray:
    """The texts in which some `shared` words in a row occur twice. Few others are listed, none is left out."""
    mark, width = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), 1
    while width < shared:  # marks of stretches twice as long, the last time overlapping
        step = min(width, shared - width)
        if len(mark) <= step:
            return owner[:0]
        mark = (mark[:-step] ^ (mark[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mark[step:]
        width += step
    whole = owner[: len(mark)] == owner[shared - 1 :]
    mark = (mark + owner[: len(mark)].astype(np.uint64) * np.uint64(0x94D049BB133111EB))[whole]
    own = owner[: len(whole)][whole]
    order = np.argsort(mark, kind="stable")
    again = np.flatnonzero(mark[order[1:]] == mark[order[:-1]])
    return np.unique(own[order[again]])


def suffix_order(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places sorted by the words from there to the end of their text, and how many words each shares with the one before."""
    n, width = len(codes), 1
    rank = np.unique(owner.astype(np.int64) << 32 | codes, return_inverse=True)[1]
    ranks = [rank]
    while rank.max(initial=0) < n - 1:
        next_rank = np.zeros(n, np.int64)
        if width < n:
            next_rank[:-width] = np.where(owner[width:] == owner[:-width], rank[width:] + 1, 0)
        rank = np.unique(rank * (n + 1) + next_rank, return_inverse=True)[1]
        ranks.append(rank)
        width *= 2
    order = np.argsort(rank)
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(n, 1), np.int64)
    for level in reversed(range(len(ranks))):
        inside = (left < n) & (right < n)
        same = np.zeros(len(left), bool)
        same[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
        # Equal ranks of stretches that reach the end of a text are those of one place, so lengths are exact.
        left[same] += 1 << level
        right[same] += 1 << level
        shared[1:][same] += 1 << level
    return order, shared


def runs_of(codes: np.ndarray, owner: np.ndarray, words: int, periods: int) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of the texts, which lie one behind the other."""
    least = least_shared(words, periods)
    order, shared = suffix_order(codes, owner)
    classes = np.append(-1, np.where(owner[1:] == owner[:-1], codes[:-1], -1)).tolist()
    runs: list[tuple[int, int, int]] = []

    def pair(i: int, j: int, length: int) -> None:
        period = j - i
        if length + period >= max(words, periods * period) and (classes[i] != classes[j] or classes[i] < 0):
            runs.append((i, length + period, period))

    def joined(one: list[int], other: list[int], length: int) -> list[int]:
        """Both lists of places in one, once the pairs of neighbours from different lists are looked at."""
        many, few = (one, other) if len(one) >= len(other) else (other, one)
        for k, place in enumerate(few):
            at = bisect(many, place)
            if at and (not k or few[k - 1] < many[at - 1]):
                pair(many[at - 1], place, length)
            if at < len(many) and (k + 1 == len(few) or few[k + 1] > many[at]):
                pair(place, many[at], length)
        if len(few) * 8 > len(many):
            return sorted(many + few)
        for place in few:
            insort(many, place)
        return many

    near = np.flatnonzero(shared >= least)
    for group in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1) if len(near) else []:
        places, lengths = order[group[0] - 1 : group[-1] + 1].tolist(), [*shared[group].tolist(), 0]
        open_intervals: list[tuple[int, list[int]]] = []
        for place, length in zip(places, lengths, strict=True):
            node = [place]
            while open_intervals and open_intervals[-1][0] > length:
                node = joined(open_intervals[-1][1], node, open_intervals.pop()[0])
            if open_intervals and open_intervals[-1][0] == length:
                node = joined(open_intervals.pop()[1], node, length)
            open_intervals.append((length, node))
    return runs


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one behind the other, and how many each has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(trimmed)
    count = np.where(pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False), 0, pc.list_value_length(lists).to_numpy())
    flat = lists.flatten()
    return (flat.filter(pc.greater(pc.binary_length(flat), 0)) if (count == 0).any() else flat), count.astype(np.int64)


def runs_and_rest(texts: pa.Array, words: int, periods: int) -> tuple[list, list, pa.Array]:
    """For each text its number of words, its runs, and the text without repetitions."""
    counts, found, rest = [], [], []
    for batch in slices(pa.RecordBatch.from_arrays([texts], ["text"]), TEXT_BYTES):
        flat, count = split_words(batch.column(0))
        ends = np.cumsum(count)
        starts = ends - count
        codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(count)), count)
        chosen = np.isin(owner, sharing_texts(codes, owner, least_shared(words, periods)))
        places = np.flatnonzero(chosen)
        kept = np.ones(len(codes), bool)
        runs: list[list[dict]] = [[] for _ in count]
        if len(places):
            for start, period, length in sorted((s, q, n) for s, n, q in runs_of(codes[places], owner[places], words, periods)):
                at = int(places[start])
                text = int(owner[at])
                runs[text].append({"start": at - int(starts[text]), "length": length, "period": period})
                kept[at + period : at + length] = False
        left = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))]
        lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat if kept.all() else flat.filter(pa.array(kept)))
        counts += count.tolist()
        found += runs
        rest.append(pc.binary_join(lists, " "))
    return counts, found, pa.concat_arrays([pa.array([], pa.string()), *rest])


def find_runs(docs: DataFrame, text: str = "text", words: int = LEAST_WORDS, periods: int = LEAST_PERIODS, keep: list[str] | None = None) -> DataFrame:
    """Adds to the columns that `keep` names (default: all) n_words, runs and collapsed.

    Words are parted by ASCII white space and numbered from 0. `runs` lists each stretch (start, length, period), by
    start, that repeats its first `period` words, that no neighbouring word prolongs, and that has at least `words`
    words and `periods` periods; the period is the least that fits. `collapsed` holds the words that are not in a run
    behind its first period, parted by blanks. A null or empty text has no words; repeated rows are searched each; an
    empty table gives an empty one. Input columns with the names of results are replaced.
    """
    results = f"n_words bigint, runs {RUNS}, collapsed string"
    return extend(docs, [text_of(text)], results, lambda texts: list(runs_and_rest(texts, words, periods)), keep)


def run_digests(docs: DataFrame, id: str = "doc_id") -> DataFrame:
    """The number of runs of each document, the run with the most periods, and digests of all runs and of the rest."""
    found = find_runs(docs, keep=[id])
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    ordered = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return found.withColumn("best", F.array_min(ordered)).select(
        id, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
