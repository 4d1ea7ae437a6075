"""Toxicity scores for documents whose words may be disguised.

Disguised words (`1d10t`, `i d i o t`, `idiooot`) are taken for clear words that passed through a noisy
channel: letters were swapped for look-alikes, parted or repeated. A Viterbi search over the lattice of
possible letters finds the likeliest clear word under a character trigram model of the corpus. A linear
classifier over the clear words and their first letters then scores the text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import chosen, extend, text as text_of

#: Labelled rows that the classifier is fitted on at most, chosen by the hash of their text.
MAX_LABELLED = 12_000
#: Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou", "#": "h",
}
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäæçèéêëìíîïñòóôöùúûüœ"
#: Costs in nats of what the channel does to a letter.
SWAP, PART, REPEAT = 1.0, 0.5, 0.3
LONGEST = 40
BUCKETS = 1 << 20
#: Words that a reader remembers at once.
MOST_WORDS = 1 << 18
PREFIXES = (4, 5, 6)

SIGNS = len(LETTERS) + 1
#: Number of each letter by code point; the others, the last entry's included, have 0.
SIGN_OF = np.zeros(512, np.int64)
SIGN_OF[[ord(x) for x in LETTERS]] = range(1, SIGNS)
PART_CHARS = 1 << 20

EDGES = re.compile(r"^[\W\d_]+|[\W_]+$")
DISGUISED = re.compile(r"[^\W\d_][\d@$!|+€(*#._\-]+[^\W\d_]|^[\d@$!|]+[^\W\d_]{2}|([^\W\d_])\1\1")
PARTED = re.compile(r"(?<!\S)[^\W_](?:[ ._\-*][^\W_]){3,}(?!\S)")


@dataclass
class CharacterModel:
    """Trigram chances of letters in words, smoothed by those of bigrams."""

    trigrams: dict[str, int]
    pairs: Counter = field(default_factory=Counter)
    lasts: Counter = field(default_factory=Counter)
    firsts: Counter = field(default_factory=Counter)

    def __post_init__(self) -> None:
        for gram, n in self.trigrams.items():
            self.pairs[gram[:2]] += n
            self.lasts[gram[1:]] += n
            self.firsts[gram[1]] += n

    def cost(self, before: str, letter: str) -> float:
        low = (self.lasts[before[1] + letter] + 0.1) / (self.firsts[before[1]] + 0.1 * len(LETTERS))
        return -np.log((self.trigrams.get(before + letter, 0) + 5 * low) / (self.pairs[before] + 5))

    def restore(self, word: str) -> str:
        """The likeliest clear word behind a lower-case word."""
        best = {"  ": (0.0, "")}
        for at, sign in enumerate(word[:LONGEST]):
            found: dict[str, tuple[float, str]] = {}
            for state, (cost, clear) in best.items():
                steps = [(SWAP, x) for x in LOOK_ALIKES.get(sign, "")]
                if sign.isalpha():
                    steps.append((0.0, sign))
                    if at and word[at - 1] == sign:
                        steps.append((REPEAT, ""))
                else:
                    steps.append((PART if not sign.isdigit() else 3 * SWAP, ""))
                for price, letter in steps:
                    after = state[1] + letter if letter else state
                    total = cost + price + (self.cost(state, letter) if letter else 0.0)
                    if after not in found or total < found[after][0]:
                        found[after] = total, clear + letter
            best = found
        return min((cost + self.cost(state, " "), clear) for state, (cost, clear) in best.items())[1] + word[LONGEST:]


def count_trigrams(text: str, context: int, counts: np.ndarray) -> None:
    """Adds the trigrams that end behind the first `context` characters. All but letters part words."""
    signs = SIGN_OF[np.minimum(np.frombuffer(("  " + text.lower() + " ").encode("utf-32-le", "replace"), "<u4"), len(SIGN_OF) - 1)]
    last, middle = signs[2 + context :], signs[1 + context : -1]
    first = np.where(middle > 0, signs[context:-2], 0)
    inside = (last > 0) | (middle > 0)
    counts += np.bincount((first * SIGNS**2 + middle * SIGNS + last)[inside], minlength=len(counts))


def trigram_counts(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """Letter trigrams of the words of all documents. Their number is bounded by the alphabet."""

    def compute(texts: pa.Array) -> list:
        counts = np.zeros(SIGNS**3, np.int64)
        for whole in texts.to_pylist():
            for start in range(0, len(whole), PART_CHARS):
                count_trigrams(whole[max(0, start - 2) : start + PART_CHARS], min(start, 2), counts)
        seen = np.flatnonzero(counts)
        found = [{"gram": g, "n": n} for g, n in zip(seen.tolist(), counts[seen].tolist(), strict=True)]
        return [[found] + [[]] * (len(texts) - 1)]

    found = extend(docs, [text_of(text)], "grams array<struct<gram: int, n: long>>", compute, [])
    total = found.select(F.explode("grams").alias("g")).groupBy("g.gram").agg(F.sum("g.n").alias("n"))
    signs = " " + LETTERS
    return {signs[g // SIGNS**2] + signs[g // SIGNS % SIGNS] + signs[g % SIGNS]: n for g, n in total.collect()}


class Reader:
    """Turns texts into the numbers of their features: clear words and their first letters.

    Only the features in `telling` are looked for, if it is given."""

    def __init__(self, trigrams: dict[str, int], telling: set[int] | None = None):
        self.model, self.telling = CharacterModel(trigrams), telling
        self.known: dict[str, tuple[int, ...]] = {}
        self.dull: set[str] = set()

    def word(self, word: str) -> tuple[int, ...]:
        clear = EDGES.sub("", word)
        if DISGUISED.search(word):
            clear = self.model.restore(word.rstrip("#$%&*.,;:!?"))
        if not clear:
            return ()
        return tuple(zlib.crc32(x.encode()) % BUCKETS for x in {clear + " ", *(clear[:n] for n in PREFIXES if len(clear) >= n)})

    def features(self, text: str) -> np.ndarray:
        lowered = text.lower()
        words = set(lowered.split())
        words.update(re.sub(r"[ ._\-*]", "-", m[0]) for m in PARTED.finditer(lowered))
        if len(self.known) + len(self.dull) > MOST_WORDS:
            self.known.clear()
            self.dull.clear()
        found: set[int] = set()
        for word in words - self.dull:
            numbers = self.known.get(word)
            if numbers is None:
                numbers = self.word(word)
                if self.telling is not None:
                    numbers = tuple(n for n in numbers if n in self.telling)
                if numbers:
                    self.known[word] = numbers
                else:
                    self.dull.add(word)
            found.update(numbers)
        return np.fromiter(found, np.int64, len(found))


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, steps: int = 400, penalty: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression whose penalty on absolute weights leaves only telling features; weights and bias."""
    weights, n, hits = np.zeros(BUCKETS, np.float32), max(1, len(rows)), float(labels.sum())
    bias = float(np.log((hits + 0.5) / (n - hits + 0.5)))
    if not 0 < hits < n:
        return weights, bias
    seen, toxic = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS)
    for row, label in zip(rows, labels, strict=True):  # A row has each feature once.
        seen[row] += 1
        toxic[row] += label
    share = hits / n
    surprise = (toxic - seen * share) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    telling = np.flatnonzero((np.abs(surprise) > 2.5) & (seen >= 3))
    place = np.full(BUCKETS, -1)
    place[telling] = np.arange(len(telling))
    columns = [at[at >= 0] for at in (place[row] for row in rows)]
    doc, column = np.repeat(np.arange(n), [len(c) for c in columns]), np.concatenate(columns)
    w = v = np.zeros(len(telling))
    scale = 4.0 / np.maximum(seen[telling], 1) / max(1.0, np.bincount(doc, minlength=n).mean())
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(doc, v[column], n), -30, 30)))
        error = p - labels
        moved = v - scale * np.bincount(column, error[doc], len(telling))
        new = np.sign(moved) * np.maximum(np.abs(moved) - scale * penalty, 0)
        v, w = new + step / (step + 3) * (new - w), new
        bias -= 2.0 * error.mean()
    weights[telling] = w
    return weights, bias


def fitted(docs: DataFrame, labelled: DataFrame, text: str, label: str, most: int) -> Callable[[pa.Array], np.ndarray]:
    """What scores texts, learned from the letters of all documents and from labelled texts."""
    trigrams = trigram_counts(docs, text)
    known = labelled.where(F.col(label).isin(0, 1)).select(text_of(text).alias("t"), F.col(label).cast("int").alias("y"))
    total = known.count()
    if total > most:
        known = known.where(F.pmod(F.xxhash64("t"), F.lit(1_000_000)) < int(1_000_000 * most / total))

    def read(texts: pa.Array) -> list:
        reader = Reader(trigrams)
        return [[reader.features(t).astype("<i4").tobytes() for t in texts.to_pylist()]]

    sample = extend(known, [F.col("t")], "features binary", read, ["y"]).collect()
    weights, bias = fit_weights([np.frombuffer(r[1], "<i4") for r in sample], np.array([r[0] for r in sample], float))
    kept = np.flatnonzero(weights)
    return scorer(docs.sparkSession.sparkContext.broadcast((trigrams, kept, weights[kept], bias)))


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic", most: int = MAX_LABELLED,
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds `toxicity` (0 to 1) to the kept columns of every row; an input column of that name is replaced.

    `labelled` has texts and labels 0 or 1; at most about `most` rows of it are learned from, chosen by the
    hash of the text. A null text counts as empty; an empty one scores the share of toxic labels. Without
    labels of both kinds every text does. Repeated rows score alike.
    """
    score = fitted(docs, labelled, text, label, most)
    return extend(docs, [text_of(text)], "toxicity double", lambda texts: [score(texts)], keep)


def scorer(shared) -> Callable[[pa.Array], np.ndarray]:
    state: list = []

    def score(texts: pa.Array) -> np.ndarray:
        if not state:
            trigrams, kept, values, bias = shared.value
            weights = np.zeros(BUCKETS, np.float32)
            weights[kept] = values
            state.extend((Reader(trigrams, set(kept.tolist())), weights, bias))
        reader, weights, bias = state
        sums = np.array([weights[reader.features(t)].sum() for t in texts.to_pylist()], float)
        return 1 / (1 + np.exp(-np.clip(bias + sums, -30, 30)))

    return score


def without_toxic(
    docs: DataFrame, labelled: DataFrame, text: str = "text", threshold: float = 0.5, label: str = "toxic", most: int = MAX_LABELLED,
) -> DataFrame:
    """The documents that score less than `threshold`, with all their columns, whatever these are called."""
    score = fitted(docs, labelled, text, label, most)
    return chosen(docs, text, lambda texts: score(texts) < threshold)
