"""Quality scores by co-training: one classifier reads what a text says, the other what page it comes from.

The content view describes the words of a text and how they repeat. The page view describes metadata:
source, language, length and layout. Each view alone can tell good pages from bad ones, so in each round
the classifiers label all documents, and each hands those that it is sure of to the other. The documents stay
where they are: what a classifier learns from them are sums of a fixed size.
At last both are calibrated on labelled rows that neither has seen, and their sum scores every document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import extend, text as text_of
from plantwatch.llm.shared import computed

#: Labelled rows to fit on at most (about), chosen by the hash of their text.
MAX_LABELLED = 12_000
#: Documents that one task adds up.
TASK_ROWS = 20_000
ROUNDS = 4
#: Chance from which a label is handed on, and what it weighs against a given one.
SURE, WEIGHT = 0.97, 0.3
#: Steps that each number is cut into.
BINS = 12
SOURCES, LANGUAGES = 32, 8
VIEWS = "__content array<float>, __page array<float>"
UPPER = bytes(range(65, 91))
MARKS = re.compile(r"[!?|•*#=_~<>{}\\]")


def content_view(text: str) -> list[float]:
    """How many words, how long and how varied they are, and how they repeat."""
    words = text.lower().split()
    n = max(1, len(words))
    counts = Counter(words)
    ranked = [c for _, c in counts.most_common(10)]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(len(words)), len(counts) / n, len(counts) / n**0.75, sum(ranked[:1]) / n, sum(ranked) / n, pairs / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n, len(text) / n,
        sum(c for w, c in counts.items() if len(w) <= 3) / n, sum(c for w, c in counts.items() if not w[:1].isalpha()) / n,
    ]


def page_view(text: str, source: str, language: str) -> list[float]:
    """Length and layout, and the numbers of source and language as the last two."""
    n, lines = max(1, len(text)), text.split("\n")
    capitals = len(data := text.encode()) - len(data.translate(None, UPPER))
    return [
        np.log1p(len(text)), len(lines) / n, max(map(len, lines)) / n, len(set(lines)) / len(lines), capitals / n, len(MARKS.findall(text)) / n,
        (text.count(".") + text.count(",")) / n, text.count(" ") / n, sum(x[-1:] in ".!?" for x in lines) / len(lines),
        zlib.crc32(source.encode()) % SOURCES, zlib.crc32(language.encode()) % LANGUAGES,
    ]


def with_views(docs: DataFrame, text: str, source: str, language: str, keep: list[str]) -> DataFrame:
    return extend(docs, [text_of(c) if c in docs.columns else F.lit("") for c in (text, source, language)], VIEWS, views, keep)


def views(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> list:
    whole = texts.to_pylist()
    return [[content_view(t) for t in whole], [page_view(*x) for x in zip(whole, sources.to_pylist(), languages.to_pylist(), strict=True)]]


class Classifier:
    """Logistic regression on numbers cut into steps, so that each may count in any way."""

    def __init__(self, cuts: list[np.ndarray], classes: tuple[int, ...] = ()):
        """`cuts` are the limits between the steps of each number; the last columns are numbers of `classes`, so many each."""
        self.cuts, self.classes = cuts, classes
        self.weights = np.zeros(1 + sum(len(c) + 1 for c in cuts) + sum(classes))

    def columns(self, rows: np.ndarray) -> np.ndarray:
        parts = [np.eye(len(cuts) + 1)[np.searchsorted(cuts, c)] for cuts, c in zip(self.cuts, rows.T, strict=False)]
        parts += [np.eye(n)[rows[:, len(self.cuts) + i].astype(int)] for i, n in enumerate(self.classes)]
        return np.concatenate([np.ones((len(rows), 1)), *parts], 1)

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.columns(rows) @ self.weights, -15, 15)


def slope_and_bend(columns: np.ndarray, labels: np.ndarray, weights: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient (first column) and Hessian of a logistic regression's likelihood, which add up over rows."""
    p = chance(columns @ w)
    bend = (columns.T * (weights * np.maximum(p * (1 - p), 1e-4))) @ columns
    return np.column_stack((columns.T @ (weights * (labels - p)), bend))


def newton(starts: list[np.ndarray], sums: Callable[[list[np.ndarray]], list[np.ndarray]], penalty: float) -> list[np.ndarray]:
    """Weights of logistic regressions that are fitted side by side; the first weight of each isn't held down.

    `sums` gives the slope and bend of each at such weights."""
    found = starts
    for _ in range(25):
        steps = []
        for w, total in zip(found, sums(found), strict=True):
            held = np.full(len(w), penalty)
            held[0] = 1e-3
            step = np.linalg.solve(total[:, 1:] + np.diag(held), total[:, 0] - held * w)
            steps.append(step / max(1.0, np.abs(step).max() / 2))
        found = [w + step for w, step in zip(found, steps, strict=True)]
        if max(np.abs(step).max() for step in steps) < 1e-3:
            break
    return found


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def numbers(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def handed_sums(pool: DataFrame, tasks: int, teachers: list[Classifier], weights: list[np.ndarray]) -> list[np.ndarray]:
    """Slope and bend for each view, at such weights, over all documents of `pool` that the other view's teacher is sure of."""
    shapes = [(len(w), len(w) + 1) for w in weights]
    cut = math.prod(shapes[0])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(shape) for shape in shapes]
        for batch in batches:
            columns = [one.columns(numbers(c)) for one, c in zip(teachers, batch.columns, strict=True)]
            for view, other in ((0, 1), (1, 0)):
                p = chance(columns[other] @ teachers[other].weights)
                sure = (p >= SURE) | (p <= 1 - SURE)
                total[view] += slope_and_bend(columns[view][sure], (p[sure] > 0.5).astype(float), np.full(sure.sum(), WEIGHT), weights[view])
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([t.ravel() for t in total]).tobytes()])], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(x) for batch in batches for x in batch.column(0).to_pylist()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, 0).tobytes()])], ["sums"])

    # Sums of sums, so that few reach the driver however many tasks there are.
    found = pool.select("__content", "__page").coalesce(tasks).mapInArrow(learn, "sums binary")
    found = found.repartition(math.isqrt(tasks)).mapInArrow(add, "sums binary").collect()
    whole = sum((np.frombuffer(r[0]) for r in found), np.zeros(sum(map(math.prod, shapes))))
    return [part.reshape(shape) for part, shape in zip((whole[:cut], whole[cut:]), shapes, strict=True)]


def typical_cuts(pool: DataFrame, view: str, n: int) -> list[np.ndarray]:
    """Limits that cut each of a view's first `n` numbers into steps with about equally many documents."""
    shares = [float(x) for x in np.linspace(0, 1, BINS + 1)[1:-1]]
    found = pool.agg(*(F.percentile_approx(F.col(view)[i], shares, 1000) for i in range(n))).first()
    return [np.unique(np.array(c or [], float)) for c in found]


def co_train(given: list[np.ndarray], labels: np.ndarray, pool: DataFrame, rounds: int = ROUNDS) -> tuple[list[Classifier], np.ndarray]:
    """Classifiers of both views, and the weights of their sum: bias, content, page.

    Every fourth labelled row is only for calibration. Where the documents are many, given labels weigh more, so
    that they aren't outvoted."""
    apart = np.arange(len(labels)) % 4 == 3
    size = pool.count()
    tasks = max(1, -(-size // TASK_ROWS))
    both = [Classifier(typical_cuts(pool, "__content", given[0].shape[1])),
            Classifier(typical_cuts(pool, "__page", given[1].shape[1] - 2), (SOURCES, LANGUAGES))]
    columns = [one.columns(rows[~apart]) for one, rows in zip(both, given, strict=True)]
    weight = np.full((~apart).sum(), max(1.0, size / MAX_LABELLED))

    def own_sums(weights: list[np.ndarray]) -> list[np.ndarray]:
        return [slope_and_bend(c, labels[~apart], weight, w) for c, w in zip(columns, weights, strict=True)]

    def all_sums(weights: list[np.ndarray]) -> list[np.ndarray]:
        return [a + b for a, b in zip(own_sums(weights), handed_sums(pool, tasks, both, weights), strict=True)]

    for n in range(rounds + 1):
        fitted = newton([one.weights for one in both], all_sums if n and size else own_sums, 1.0)
        for one, weights in zip(both, fitted, strict=True):
            one.weights = weights
    logits = np.stack([np.ones(apart.sum()), *(c.logit(g[apart]) for c, g in zip(both, given, strict=True))], 1)
    return both, newton([np.zeros(3)], lambda w: [slope_and_bend(logits, labels[apart], np.ones(apart.sum()), w[0])], 0.5)[0]


def sampled(rows: DataFrame, text: str, most: int) -> DataFrame:
    """About `most` rows by the hash of their text, or all."""
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64(text_of(text)), F.lit(1_000_000)) < int(1_000_000 * most / n))


def score_quality(
    docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality", source: str = "source", language: str = "lang",
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds `quality_score` (0 to 1, higher: better) to the kept columns of every row.

    `labelled` has the documents' columns and labels 0 or 1. Null texts, sources and languages count as empty;
    a missing source or language column does too. With fewer than 20 labels, or labels of one kind, every
    document scores the share of good ones among them, or 0.5 without labels.
    """
    known = labelled.where(F.col(label).isin(0, 1)).withColumn("__label", F.col(label).cast("double"))
    sample = with_views(sampled(known, text, MAX_LABELLED), text, source, language, ["__label"]).orderBy("__content", "__page").toArrow()
    labels = np.array(sample.column(0).to_pylist(), float)
    kept = docs.columns if keep is None else keep
    if len(labels) < 20 or labels.min() == labels.max():
        return docs.select(*(F.col(f"`{c}`") for c in kept if c.lower() != "quality_score"), F.lit(float(labels.mean()) if len(labels) else 0.5).alias("quality_score"))
    order = np.random.default_rng(9).permutation(len(labels))
    rows = [np.array(sample.column(v).to_pylist(), float)[order] for v in (1, 2)]
    viewed = computed(with_views(docs, text, source, language, kept))
    both, weights = co_train(rows, labels[order], viewed)

    def score(*columns: pa.Array) -> list:
        logits = [one.logit(numbers(view)) for one, view in zip(both, columns, strict=True)]
        return [chance(weights[0] + weights[1] * logits[0] + weights[2] * logits[1])]

    return extend(viewed, [F.col("__content"), F.col("__page")], "quality_score double", score, kept)
