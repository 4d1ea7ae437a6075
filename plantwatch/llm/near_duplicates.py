"""Near-duplicate documents by DartMinHash signatures over weighted word shingles.

A document is a weighted set: its five-word shingles, each with the number of times that it occurs. Darts
fall at random into the plane of weight and rank that belongs to a shingle, at places that follow from
the shingle alone. A document accepts the darts that fall under its weight; each dart belongs to one of
`COORDINATES`, and the accepted dart of least rank is that coordinate's value. The share of coordinates in
which two documents agree estimates their weighted Jaccard similarity (standard error 0.018 at 0.8).

Groups of `ROWS` coordinates form bands. Documents that agree in a band meet in a bucket; two documents at the
threshold miss each other with a chance of 4 in 100 million. Each is compared with its buckets' leaders first: the
members that meet the most others, which are the texts that copies were made from or near them. So n copies of a
text cost about n comparisons to become one class. Then all pairs of a bucket that aren't in one class yet are
compared, so that no link between members is lost that no leader is like.

Pairs whose estimate lies too near the threshold to tell are settled by counting their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.batches import extend, in_small_batches, text as text_of, utf8
from plantwatch.llm.components import connected_components
from plantwatch.llm.contamination import WORD_BYTES
from plantwatch.llm.shared import computed
from plantwatch.operators.joins import DEFAULT_BROADCAST_ROWS

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 512
ROWS = 7
BANDS = 73
#: Standard errors that an estimate has to be away from the threshold to decide.
SURE_ERRORS = 4
#: Pairs with the same leader that are settled in one group; larger groups are split, each with the leader's text.
LEADER_PAIRS = 500
#: Members of a bucket that are compared with as many others in one pile.
PILE = 4096
#: The last bits of a bucket's number, which hold its band.
BAND_BITS = 127
#: Weight cells that are filled with darts at once.
CELLS = 1 << 16

TO_WORD_BYTE = np.frombuffer(WORD_BYTES, np.uint8)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def poisson_counts() -> np.ndarray:
    """How many darts a cell of area one gets, for each 16-bit number."""
    chances = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
    return np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int64)


DARTS_IN_CELL = poisson_counts()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the number of words of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    letters = TO_WORD_BYTE[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
    offsets -= offsets[0]
    inside = np.concatenate(([False], letters != 32, [False]))
    breaks = np.zeros(len(letters) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    summed = np.cumsum(letters * powers(BASE, len(letters)), dtype=np.uint64)
    hashes = summed[ends - 1] - np.where(starts > 0, summed[starts - 1], np.uint64(0))
    hashes = mixed(hashes * powers(BASE_INVERSE, len(letters))[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_weights(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of each distinct shingle of each text. Fewer words than `size`
    are one shingle; a text without words has none."""
    hashes, counts = word_hashes(texts)
    docs = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    shingle = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        word = np.where(left > j, np.roll(hashes, -j), np.uint64(j))
        shingle = mixed(shingle * np.uint64(31) + word)
    kept = (left >= size) | (place == 0)
    keys, weights = np.unique((docs[kept].astype(np.uint64) << np.uint64(44)) | (shingle[kept] >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), weights


def least_ranks(docs: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_docs: int, k: int = COORDINATES) -> np.ndarray:
    """For each weighted set and coordinate the rank of its first accepted dart, which identifies the dart.

    Positive weights, best of about one and more. A set accepts ranks up to the height at which
    k (ln k + 2) darts are expected, so that 0.14 coordinates a set stay empty (the largest number).
    """
    found = np.full(n_docs * k, np.iinfo(np.uint64).max, np.uint64)
    height = k * (np.log(k) + 2) / np.maximum(np.bincount(docs, weights, n_docs), 1e-9)
    rows = np.ceil(height).astype(np.int64)[docs]
    cells = np.cumsum(rows * np.ceil(weights).astype(np.int64))
    cuts = np.searchsorted(cells, np.arange(CELLS, cells[-1] if len(cells) else 0, CELLS))
    for part in np.split(np.arange(len(docs)), np.unique(cuts)):
        each = rows[part] * np.ceil(weights[part]).astype(np.int64)
        of = np.repeat(part, each)
        within = np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each)
        column, row = np.divmod(within, rows[of])
        cell = mixed(elements[of] + (column.astype(np.uint64) << np.uint64(45)) + mixed(row.astype(np.uint64)))
        darts = DARTS_IN_CELL[(cell & np.uint64(0xFFFF)).astype(np.int64)]
        at = np.repeat(np.arange(len(of)), darts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(cell[at] + nth.astype(np.uint64) + np.uint64(1))
        of, rank = of[at], (row[at].astype(np.uint64) << np.uint64(32)) | (dart >> np.uint64(32))
        across = column[at] + ((dart >> np.uint64(12)) & np.uint64(0xFFFFF)).astype(float) / (1 << 20)
        hit = (across < weights[of]) & (rank < height[docs[of]] * 2.0**32)
        coordinate = ((dart & np.uint64(0xFFF)) * np.uint64(k)) >> np.uint64(12)
        np.minimum.at(found, docs[of[hit]] * k + coordinate[hit].astype(np.int64), rank[hit])
    return found.reshape(n_docs, k)


def signatures(texts: pa.Array) -> list[bytes | None]:
    """A byte for each coordinate; no signature for a text without words."""
    docs, elements, weights = shingle_weights(texts)
    ranks = least_ranks(docs, elements, weights, len(texts))
    some = np.bincount(docs, minlength=len(texts)) > 0
    return [row.tobytes() if x else None for row, x in zip((mixed(ranks) >> np.uint64(56)).astype(np.uint8), some, strict=True)]


def stacked(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(signatures), -1)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of each pair of signatures; one of 256 bytes agrees by chance."""
    return ((left == right).mean(1) - 1 / 256) / (1 - 1 / 256) if len(left) else np.zeros(0)


def exact_likeness(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts that have words."""
    (docs, left, n), (others, right, m) = shingle_weights(a), shingle_weights(b)
    _, i, j = np.intersect1d(docs.astype(np.uint64) << np.uint64(44) | left, others.astype(np.uint64) << np.uint64(44) | right,
                             assume_unique=True, return_indices=True)
    common = np.bincount(docs[i], np.minimum(n[i], m[j]), len(a))
    return common / np.maximum(np.bincount(docs, n, len(a)) + np.bincount(others, m, len(a)) - common, 1)


def settled(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (node, leader) whose texts (node, text) are similar enough, as links (a, b)."""
    groups = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / LEADER_PAIRS).alias("pieces"))
    members = (pairs.join(groups, "leader").select("node", "leader", F.pmod(F.xxhash64("node"), "pieces").alias("piece"))
               .join(texts, "node"))
    leaders = (groups.join(texts.select(F.col("node").alias("leader"), F.col("text").alias("other")), "leader")
               .select("leader", "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")))
    both = members.join(leaders, ["leader", "piece"])
    exact = extend(both, [F.col("text"), F.col("other")], "alike double", lambda a, b: [exact_likeness(a, b)], ["node", "leader"])
    return exact.where(F.col("alike") >= similarity).select(F.col("node").alias("a"), F.col("leader").alias("b"))


def of_band(number: Column, band: Column) -> Column:
    """The number with the band in its last bits."""
    return number.bitwiseAND(~BAND_BITS).bitwiseOR(band)


def in_piles(members: DataFrame) -> DataFrame:
    """Members (bucket, node, component, inner) once for each pile in which they meet others.

    Inner members are of one class, so that only pairs with an outer one are of interest. Both kinds are dealt into
    parts of about `PILE`; each inner part meets each outer part, and outer parts meet each other. So a bucket
    of many copies and few others costs little more than its rows. Pairs of outer members meet in piles that are `full`.
    """
    of_bucket = Window.partitionBy("bucket")
    sized = members.select("*", *(F.greatest(F.ceil(F.count_if(kind).over(of_bucket) / PILE), F.lit(1).cast("long")).alias(name)
                                  for name, kind in (("inners", F.col("inner")), ("outers", ~F.col("inner")))))
    part = F.pmod(F.xxhash64("node"), F.when(F.col("inner"), F.col("inners")).otherwise(F.col("outers")))

    def pile(x: Column, y: Column, full: Column) -> Column:
        return F.struct(of_band(F.xxhash64("bucket", x, y), F.col("bucket").bitwiseAND(BAND_BITS)).alias("pile"), full.alias("full"))

    def parts(n: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    with_outer = F.transform(parts("outers"), lambda y: pile(F.col("part"), y, F.col("part") == 0))
    with_inner = F.transform(parts("inners"), lambda x: pile(x, F.col("part"), x == 0))
    each_other = F.transform(F.filter(parts("outers"), lambda y: y != F.col("part")),
                             lambda y: pile(-1 - F.least(y, "part"), F.greatest(y, "part"), F.lit(True)))
    piles = F.when(F.col("inner"), with_outer).otherwise(F.concat(with_inner, each_other))
    return sized.withColumn("part", part).select("node", "component", "inner", F.explode(piles).alias("p")).select("p.*", "node", "component", "inner")


def compared(piles: DataFrame, least: float) -> DataFrame:
    """Pairs (node, leader, alike) of one pile but different components whose estimated similarity is at least `least`.

    A pair that meets in several bands counts in the first of them."""

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        pile, full, node, component, inner = (rows.column(i).to_numpy() for i in range(5))
        marks = stacked(rows.column(5))
        ends = np.searchsorted(pile, pile, "right")
        first, step = np.arange(len(pile)), 0
        while len(first):
            step += 1
            first = first[first + step < ends[first]]
            a = first[(component[first] != component[first + step]) & (full[first] | (inner[first] != inner[first + step]))]
            alike = likeness(marks[a], marks[a + step])
            a, alike = a[alike >= least], alike[alike >= least]
            same = (marks[a, : BANDS * ROWS] == marks[a + step, : BANDS * ROWS]).reshape(-1, BANDS, ROWS).all(2)
            new = same.argmax(1) == pile[a] & BAND_BITS
            a, alike = a[new], alike[new]
            if len(a):
                ids = node[a], node[a + step]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(*ids)), pa.array(np.minimum(*ids)), pa.array(alike)], ["node", "leader", "alike"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            pile = rows.column(0).to_numpy()
            whole = int(np.searchsorted(pile, pile[-1])) if len(pile) else 0
            yield from pairs(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest:
            yield from pairs(rest)

    dealt = piles.select("pile", "full", "node", "component", "inner", "signature").repartition("pile").sortWithinPartitions("pile")
    return in_small_batches(dealt).mapInArrow(run, "node long, leader long, alike double").distinct()


def near_duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """A row (id, class_id) for each document: the least id of all documents that links connect it with.

    Equal texts are linked, and texts whose similarity is at least `similarity`. A document with a null or
    empty text stands alone. Repeated rows get a result each; texts that share their least id count as one
    document. A row without an id joins the class of an equal text that has one; else its class is null.
    Texts may have any length and the table any further columns. An empty table gives no rows.
    """
    def compute(texts: pa.Array) -> list:
        found: list[bytes | None] = []
        for start in range(0, len(texts), 256):
            found += signatures(texts.slice(start, 256))
        return [found]

    given = docs.select(F.col(id).cast("long").alias("id"), text_of(text).alias("text"))
    given = given.select("id", F.when(F.col("text") != "", F.md5("text")).alias("digest"), "text")
    marked = computed(extend(given, [utf8("text")], "signature binary", compute, ["id", "digest"]))
    equal = computed(marked.where("digest is not null and id is not null").groupBy("digest")
                     .agg(F.min("id").alias("node"), F.first("signature").alias("signature")))
    nodes = equal.where("signature is not null").select("node", "signature")

    band = [of_band(F.xxhash64(F.lit(i), F.substring("signature", i * ROWS + 1, ROWS)), F.lit(i).cast("long")) for i in range(BANDS)]
    keyed = nodes.select("node", F.explode(F.array(*band)).alias("bucket"))
    of_bucket = Window.partitionBy("bucket")
    members = computed(keyed.withColumn("met", F.count(F.lit(1)).over(of_bucket)).where("met > 1"))
    central = members.groupBy("node").agg(F.sum("met").alias("central"))
    leader = F.max(F.struct("central", "node")).over(of_bucket)["node"]
    members = computed(members.join(central, "node").select("bucket", "node", leader.alias("leader")))
    met = members.select("node").distinct()
    nodes = computed(nodes.join(met, "node", "left_semi"))
    digests = equal.join(met, "node", "left_semi").select("node", "digest")
    error = SURE_ERRORS * (similarity * (1 - similarity) / COORDINATES) ** 0.5

    def linked(pairs: DataFrame) -> DataFrame:
        close = computed(pairs.where(F.col("alike") >= similarity - error))
        sure = close.where(F.col("alike") >= similarity + error).select(F.col("node").alias("a"), F.col("leader").alias("b"))
        doubtful = close.where(F.col("alike") < similarity + error)
        either = doubtful.select("node").union(doubtful.select("leader")).distinct()
        asked = computed(digests.join(either, "node", "left_semi").select("node", F.col("digest").alias("own")))
        small = asked.count() <= DEFAULT_BROADCAST_ROWS
        texts = computed(given.join(F.broadcast(asked) if small else asked, (F.col("id") == F.col("node")) & (F.col("digest") == F.col("own")))
                         .select("node", "text").dropDuplicates(["node"]))
        return computed(sure.unionByName(settled(doubtful, texts, similarity)))

    pairs = members.where("node <> leader").select("node", "leader").distinct()
    pairs = pairs.join(nodes, "node").join(nodes.select(F.col("node").alias("leader"), F.col("signature").alias("other")), "leader")
    links = linked(extend(pairs, [F.col("signature"), F.col("other")], "alike double",
                          lambda a, b: [likeness(stacked(a), stacked(b))], ["node", "leader"]))
    classes = computed(connected_components(links))

    known = members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_leader = F.max(F.when(F.col("node") == F.col("leader"), F.col("component"))).over(of_bucket)
    known = known.select("bucket", "node", "component", (F.col("component") == of_leader).alias("inner"))
    mixed_buckets = known.withColumn("all", F.min("inner").over(of_bucket)).where("not all").drop("all")
    more = linked(compared(in_piles(mixed_buckets).join(nodes, "node"), similarity - error))
    if not more.isEmpty():
        classes = computed(connected_components(links.unionByName(more)))
    return (
        marked.select("id", "digest").join(equal.select("digest", "node"), "digest", "left").join(classes, "node", "left")
        .select(F.col("id").alias(id), F.coalesce("component", "node", "id").alias("class_id"))
    )


def one_of_each_class(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: of each class the document with the least id, once.

    Rows without an id stay if no equal text has one, each text once; without a text, they all stay.
    """
    classes = near_duplicate_classes(docs, id, text, similarity)
    first = classes.where(F.col(id) == F.col("class_id")).select(id).distinct()
    kept = docs.join(first, id, "left_semi").dropDuplicates([id])
    nameless = docs.where(F.col(id).isNull())
    blank = nameless.where(text_of(text) == "")
    known = docs.where(F.col(id).isNotNull()).select(text)
    others = nameless.where(text_of(text) != "").join(known, text, "left_anti").dropDuplicates([text])
    return kept.unionByName(blank).unionByName(others)
