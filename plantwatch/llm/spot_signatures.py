"""Document fingerprints of spot signatures: pairs of content words that follow a common word.

Common words are spread evenly over running text and rare in menus and lists, so the chains behind them
stand for what a text says. A fingerprint is the set of a text's signatures, written as sorted hexadecimal
numbers; the likeness of two is the Jaccard similarity of the sets.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.batches import in_small_batches, slices, text as text_of
from plantwatch.llm.shared import computed

#: Common words of English, German, French and Spanish.
COMMON = frozenset(
    "the of and to in is that it for was on with as by at be this are or an a from "
    "der die das und den von ist zu mit im für ein auf nicht sich dem des "
    "le la les de et un une des en du que qui est dans pour au par avec "
    "el los las y del una es por con para no se al lo su".split()
)
WORD = re.compile(r"\w+")
ROW = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
TYPES = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                   ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
#: Ranges of ids for each shuffle partition.
RANGES = 4


def signatures(text: str) -> frozenset[int]:
    """Numbers of the chains of two content words behind each common word. Without such chains all pairs of
    neighbouring words count, and without those the whole text."""
    words = WORD.findall(text.lower())
    found, first, second = set(), "", ""
    for word in reversed(words):
        if word not in COMMON:
            first, second = word, first
        elif second:
            found.add(zlib.crc32(f"{word} {first} {second}".encode()))
    if not found:
        found = {zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:], strict=False)}
    return frozenset(found or {zlib.crc32(text.encode())})


def fingerprint(found: frozenset[int]) -> str:
    return np.array(sorted(found), ">u4").tobytes().hex()


def likeness(a: frozenset[int], b: frozenset[int]) -> float:
    common = len(a & b)
    return common / (len(a) + len(b) - common)


def edited(text: str, following: str) -> str:
    """The text with the start of the following one in place of its second half."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compared(doc_id: int | None, text: str, own: frozenset[int], after: str, next_own: frozenset[int]) -> dict:
    changed = edited(text, after)
    changed_own = signatures(changed) if changed != text else own
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
            "fingerprint": fingerprint(own), "edited_fingerprint": fingerprint(changed_own),
            "near_edited": likeness(own, changed_own), "near_next": likeness(own, next_own)}


def in_ranges(docs: DataFrame, n: int) -> DataFrame:
    """Adds the number of the range of ids that a row belongs to: about `n` ranges with about as many rows each, -1 without id."""
    cut = QuantileDiscretizer(numBuckets=max(2, n), inputCol="place", outputCol="range", relativeError=0.1 / n, handleInvalid="keep")
    placed = docs.withColumn("place", F.col("id").cast("double"))
    with_ids = placed.where("id is not null").select("place")
    cuts = cut.fit(with_ids).transform(placed) if not with_ids.isEmpty() else placed.withColumn("range", F.lit(0.0))
    return cuts.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(F.col("range").cast("int"))).drop("place")


def compare_neighbours(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, compared with each other and with the next text.

    The next document is that with the next lower id; behind the last comes the first. Null texts are empty.
    Rows with equal ids follow each other by their texts, rows without an id come last, and repeated rows get
    a result each. The only row of a table is its own next one; an empty table gives no rows.

    Texts are dealt by ranges of ids once. Each range also gets the first text of the range that follows it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for batch in slices(whole, 4 << 20):
                rows = []
                for doc_id, own_text, follows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    own = signatures(own_text)
                    if last:
                        rows.append(compared(*last, own_text, own))
                    last = None if follows else (doc_id, own_text, own)
                yield pa.RecordBatch.from_pylist(rows, TYPES)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_ranges(docs.select(F.col(id).cast("long").alias("id"), text_of(text).alias("text")), RANGES * n)
    # One row for each range.
    tops = F.broadcast(rows.groupBy("range").agg(F.max("id").alias("top")))
    firsts = computed(rows.join(tops, "range").where(F.col("id").eqNullSafe(F.col("top"))).groupBy("range").agg(F.min("text").alias("text")))
    before = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    receivers = F.broadcast(firsts.select("range").select("range", before.alias("before")))
    following = firsts.join(receivers, "range").select(F.lit(None).cast("long").alias("id"), "text", F.col("before").alias("range"), F.lit(True).alias("follows"))
    dealt = rows.withColumn("follows", F.lit(False)).unionByName(following).repartitionByRange(n, "range")
    ordered = dealt.sortWithinPartitions("range", "follows", F.col("id").desc(), "text")
    return in_small_batches(ordered.select("id", "text", "follows")).mapInArrow(run, ROW)
