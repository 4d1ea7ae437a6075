"""Named jobs over a folder of corpus tables, each (spark, base) -> DataFrame, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm import (
    byte_bpe, contamination, context_mixing, near_duplicates, packing, personal_data, quality, secret_scan, spot_signatures, toxicity, web_archive,
)
from plantwatch.session import new_run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_hash(id: str = "doc_id") -> Column:
    """A number from 0 to 2 ** 32 - 1 that the id, as text, determines."""
    return F.crc32(F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary"))


def fold(id: str = "doc_id") -> Column:
    """Fifth of the documents that a row belongs to, by the hash of its id."""
    return id_hash(id) % 5


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame, spans: str, base: tuple[str, ...], id: str = "doc_id") -> DataFrame:
    """Counts of the base kinds, the digest of their spans, and all spans as text."""
    def of_kind(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    plain = F.filter(spans, lambda s: s["kind"].isin(*base))
    return found.select(
        id, *(of_kind(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"), joined(F.col(spans)).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words are in them."""
    found = contamination.find_contamination(table(spark, base, "documents"), table(spark, base, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("removal_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        "removal_spans",
    )


def near_duplicates_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates.near_duplicate_classes(table(spark, base, "documents"))


def labelled_documents(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "documents").join(table(spark, base, "labels"), "doc_id")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is, learned from the labels of four fifths of the documents."""
    labelled = labelled_documents(spark, base).where(fold() != 0)
    scored = toxicity.score_toxicity(table(spark, base, "documents"), labelled, keep=["doc_id"])
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials, keys and signed tokens in each document."""
    return span_digest(secret_scan.find_secrets(table(spark, base, "documents"), keep=["doc_id"]), "secrets", secret_scan.SHAPES)


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Mail and IP addresses, payment cards and phone numbers in each document, and identifiers known by their context."""
    return span_digest(personal_data.find_personal_data(table(spark, base, "documents")), "personal_data", personal_data.KINDS)


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How likely each text is, by word counts and by the language model learned from four fifths of the documents."""
    held_out = fold() == 1
    scored = context_mixing.score_texts(table(spark, base, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How good each document is, learned from the labels of four fifths of the documents, and whether to keep it."""
    labelled = labelled_documents(spark, base).where(fold() != 0)
    scored = quality.score_quality(table(spark, base, "documents"), labelled, keep=["doc_id"])
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("keep"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, base, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many byte-level tokens each document has, with digests of their ids and of the text that these give back."""
    coded = byte_bpe.round_trips(table(spark, base, "documents"), tokenizer_file(BYTE_TOKENS), keep=["doc_id"])
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are."""
    return spot_signatures.compare_neighbours(table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """The records of all pages, read back from the bundles that they were written to."""
    folder = new_run_folder(spark, "web-archive")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return web_archive.read_records(web_archive.write_bundles(table(spark, base, "pages"), folder), folder)
