"""Reading the landed feed tables.

The eight landed tables are Parquet, one per feed, with all landed cells as text
and five lineage columns. ``load_feed`` reads one by name from a folder; Spark
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.spec import READING_FEEDS, REGISTRY_FEEDS, FeedSpec, readings_spec, registry_spec

LINEAGE_COLUMNS = ("_ingest_ts", "_ingest_date", "_source_file", "_source_file_mod_time", "_source_file_size")


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def load_feed(spark: SparkSession, base: str, spec: FeedSpec) -> DataFrame:
    """One landed feed; columns the spec declares but the files lack are NULL text."""
    df = load_table(spark, base, spec.name)
    missing = [c for c in spec.column_names if c not in df.columns]
    if missing:
        df = df.withColumns({c: F.lit(None).cast("string") for c in missing})
    return df


def load_registry(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return load_feed(spark, base, registry_spec(feed))


def load_readings(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return load_feed(spark, base, readings_spec(feed))


def registries(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {f: load_registry(spark, base, f) for f in REGISTRY_FEEDS}


def readings(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {f: load_readings(spark, base, f) for f in READING_FEEDS}


def empty_feed(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """A landed feed without rows."""
    cells = ", ".join(f"`{c}` string" for c in spec.column_names)
    return spark.createDataFrame([], f"{cells}, _ingest_ts timestamp, _ingest_date string, _source_file string, "
                                     "_source_file_mod_time timestamp, _source_file_size long")
