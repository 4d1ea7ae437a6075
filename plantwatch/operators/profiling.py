"""Data-quality and delivery profiles over validated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.operators.quality import REASON_COL, VALID_COL
from plantwatch.operators.ranking import top_k_per_group


def _ingest_day(col: str = "_ingest_date"):
    return F.to_date(F.col(col), "yyyyMMdd")


def late_arrival_profile(valid: DataFrame) -> DataFrame:
    """Per feed and lateness in days (event UTC date to delivery date): rows and share of the feed."""
    lateness = F.datediff(_ingest_day(), F.to_date("event_ts")).cast("int")
    per = valid.groupBy("feed", lateness.alias("lateness_days")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per feed and lateness value: a small window.
    total = F.sum("rows").over(Window.partitionBy("feed"))
    return per.withColumn("share", F.col("rows") / total)


def quarantine_reason_summary(flagged: DataFrame) -> DataFrame:
    """Per feed, delivery day and reason: quarantined rows listing it and their share of the day's rows."""
    totals = flagged.groupBy("feed", "_ingest_date").agg(F.count(F.lit(1)).alias("_day_rows"))
    per = (flagged.where(~F.col(VALID_COL))
           .select("feed", "_ingest_date", F.explode(REASON_COL).alias("reason"))
           .groupBy("feed", "_ingest_date", "reason").agg(F.count(F.lit(1)).alias("rows")))
    return per.join(totals, on=["feed", "_ingest_date"]).select(
        "feed", "_ingest_date", "reason", "rows", (F.col("rows") / F.col("_day_rows")).alias("share"))


def data_quality_daily_trend(flagged: DataFrame, known: DataFrame) -> DataFrame:
    """Per feed and delivery day: rows, valid, quarantined, orphan (valid, unregistered) and mapped."""
    marked = flagged.select("feed", "_ingest_date", "sensor_id", VALID_COL).join(
        known.select("feed", "sensor_id", F.lit(True).alias("_known")), on=["feed", "sensor_id"], how="left")
    v = F.col(VALID_COL)
    orphan = v & F.col("_known").isNull()
    return marked.groupBy("feed", "_ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v).alias("valid_rows"),
        F.count_if(~v).alias("quarantined_rows"),
        F.count_if(orphan).alias("orphan_rows"),
        F.count_if(v & F.col("_known").isNotNull()).alias("mapped_rows"),
    )


def top_sensors_by_volume(readings: DataFrame, k: int = 10) -> DataFrame:
    """Per feed the k sensors with most rows (ties by id), with their share of all the feed's rows."""
    per = readings.groupBy("feed", "sensor_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = per.groupBy("feed").agg(F.sum("rows").alias("_total"))
    top = top_k_per_group(per.where(F.col("sensor_id").isNotNull()), ["feed"],
                          [F.col("rows").desc(), F.col("sensor_id").asc()], k,
                          bucket_key=F.xxhash64("sensor_id"))
    return top.join(F.broadcast(totals), on="feed").select(
        "feed", "rank", "sensor_id", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def firmware_rollout(flagged: DataFrame) -> DataFrame:
    """Vibration quality and level per firmware version as landed (NULL = unknown)."""
    v = F.col(VALID_COL)
    agg = flagged.groupBy("firmware").agg(
        F.count_distinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v).alias("valid_rows"),
        F.avg(F.when(v, F.col("velocity"))).alias("mean_velocity"),
    )
    return agg.select("firmware", "sensors", "rows", "valid_rows",
                      ((F.col("rows") - F.col("valid_rows")) / F.col("rows")).alias("quarantined_share"),
                      "mean_velocity")


def temperature_unit_mix(valid_temp: DataFrame) -> DataFrame:
    """Temperature sensors with valid rows in both C and F, and the minority unit (F on a tie)."""
    agg = valid_temp.groupBy("sensor_id").agg(
        F.count_if(F.col("unit") == "C").alias("c_rows"), F.count_if(F.col("unit") == "F").alias("f_rows"))
    return agg.where((F.col("c_rows") > 0) & (F.col("f_rows") > 0)).withColumn(
        "minority_unit", F.when(F.col("c_rows") < F.col("f_rows"), F.lit("C")).otherwise(F.lit("F")))


def path_contains_check(registry: DataFrame, table_name: str, text: str) -> DataFrame:
    """Registry rows whose Path contains ``text`` exactly, rows lacking it, and rows without a Path."""
    p = F.col("Path")
    return registry.agg(
        F.count_if(p.contains(text)).alias("contains"),
        F.count_if(p.isNotNull() & ~p.contains(text)).alias("lacks"),
        F.count_if(p.isNull()).alias("null_path"),
    ).select(F.lit(table_name).alias("table_name"), "contains", "lacks", "null_path")


def uid_pattern_failures(df: DataFrame, table_name: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL UID does not match the declared pattern (no trimming)."""
    return df.where(F.col("UID").isNotNull() & ~F.col("UID").rlike(pattern)).select(
        F.lit(table_name).alias("table_name"), "UID", "_source_file")


def approx_active_sensors(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per feed and UTC event day, distinct sensors estimated with an HLL sketch.

    DataSketches HLL with 2^lg_k buckets: exact while a group's sensors fit
    its small-cardinality modes, about 1.04/sqrt(2^lg_k) relative standard
    error beyond (0.8% at lg_k 14, so 5% is six standard errors). Sketches
    merge across partitions, so a group never needs its ids in one place.
    """
    return valid.groupBy("feed", F.to_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", lg_k)).cast("bigint").alias("active_sensors"))


def quarantine_sample(flagged: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Per feed and reason, k quarantined rows drawn uniformly without replacement.

    Every (row, reason) pair gets a seeded uniform random key and the k smallest
    keys per (feed, reason) are kept, using the exact distributed top-k.
    """
    pairs = (flagged.where(~F.col(VALID_COL))
             .select("feed", F.explode(REASON_COL).alias("reason"), "UID", "sensor_id",
                     F.col("timestamp_text"), "_source_file")
             .withColumn("_key", F.rand(seed)))
    top = top_k_per_group(pairs, ["feed", "reason"], [F.col("_key").asc()], k, name="_r",
                          bucket_key=F.xxhash64("_key"))
    return top.select("feed", "reason", "UID", "sensor_id", "timestamp_text", "_source_file")
