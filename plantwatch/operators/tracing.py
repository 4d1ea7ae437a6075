"""Following results back to deliveries, and sensors that fell silent or were registered late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.operators.anomaly import TEMP_REASON, VIBRATION_REASON
from plantwatch.operators.health import time_bucket
from plantwatch.spec import READING_FEEDS

#: The measurement whose score each reason stands for.
REASON_MEASUREMENT = {TEMP_REASON: "temp_c", VIBRATION_REASON: "vibration_velocity"}


def anomaly_sources(anomalies: DataFrame, fact: DataFrame) -> DataFrame:
    """Per component and delivered file: the anomalous minutes that its readings stand behind, and how many readings.

    Readings of one file and minute are counted before they meet the anomalies, so a
    chatty sensor adds one row per minute to the join.
    """
    measurement = F.create_map(*[F.lit(x) for pair in REASON_MEASUREMENT.items() for x in pair])
    fired = anomalies.select("component_key", "time_bucket", F.explode("anomaly_reason").alias("r")).select(
        "component_key", "time_bucket", measurement[F.col("r")].alias("measurement"))
    behind = (fact.where(F.col("measurement").isin(list(REASON_MEASUREMENT.values())))
              .groupBy("component_key", time_bucket().alias("time_bucket"), "measurement", "_source_file")
              .agg(F.count(F.lit(1)).alias("readings")))
    per_minute = (behind.join(fired, ["component_key", "time_bucket", "measurement"])
                  .groupBy("component_key", "_source_file", "time_bucket").agg(F.sum("readings").alias("readings")))
    return per_minute.groupBy("component_key", "_source_file").agg(
        F.count(F.lit(1)).alias("anomalous_minutes"), F.sum("readings").alias("readings"))


def silent_sensors(dim: DataFrame, health: DataFrame, narrow_valid: DataFrame) -> DataFrame:
    """Each component's current sensors with their last reading and the component's later minutes with data.

    Last readings are put among the component's minutes, and one ordered pass over
    both counts the minutes up to each of them.
    """
    current = dim.select("component_key", "Path", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feed"), F.col(f"sensor_id_{f}").alias("sensor_id")) for f in READING_FEEDS])).alias("s")).select(
        "component_key", "Path", "s.feed", "s.sensor_id").where(F.col("sensor_id").isNotNull())
    last = narrow_valid.groupBy("feed", "sensor_id").agg(F.max("event_ts").alias("last_reading_ts"))
    sensors = current.join(last, ["feed", "sensor_id"], "left").withColumn("at", F.col("last_reading_ts"))
    minutes = health.select("component_key", F.col("time_bucket").alias("at"), F.lit(1).alias("minute"))
    both = sensors.unionByName(minutes, allowMissingColumns=True)
    w = Window.partitionBy("component_key")
    # A sensor that never reported sorts first and has no minute before it.
    until = F.count("minute").over(w.orderBy(F.col("at").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0))
    return both.withColumn("silent_minutes", F.count("minute").over(w) - until).where(F.col("feed").isNotNull()).select(
        "feed", "component_key", "Path", "sensor_id", "last_reading_ts", "silent_minutes")


def registered_since(bronze_registries: DataFrame) -> DataFrame:
    """When each feed's sensors first landed in a registry row that maps them to a path."""
    return (bronze_registries.where(F.col("sensor_id").isNotNull() & F.col("Path").isNotNull())
            .groupBy("feed", "sensor_id").agg(F.min("_ingest_ts").alias("registered_ts")))


def recovery_rate(flagged: DataFrame) -> DataFrame:
    """Per feed and rule: quarantined record ids, and those that later came again as a valid row.

    ``flagged`` has feed, UID, _ingest_ts, the reasons and _is_valid. Each id is first
    reduced to its last valid landing and its earliest quarantine per rule.
    """
    known = flagged.where(F.col("UID").isNotNull())
    valid = known.where("_is_valid").groupBy("feed", "UID").agg(F.max("_ingest_ts").alias("valid_ts"))
    bad = (known.where("NOT _is_valid").select("feed", "UID", "_ingest_ts", F.explode("_quarantine_reason").alias("rule"))
           .groupBy("feed", "UID", "rule").agg(F.min("_ingest_ts").alias("bad_ts")))
    return (bad.join(valid, ["feed", "UID"], "left").groupBy("feed", "rule")
            .agg(F.count(F.lit(1)).alias("quarantined_ids"), F.count_if(F.col("valid_ts") > F.col("bad_ts")).alias("recovered_ids"))
            .withColumn("recovery_rate", F.col("recovered_ids") / F.col("quarantined_ids")))
