"""Changes to the measurement fact that leave the rest of it alone: late registrations, corrections, new feeds.

Each job replaces partitions that it owns or has found to differ, so running it
again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.conform import FACT_COLUMNS, exploded_measures, narrow_readings
from plantwatch.operators.joins import broadcast_if_small
from plantwatch.operators.quality import (
    DELIVERED_COL, REASON_COL, VALID_COL, quarantined_rows, revalidated, split_validated, valid_rows, validate, with_delivered_text,
)
from plantwatch.operators.tracing import registered_since
from plantwatch.sources.store import TableStore
from plantwatch.sources.tables import LINEAGE_COLUMNS
from plantwatch.spec import FeedSpec, readings_spec
from plantwatch.streaming.bronze import BRONZE_PARTITIONS

FACT = "fact_measurement_long"
PARTITIONS = ("event_date", "_part")


def write_part(store: TableStore, rows: DataFrame, part: str) -> str:
    """Make the fact's rows of one origin those given; rows of other origins stay as they are."""
    dated = rows.select(*FACT_COLUMNS, F.to_date("event_ts").alias("event_date"), F.lit(part).alias("_part"))
    return store.replace_partitions(dated, "silver", FACT, PARTITIONS)


# -- sensors registered late ---------------------------------------------------------
def fact_by_registration(valid: dict[str, DataFrame], lookup: DataFrame, bronze_registries: DataFrame,
                         registry_rows: int | None = None) -> DataFrame:
    """The fact with ``late``: whether a reading's sensor was registered only after the reading had landed."""
    keys = lookup.select("feed", "sensor_id", "component_key").join(registered_since(bronze_registries), ["feed", "sensor_id"])
    mapped = narrow_readings(valid).join(broadcast_if_small(keys, rows=registry_rows), ["feed", "sensor_id"])
    return exploded_measures(mapped.withColumn("late", F.col("registered_ts") > F.col("_ingest_ts")), "late")


def backfill_orphans(store: TableStore, by_registration: DataFrame) -> DataFrame:
    """Add the readings that could not be mapped when they streamed to the stored fact; returns them."""
    write_part(store, by_registration.where("late"), "backfill")
    return store.read("silver", FACT).where("_part = 'backfill'").select(*FACT_COLUMNS)


# -- corrected resends ---------------------------------------------------------------
def keyed_fact(valid: dict[str, DataFrame], lookup: DataFrame, registry_rows: int | None = None) -> DataFrame:
    """The fact with the feed and record id of each row's reading."""
    keys = broadcast_if_small(lookup.select("feed", "sensor_id", "component_key"), rows=registry_rows)
    return exploded_measures(narrow_readings(valid).join(keys, ["feed", "sensor_id"]), "feed", "UID")


def winning_corrections(raw: dict[str, DataFrame], lookup: DataFrame, registry_rows: int | None = None) -> DataFrame:
    """Fact rows of the correction that counts for each record id: of those that are valid and have a
    component, the last landed, then the one with the larger file name and delivered cells."""
    parts = []
    for feed, df in raw.items():
        spec = readings_spec(feed)
        valid = valid_rows(validate(with_delivered_text(df, spec), spec))
        cells = F.array(*[F.col(f"{DELIVERED_COL}.{c}") for c in spec.column_names if c != "UID"])
        parts.append(narrow_readings({feed: valid.withColumn("_source_file", F.struct("_source_file", cells.alias("cells")))}))
    every = reduce(DataFrame.unionByName, parts)
    keys = broadcast_if_small(lookup.select("feed", "sensor_id", "component_key"), rows=registry_rows)
    rank = F.struct("_ingest_ts", "_source_file", "sensor_id", "event_ts", "component_key", "measures", "_ingest_date")
    best = every.join(keys, ["feed", "sensor_id"]).groupBy("feed", "UID").agg(F.max(rank).alias("w"))
    flat = best.select("feed", "UID", *[f"w.{c}" for c in ("sensor_id", "event_ts", "component_key", "measures", "_ingest_date")],
                       F.col("w._source_file._source_file").alias("_source_file"))
    return exploded_measures(flat, "feed", "UID")


def merge_corrections(store: TableStore, corrections: DataFrame) -> list:
    """Put corrections in place of the fact rows of their record ids; returns the event dates that had to change.

    Only ids whose rows differ count as changed, and only the event dates of their old
    and new rows are written again.
    """
    columns = [*FACT_COLUMNS, "feed", "UID"]
    new = corrections.select(*columns).checkpoint()
    fact = store.read("silver", FACT)
    old = fact.join(new.select("feed", "UID").distinct(), ["feed", "UID"], "left_semi").select(*columns)
    differing = old.exceptAll(new).unionByName(new.exceptAll(old))
    dates = [r[0] for r in differing.select(F.to_date("event_ts")).distinct().collect()]
    if dates:
        added = new.withColumn("event_date", F.to_date("event_ts")).where(F.col("event_date").isin(dates))
        kept = fact.where(F.col("event_date").isin(dates)).join(new.select("feed", "UID").distinct(), ["feed", "UID"], "left_anti")
        # The merged rows are written over the partitions that they are read from.
        merged = kept.select(*columns, "event_date").unionByName(added).checkpoint()
        store.refresh_partitions(merged, "silver", FACT, "event_date", dates)
    return sorted(dates)


# -- quarantined rows after a parser fix --------------------------------------------------
def reprocess_quarantine(store: TableStore, spec: FeedSpec, lookup: DataFrame, registry_rows: int | None = None) -> DataFrame:
    """Validate a feed's quarantined rows by today's spec and move those that pass to the valid table and the fact.

    Returns the moved rows. Rows that still fail get their current reasons; partitions in
    which nothing changes are not written. The passing rows of a quarantine partition form
    a batch named by a digest of them, and leave quarantine last. So a run that breaks off
    can be repeated: it writes the same batches again and neither loses nor doubles a row.
    """
    quarantine = f"{spec.name}_quarantine"
    again = revalidated(store.read("bronze", quarantine).withColumn("_old_reason", F.col(REASON_COL)), spec)
    differing = again.where(F.col(VALID_COL) | (F.col(REASON_COL) != F.col("_old_reason"))).select(*BRONZE_PARTITIONS).distinct()
    # The rows are written over the partitions that they are read from.
    rows = again.join(differing, list(BRONZE_PARTITIONS)).checkpoint()
    passing, failing = valid_rows(rows), quarantined_rows(rows)

    digest = F.sum(F.xxhash64(*spec.column_names, *LINEAGE_COLUMNS).cast("decimal(38,0)")).cast("string")
    names = passing.groupBy(*BRONZE_PARTITIONS).agg(F.concat(F.lit("r"), F.substring(F.sha2(F.concat_ws(":", *BRONZE_PARTITIONS, digest), 256), 1, 16)).alias("_name"))
    moved = passing.join(names, list(BRONZE_PARTITIONS)).withColumn("_bronze_batch", F.col("_name")).checkpoint()
    if not moved.isEmpty():
        keys = broadcast_if_small(lookup.select("feed", "sensor_id", "component_key"), rows=registry_rows)
        narrow = narrow_readings({spec.feed: moved.withColumn("_source_file", F.struct("_source_file", "_name"))})
        mapped = narrow.join(keys, ["feed", "sensor_id"]).withColumns(
            {"_part": F.col("_source_file._name"), "_source_file": F.col("_source_file._source_file")})
        added = exploded_measures(mapped, "_part").withColumn("event_date", F.to_date("event_ts"))
        store.replace_partitions(added, "silver", FACT, PARTITIONS)
        store.replace_partitions(moved, "bronze", spec.name, BRONZE_PARTITIONS)
    store.replace_partitions(failing, "bronze", quarantine, BRONZE_PARTITIONS)
    emptied = names.select(*BRONZE_PARTITIONS).join(failing, list(BRONZE_PARTITIONS), "left_anti")
    store.empty_partitions("bronze", quarantine, [r.asDict() for r in emptied.collect()])
    return moved


# -- feeds known by their spec alone ---------------------------------------------------
def onboard_feed(store: TableStore, spec: FeedSpec, raw: DataFrame, lookup: DataFrame,
                 registry_rows: int | None = None) -> DataFrame:
    """Validate a feed into its bronze and quarantine tables and add its measurements to the fact; returns these.

    Columns, formats, time zone, rules, measurements and the registry that knows the
    sensors all come from the spec.
    """
    valid, bad = split_validated(raw, spec)
    store.overwrite(valid, "bronze", spec.name, ("_ingest_date",), comment=spec.description)
    store.overwrite(bad, "bronze", f"{spec.name}_quarantine", ("_ingest_date",), comment=f"Rejected rows of {spec.name}, with reasons.")
    clock = next(c.name for c in spec.columns if c.type == "timestamp")
    measures = F.array(*[F.struct(F.lit(m.name).alias("measurement"), F.col(m.column).cast("double").alias("value_double"),
                                  F.lit(None).cast("string").alias("value_string"), F.lit(m.unit).alias("unit")) for m in spec.measurements])
    keys = lookup.where(F.col("feed") == spec.registry).select("sensor_id", "component_key")
    mapped = store.read("bronze", spec.name).join(broadcast_if_small(keys, rows=registry_rows), "sensor_id")
    write_part(store, exploded_measures(mapped.withColumns({"event_ts": F.col(clock), "measures": measures})), spec.name)
    return store.read("silver", FACT).where(F.col("_part") == spec.name).select(*FACT_COLUMNS)
