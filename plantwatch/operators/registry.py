"""Component registries: bronze typing, sensor lookup, sensor history and the dimension.

Registries are appended as delivered, so a resent file repeats rows and a
replaced sensor adds a row on the same path. Every consumer therefore picks one
winning row per key: the latest parsed installation date (NULL lowest), ties by
the largest UID (NULL lowest). The pick is a ``max`` over a struct ordered by
those fields, i.e. a plain grouped aggregate with map-side partial aggregation,
so no key's rows are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.paths import UNS_LEVELS, component_key, uns_columns
from plantwatch.operators.quality import bronze_registry
from plantwatch.spec import REGISTRY_FEEDS, registry_spec

DIM_COLUMNS = (
    ["Path"]
    + [c for f in REGISTRY_FEEDS for c in (f"sensor_id_{f}", f"installation_date_{f}")]
    + ["component_key", "component_name"]
    + [f"uns_{lv}" for lv in UNS_LEVELS]
)


def bronze_registries(raw: dict[str, DataFrame]) -> DataFrame:
    """All four typed registries in one frame with a ``feed`` column; every row kept."""
    out = None
    for feed, df in raw.items():
        b = bronze_registry(df, registry_spec(feed)).withColumn("feed", F.lit(feed))
        out = b if out is None else out.unionByName(b, allowMissingColumns=True)
    return out


def winner_order(*tail: str) -> Column:
    """Struct whose ordering picks the current row: latest date, then largest UID, then ``tail``."""
    return F.struct(F.col("installation_date"), F.col("UID"), *[F.col(c) for c in tail])


def sensor_lookup_map(bronze: DataFrame) -> DataFrame:
    """One row per feed and exact sensor id: the winning row's path, hashed key and date."""
    best = (
        bronze.where(F.col("sensor_id").isNotNull() & F.col("Path").isNotNull())
        .groupBy("feed", "sensor_id")
        .agg(F.max(winner_order("Path")).alias("w"))
    )
    return best.select(
        "feed",
        "sensor_id",
        component_key(F.col("w.Path")).alias("component_key"),
        F.col("w.Path").alias("Path"),
        F.col("w.installation_date").alias("installation_date"),
    )


def registry_sensor_history(bronze: DataFrame) -> DataFrame:
    """Every sensor seen per feed and path, its latest date, row count, and whether it is current."""
    per_sensor = (
        bronze.where(F.col("Path").isNotNull() & F.col("sensor_id").isNotNull())
        .groupBy("feed", "Path", "sensor_id")
        .agg(
            F.max("installation_date").alias("installed"),
            F.count(F.lit(1)).alias("registry_rows"),
            F.max(winner_order()).alias("best"),
        )
    )
    # Paths hold a handful of sensors, so this window is over tiny groups.
    w = Window.partitionBy("feed", "Path")
    current = F.max(F.struct(F.col("best"), F.col("sensor_id"))).over(w)
    return per_sensor.select(
        "feed", "Path", "sensor_id", "installed", "registry_rows",
        (current["sensor_id"] == F.col("sensor_id")).alias("is_current"),
    )


def dim_component(bronze: DataFrame, unnamed: bool = False) -> DataFrame:
    """One row per distinct path with each feed's current sensor, the key, name and hierarchy;
    with ``unnamed`` also one for rows without a path, if there are any.

    A single aggregation over the path: for each feed the maximum of the
    ordering struct among that feed's rows (other rows give NULL, which ``max``
    skips).
    """
    return dim_from_picks(dim_picks(bronze, unnamed))


def dim_from_picks(agg: DataFrame) -> DataFrame:
    """Dimension columns from per-feed winning structs ``w_<feed>``."""
    cols = [F.col("Path")]
    for f in REGISTRY_FEEDS:
        cols += [F.col(f"w_{f}.sensor_id").alias(f"sensor_id_{f}"),
                 F.col(f"w_{f}.installation_date").alias(f"installation_date_{f}")]
    cols += [component_key("Path").alias("component_key"),
             F.coalesce(*[F.col(f"w_{f}.name") for f in REGISTRY_FEEDS]).alias("component_name")]
    cols += [c.alias(n) for n, c in uns_columns("Path").items()]
    return agg.select(*cols)


def dim_picks(bronze: DataFrame, unnamed: bool = False) -> DataFrame:
    """Per path, each feed's winning struct (the mergeable state behind the dimension)."""
    picks = [F.max(F.when(F.col("feed") == f, winner_order("sensor_id", "name"))).alias(f"w_{f}")
             for f in REGISTRY_FEEDS]
    return (bronze if unnamed else bronze.where(F.col("Path").isNotNull())).groupBy("Path").agg(*picks)


def merge_picks(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new per-path picks into existing ones: a feed's pick changes only when a new row wins.

    Returns only the paths that are new or whose picks changed, ready to be
    upserted into the dimension.
    """
    cur = current.select(F.col("Path").alias("_cur_path"), *[F.col(f"w_{f}").alias(f"_cur_{f}")
                                                              for f in REGISTRY_FEEDS])
    # Merged rather than broadcast: a merge runs for every delivery, and the stored picks are as many as the paths.
    joined = incoming.join(cur.hint("merge"), incoming["Path"] == cur["_cur_path"], how="left")
    merged_cols = [F.col("Path")]
    changed = F.col("_cur_path").isNull()
    for f in REGISTRY_FEEDS:
        old, new = F.col(f"_cur_{f}"), F.col(f"w_{f}")
        best = F.when(old.isNull(), new).when(new.isNull(), old).otherwise(F.greatest(old, new))
        merged_cols.append(best.alias(f"w_{f}"))
        changed = changed | (new.isNotNull() & (old.isNull() | (new > old)))
    return joined.where(changed).select(*merged_cols)


def replacement_gaps(history: DataFrame, narrow_valid: DataFrame) -> DataFrame:
    """Per feed and path, each sensor replacement with the unmonitored time around it.

    ``history`` is ``registry_sensor_history``; ``narrow_valid`` holds valid
    readings (feed, sensor_id, event_ts). First and last readings per sensor are
    a grouped aggregate; consecutive sensors of a path (ordered by installation
    date, then sensor id) are paired with ``lag`` over the path's few sensors.
    A negative gap means the two sensors overlapped.
    """
    span = narrow_valid.groupBy("feed", "sensor_id").agg(
        F.min("event_ts").alias("first_reading"), F.max("event_ts").alias("last_reading"))
    sensors = history.select("feed", "Path", "sensor_id", "installed").join(span, on=["feed", "sensor_id"],
                                                                           how="left")
    w = Window.partitionBy("feed", "Path").orderBy(F.col("installed").asc_nulls_first(), "sensor_id")
    paired = sensors.select(
        "feed", "Path",
        F.lag("sensor_id").over(w).alias("old_sensor_id"),
        F.lag("last_reading").over(w).alias("old_last_reading"),
        F.col("sensor_id").alias("new_sensor_id"),
        F.col("installed").alias("new_installed"),
        F.col("first_reading").alias("new_first_reading"),
    ).where(F.col("old_sensor_id").isNotNull())
    gap = (F.unix_seconds("new_first_reading") - F.unix_seconds("old_last_reading")) / 60
    return paired.withColumn("gap_minutes", F.floor(gap).cast("bigint"))
