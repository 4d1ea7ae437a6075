"""Conforming valid readings: the long measurement fact, orphans and the canonical record.

Each valid reading carries an array of its measurements (one for speed, temp and
power, three for vibration). The four feeds are unioned into one narrow frame and
looked up against the sensor map in a single join on (feed, sensor_id); the
measurement array is exploded only after the join, so a vibration reading
crosses the join once, not three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

FACT_COLUMNS = ("event_ts", "component_key", "sensor_id", "measurement", "value_double", "value_string", "unit",
                "_ingest_date", "_source_file")

# The six measurements of the long fact with their units.
MEASUREMENT_UNITS = {
    "speed_hz": "Hz",
    "temp_c": "C",
    "power_state": None,
    "vibration_acceleration": "m/s^2",
    "vibration_velocity": "mm/s",
    "vibration_peak_to_peak": "mm",
}
NUMERIC_MEASUREMENTS = ("speed_hz", "temp_c", "vibration_velocity", "vibration_acceleration", "vibration_peak_to_peak")

_M = "struct<measurement:string,value_double:double,value_string:string,unit:string>"


def _numeric(name: str, value: str) -> Column:
    return F.struct(F.lit(name).alias("measurement"), F.col(value).cast("double").alias("value_double"),
                    F.lit(None).cast("string").alias("value_string"), F.lit(MEASUREMENT_UNITS[name]).alias("unit"))


def _categorical(name: str, value: str) -> Column:
    return F.struct(F.lit(name).alias("measurement"), F.lit(None).cast("double").alias("value_double"),
                    F.col(value).cast("string").alias("value_string"), F.lit(None).cast("string").alias("unit"))


# Which measurements each feed's valid reading yields, in order.
FEED_MEASUREMENTS = {
    "speed": lambda: [_numeric("speed_hz", "hertz")],
    "temp": lambda: [_numeric("temp_c", "degrees_c")],
    "power": lambda: [_categorical("power_state", "status")],
    "vibration": lambda: [_numeric("vibration_acceleration", "acceleration"),
                          _numeric("vibration_velocity", "velocity"),
                          _numeric("vibration_peak_to_peak", "peak_to_peak")],
}


def narrow_readings(valid: dict[str, DataFrame], gate: str | None = None) -> DataFrame:
    """Union of readings as (feed, UID, sensor_id, event_ts, measures[], lineage).

    With ``gate`` (a boolean column such as ``_is_valid``) the measurement
    array is NULL for rows where the gate is not true, instead of the rows
    being filtered out here.
    """
    out = None
    for feed, df in valid.items():
        measures = F.array(*FEED_MEASUREMENTS[feed]()).cast(f"array<{_M}>")
        if gate is not None:
            measures = F.when(F.col(gate), measures)
        d = df.select(
            F.lit(feed).alias("feed"),
            "UID",
            "sensor_id",
            F.col("timestamp").alias("event_ts"),
            measures.alias("measures"),
            "_ingest_ts",
            "_ingest_date",
            "_source_file",
        )
        out = d if out is None else out.unionByName(d)
    return out


def exploded_measures(mapped: DataFrame, *extra: str) -> DataFrame:
    """One row per reading and measurement in the columns of the fact, and ``extra`` ones."""
    return mapped.select("event_ts", "component_key", "sensor_id", F.explode("measures").alias("m"),
                         "_ingest_date", "_source_file", *extra).select(
        "event_ts", "component_key", "sensor_id",
        F.col("m.measurement").alias("measurement"), F.col("m.value_double").alias("value_double"),
        F.col("m.value_string").alias("value_string"), F.col("m.unit").alias("unit"),
        "_ingest_date", "_source_file", *extra,
    )


def fact_measurement_long(valid: dict[str, DataFrame], lookup: DataFrame,
                          broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                          lookup_rows: int | None = None, unmapped: bool = False) -> DataFrame:
    """One row per valid reading and measurement; readings without a component are left out,
    or, with ``unmapped``, kept with a NULL key."""
    keys = broadcast_if_small(lookup.select("feed", "sensor_id", "component_key"), broadcast_rows, lookup_rows)
    mapped = narrow_readings(valid).join(keys, on=["feed", "sensor_id"], how="left" if unmapped else "inner")
    return exploded_measures(mapped)


FACT_EXPECTATIONS = {"event_ts_not_null": "event_ts", "component_key_not_null": "component_key", "measurement_not_null": "measurement"}
DIM_EXPECTATIONS = {"path_not_null": "Path", "component_key_not_null": "component_key"}
HEALTH_EXPECTATIONS = {"time_bucket_not_null": "time_bucket", "component_key_not_null": "component_key"}


def expectation_metrics(expectations: dict[str, str]) -> list[Column]:
    """Aggregates that count all rows and those with a value for each expectation."""
    return [F.count(F.lit(1)).alias("rows"), *(F.count(F.col(c)).alias(name) for name, c in expectations.items())]


def not_null_counts(df: DataFrame, table_name: str, expectations: dict[str, str]) -> DataFrame:
    """Rows with and without a value in the column of each expectation, in one pass."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("expectation"), F.col(n).alias("passed")) for n in expectations])).alias("e")
    return df.agg(*expectation_metrics(expectations)).select("rows", pairs).select(
        F.lit(table_name).alias("table_name"), "e.expectation", "e.passed", (F.col("rows") - F.col("e.passed")).alias("failed"))


def fact_from_flagged(flagged: dict[str, DataFrame], lookup: DataFrame,
                      broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                      lookup_rows: int | None = None) -> DataFrame:
    """The long fact from validated (not yet filtered) readings.

    Invalid readings carry a NULL measurement array and vanish at the explode,
    so the validity test is evaluated once, in the scan's projection. (A plain
    filter on ``_is_valid`` is pushed into the scan and makes Spark evaluate
    every parsed value twice: once in the filter and once in the projection.)
    """
    keys = broadcast_if_small(lookup.select("feed", "sensor_id", "component_key"), broadcast_rows, lookup_rows)
    mapped = narrow_readings(flagged, gate="_is_valid").join(keys, on=["feed", "sensor_id"], how="inner")
    exploded = mapped.select("event_ts", "component_key", "sensor_id", F.explode_outer("measures").alias("m"),
                             "_ingest_date", "_source_file").where(F.col("m").isNotNull())
    return exploded.select(
        "event_ts", "component_key", "sensor_id",
        F.col("m.measurement").alias("measurement"), F.col("m.value_double").alias("value_double"),
        F.col("m.value_string").alias("value_string"), F.col("m.unit").alias("unit"),
        "_ingest_date", "_source_file",
    )


def registered_sensors(bronze_registries: DataFrame) -> DataFrame:
    """Distinct (feed, sensor_id) carried by any registry row."""
    return bronze_registries.where(F.col("sensor_id").isNotNull()).select("feed", "sensor_id").distinct()


def orphan_readings(valid: dict[str, DataFrame], bronze_registries: DataFrame,
                    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                    registry_rows: int | None = None) -> DataFrame:
    """Valid readings whose exact sensor id no registry row of their own feed carries."""
    known = broadcast_if_small(registered_sensors(bronze_registries), broadcast_rows, registry_rows)
    return narrow_readings(valid).join(known, on=["feed", "sensor_id"], how="left_anti").select(
        "feed", "UID", "sensor_id", "event_ts", "_source_file")


def canonical_records(valid: dict[str, DataFrame], lookup: DataFrame,
                      broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                      lookup_rows: int | None = None) -> DataFrame:
    """All valid readings in the declared canonical shape with a nested ``measurements`` record."""
    fields = {"acceleration": "double", "velocity": "double", "peak_to_peak": "double", "hertz": "double",
              "degrees": "double", "unit": "string", "status": "string"}
    out = None
    for feed, df in valid.items():
        m = F.struct(*[(F.col(k) if k in df.columns else F.lit(None)).cast(t).alias(k) for k, t in fields.items()])
        d = df.select(F.lit(feed).alias("feed"), "UID", "sensor_id", "timestamp", m.alias("measurements"))
        out = d if out is None else out.unionByName(d)
    keys = broadcast_if_small(lookup.select("feed", "sensor_id", "Path", "installation_date"), broadcast_rows,
                              lookup_rows)
    return out.join(keys, on=["feed", "sensor_id"], how="left").select(
        "feed", "UID", "sensor_id", "timestamp", "measurements", "Path", "installation_date")

