"""Named queries over the landed tables.

Every function takes ``(spark, base)``, where ``base`` is the folder holding the
landed feed tables as Parquet (``power_components.parquet`` ...
``vibration_readings.parquet``), and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datetime import date, datetime, timezone

from plantwatch.operators import conform, health, lineage, profiling, quality, registry, tracing
from plantwatch.operators.joins import broadcast_if_small
from plantwatch.plans.model import TelemetryModel
from plantwatch.session import prepare_session
from plantwatch.sources.tables import load_feed, load_readings, load_table, registries
from plantwatch.spec import READING_FEEDS, REGISTRY_FEEDS, all_specs, load_spec, readings_spec, registry_spec


def model(spark: SparkSession, base: str) -> TelemetryModel:
    return TelemetryModel.from_tables(spark, base)


# -- bronze ----------------------------------------------------------------------
def bronze_registries(spark: SparkSession, base: str) -> DataFrame:
    """The four registries typed: parsed dates, five path levels, every row kept."""
    m = model(spark, base)
    return m.bronze_registries.select(
        "feed", "UID", "Path", "installation_date", "sensor_id", "name",
        "uns_enterprise", "uns_site", "uns_area", "uns_machine", "uns_component", "_ingest_date", "_source_file")


def readings_validation(feed: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        prepare_session(spark)
        return quality.validation_result(load_readings(spark, base, feed), readings_spec(feed))
    run.__name__ = f"{feed}_readings_validation"
    run.__doc__ = f"Parsed, flagged {feed} readings with ordered quarantine reasons; one row per input row."
    return run


power_readings_validation = readings_validation("power")
speed_readings_validation = readings_validation("speed")
temp_readings_validation = readings_validation("temp")
vibration_readings_validation = readings_validation("vibration")


def expectation_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Passing and failing rows per table and named expectation, before any filtering."""
    prepare_session(spark)
    regs = registries(spark, base)
    out = None
    for f in REGISTRY_FEEDS:
        d = quality.expectation_counts(regs[f], registry_spec(f))
        out = d if out is None else out.unionByName(d)
    for f in REGISTRY_FEEDS:
        d = quality.expectation_counts(load_readings(spark, base, f), readings_spec(f))
        out = out.unionByName(d)
    return out


# -- silver ----------------------------------------------------------------------
def sensor_lookup_map(spark: SparkSession, base: str) -> DataFrame:
    return model(spark, base).sensor_lookup


def dim_component(spark: SparkSession, base: str) -> DataFrame:
    return model(spark, base).dim.select(*registry.DIM_COLUMNS)


def registry_sensor_history(spark: SparkSession, base: str) -> DataFrame:
    return registry.registry_sensor_history(model(spark, base).bronze_registries)


def fact_measurement_long(spark: SparkSession, base: str) -> DataFrame:
    return model(spark, base).fact


# -- gold ------------------------------------------------------------------------
def component_health_1m(spark: SparkSession, base: str) -> DataFrame:
    return model(spark, base).health


def component_stats(spark: SparkSession, base: str) -> DataFrame:
    return model(spark, base).stats


def component_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return model(spark, base).anomalies


def maintenance_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return model(spark, base).recommendations


def signal_correlation(spark: SparkSession, base: str) -> DataFrame:
    return health.signal_correlation(model(spark, base).health)


def power_state_forward_fill(spark: SparkSession, base: str) -> DataFrame:
    return health.forward_fill_power(model(spark, base).health)


def rolling_baseline_zscore(spark: SparkSession, base: str) -> DataFrame:
    return health.rolling_baseline(model(spark, base).health, span_minutes=60)


def machine_hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return health.machine_hourly_rollup(model(spark, base).health)


def power_on_time_daily(spark: SparkSession, base: str) -> DataFrame:
    return health.power_on_time_daily(model(spark, base).fact)


def measurement_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return health.measurement_quantiles(model(spark, base).fact)


# -- keys and duplicates ---------------------------------------------------------
def _all_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The eight landed tables by table name, registries first."""
    prepare_session(spark)
    return {s.name: load_feed(spark, base, s) for s in all_specs()}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for d in frames[1:]:
        out = out.unionByName(d)
    return out


def _narrow_valid(m: TelemetryModel) -> DataFrame:
    return conform.narrow_readings(m.valid).select("feed", "UID", "sensor_id", "event_ts", "_ingest_ts",
                                                   "_source_file")


# -- conformed views -------------------------------------------------------------
def orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    m = model(spark, base)
    return conform.orphan_readings(m.valid, m.bronze_registries, m.broadcast_rows, m.registry_rows)


def canonical_reading_record(spark: SparkSession, base: str) -> DataFrame:
    m = model(spark, base)
    return conform.canonical_records(m.valid, m.sensor_lookup, m.broadcast_rows, m.registry_rows)


# -- profiles --------------------------------------------------------------------
def _flagged_union(m: TelemetryModel, cols: list[str]) -> DataFrame:
    return _union([df.select(F.lit(f).alias("feed"), *cols) for f, df in m.validated.items()])


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.late_arrival_profile(conform.narrow_readings(model(spark, base).valid))


def quarantine_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    m = model(spark, base)
    return profiling.quarantine_reason_summary(
        _flagged_union(m, ["_ingest_date", quality.REASON_COL, quality.VALID_COL]))


def data_quality_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    m = model(spark, base)
    flagged = _flagged_union(m, ["_ingest_date", "sensor_id", quality.VALID_COL])
    known = broadcast_if_small(conform.registered_sensors(m.bronze_registries), m.broadcast_rows, m.registry_rows)
    return profiling.data_quality_daily_trend(flagged, known)


def top_sensors_by_volume(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    rows = _union([load_readings(spark, base, f).select(F.lit(f).alias("feed"), "sensor_id") for f in READING_FEEDS])
    return profiling.top_sensors_by_volume(rows, k=10)


def firmware_rollout_report(spark: SparkSession, base: str) -> DataFrame:
    return profiling.firmware_rollout(model(spark, base).validated["vibration"])


def temperature_unit_mix(spark: SparkSession, base: str) -> DataFrame:
    return profiling.temperature_unit_mix(model(spark, base).valid["temp"])


def path_machine_check(spark: SparkSession, base: str, text: str = "Capper") -> DataFrame:
    """Registry rows whose asset path contains the machine text ``text``, lacks it, or has no path."""
    regs = registries(spark, base)
    return _union([profiling.path_contains_check(regs[f], registry_spec(f).name, text) for f in REGISTRY_FEEDS])


def uid_format_check(spark: SparkSession, base: str) -> DataFrame:
    """UIDs failing the declared patterns of the power registry and the power readings."""
    prepare_session(spark)
    out = []
    for s in (registry_spec("power"), readings_spec("power")):
        out.append(profiling.uid_pattern_failures(load_feed(spark, base, s), s.name, s.column("UID").pattern))
    return _union(out)


def approx_active_sensors_daily(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_active_sensors(conform.narrow_readings(model(spark, base).valid), lg_k=14)


def quarantine_inspection_sample(spark: SparkSession, base: str, k: int = 5, seed: int = 7) -> DataFrame:
    prepare_session(spark)
    frames = {f: load_readings(spark, base, f).withColumn("timestamp_text", F.col("timestamp")) for f in READING_FEEDS}
    m = TelemetryModel(registries(spark, base), frames)
    flagged = _flagged_union(m, ["UID", "sensor_id", "timestamp_text", "_source_file", quality.REASON_COL,
                                 quality.VALID_COL])
    return profiling.quarantine_sample(flagged, k=k, seed=seed)


# -- lineage ---------------------------------------------------------------------
FRESHNESS_AS_OF = datetime(2026, 2, 13, 2, 0, tzinfo=timezone.utc)
RETENTION_AS_OF = date(2027, 1, 25)


def feed_freshness(spark: SparkSession, base: str, as_of: datetime = FRESHNESS_AS_OF) -> DataFrame:
    tables = _all_tables(spark, base)
    return _union([lineage.feed_freshness(df, name, as_of, load_spec(name).freshness_minutes)
                   for name, df in tables.items()])


def missing_delivery_days(spark: SparkSession, base: str) -> DataFrame:
    return _union([lineage.missing_delivery_days(df, name) for name, df in _all_tables(spark, base).items()])


def sensor_replacement_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and asset path, each sensor replacement with the time no sensor reported."""
    m = model(spark, base)
    history = registry.registry_sensor_history(m.bronze_registries)
    return registry.replacement_gaps(history, conform.narrow_readings(m.valid))


def spec_driven_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every feed validated from its spec alone: per table and rule, rows failing it.

    Rules are the spec's row rules, or, for feeds without any, rules derived
    from the column declarations (non-nullable, parsed types, patterns,
    required substrings). Counting only; nothing is dropped.
    """
    prepare_session(spark)
    out = []
    for s in all_specs():
        out.append(quality.rule_failure_counts(load_feed(spark, base, s), s))
    return _union(out)


def derived_columns_eval(spark: SparkSession, base: str) -> DataFrame:
    """Values of every derived column the specs declare, evaluated from their SQL expressions (long form)."""
    prepare_session(spark)
    out = []
    for s in all_specs():
        if s.derived:
            out.append(quality.derived_values(load_feed(spark, base, s), s))
    return _union(out)


# -- following results back ---------------------------------------------------------
def quarantine_rejected_text(spark: SparkSession, base: str) -> DataFrame:
    """Every quarantined reading and failed rule with the cell text exactly as delivered."""
    prepare_session(spark)
    return _union([quality.rejected_cells(load_readings(spark, base, f), readings_spec(f)) for f in READING_FEEDS])


def quarantine_recovery_rate(spark: SparkSession, base: str) -> DataFrame:
    """Which share of rejected record ids later arrived again as valid rows, resends after repairs included."""
    prepare_session(spark)
    out = []
    for f in READING_FEEDS:
        both = load_readings(spark, base, f).unionByName(load_table(spark, base, f"{f}_corrections"), allowMissingColumns=True)
        out.append(quality.validate(both, readings_spec(f)).select(
            F.lit(f).alias("feed"), "UID", "_ingest_ts", quality.REASON_COL, quality.VALID_COL))
    return tracing.recovery_rate(_union(out))


def conformed_expectation_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Rows passing and failing each expectation of dimension, fact and health, before any are dropped."""
    m = model(spark, base)
    every = conform.fact_measurement_long(m.valid, m.sensor_lookup, m.broadcast_rows, m.registry_rows, unmapped=True)
    return _union([
        conform.not_null_counts(registry.dim_component(m.bronze_registries, unnamed=True), "dim_component", conform.DIM_EXPECTATIONS),
        conform.not_null_counts(every, "fact_measurement_long", conform.FACT_EXPECTATIONS),
        conform.not_null_counts(m.health, "component_health_1m", conform.HEALTH_EXPECTATIONS)])


def anomaly_source_trace(spark: SparkSession, base: str) -> DataFrame:
    """The delivered files behind each component's anomalies."""
    m = model(spark, base)
    return tracing.anomaly_sources(m.anomalies, m.fact)


def silent_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Installed sensors with their last reading and how long the rest of the component kept reporting."""
    m = model(spark, base)
    return tracing.silent_sensors(m.dim, m.health, conform.narrow_readings(m.valid))
