"""The telemetry model as one lazily built chain of DataFrames.

``TelemetryModel`` takes the eight landed feeds (registries and readings as
DataFrames, e.g. raw tables or the landed Parquet tables) and exposes every
layer as a DataFrame built on demand: bronze registries and validated
readings, the sensor lookup map, the component dimension, the long fact,
one-minute health, baselines, anomalies and recommendations. Nothing runs until
an action; Catalyst prunes columns and pushes filters through the whole chain.

Broadcast decisions use one measured bound: the number of registry rows. Every
per-sensor, per-path or per-component table is at most that large, so a single
cheap count of the registries decides whether the lookup, the dimension and
the baselines are broadcast or shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import anomaly, conform, health, registry
from plantwatch.operators.joins import DEFAULT_BROADCAST_ROWS
from plantwatch.operators.quality import valid_rows, validate
from plantwatch.session import prepare_session
from plantwatch.sources.tables import readings as load_readings
from plantwatch.sources.tables import registries as load_registries
from plantwatch.spec import readings_spec


class TelemetryModel:
    def __init__(self, registries: dict[str, DataFrame], readings: dict[str, DataFrame],
                 thresholds: anomaly.Thresholds = anomaly.Thresholds(),
                 broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS):
        self.raw_registries = registries
        self.raw_readings = readings
        self.thresholds = thresholds
        self.broadcast_rows = broadcast_rows

    @classmethod
    def from_tables(cls, spark: SparkSession, base: str, **kw) -> TelemetryModel:
        """Model over the landed Parquet tables in folder ``base``."""
        prepare_session(spark)
        return cls(load_registries(spark, base), load_readings(spark, base), **kw)

    # -- bronze -----------------------------------------------------------------
    @cached_property
    def bronze_registries(self) -> DataFrame:
        return registry.bronze_registries(self.raw_registries)

    @cached_property
    def validated(self) -> dict[str, DataFrame]:
        """Validated rows per reading feed (valid and quarantined)."""
        return {f: validate(df, readings_spec(f)) for f, df in self.raw_readings.items()}

    @cached_property
    def valid(self) -> dict[str, DataFrame]:
        return {f: valid_rows(df) for f, df in self.validated.items()}

    @cached_property
    def registry_rows(self) -> int | None:
        """Upper bound for every per-sensor, per-path and per-component table."""
        if self.broadcast_rows is None:
            return None
        return self.bronze_registries.count()

    # -- silver -----------------------------------------------------------------
    @cached_property
    def sensor_lookup(self) -> DataFrame:
        return registry.sensor_lookup_map(self.bronze_registries)

    @cached_property
    def dim(self) -> DataFrame:
        return registry.dim_component(self.bronze_registries)

    @cached_property
    def fact(self) -> DataFrame:
        if "validated" in self.__dict__ or self.raw_readings:
            return conform.fact_from_flagged(self.validated, self.sensor_lookup, self.broadcast_rows,
                                             self.registry_rows)
        return conform.fact_measurement_long(self.valid, self.sensor_lookup, self.broadcast_rows,
                                             self.registry_rows)

    # -- gold -------------------------------------------------------------------
    @cached_property
    def health(self) -> DataFrame:
        return health.component_health(self.fact, self.dim, broadcast_rows=self.broadcast_rows,
                                       dim_rows=self.registry_rows)

    @cached_property
    def stats(self) -> DataFrame:
        return health.component_stats(self.health)

    @cached_property
    def scored(self) -> DataFrame:
        """Every health row with its component's baseline and scores (baseline by window, one pass)."""
        return anomaly.scored_in_one_pass(self.health)

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomaly.anomalies_from_scored(self.scored, self.thresholds)

    @cached_property
    def recommendations(self) -> DataFrame:
        return anomaly.maintenance_recommendations(self.anomalies)
