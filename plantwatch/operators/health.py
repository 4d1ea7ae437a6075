"""Time alignment and per-component statistics over the long fact.

``component_health_1m`` is the one wide aggregate that everything downstream
reads: per component and UTC minute, the mean of each numeric measurement and
the share of ON power samples. It aggregates first (partial aggregation on the
map side, so a chatty sensor's many rows per minute collapse before the
shuffle) and joins the small dimension afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.stats import guarded_zscore, pearson
from plantwatch.operators.conform import MEASUREMENT_UNITS
from plantwatch.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

HEALTH_MEASURES = {
    "avg_speed_hz": "speed_hz",
    "avg_temp_c": "temp_c",
    "avg_vibration_velocity": "vibration_velocity",
    "avg_vibration_acceleration": "vibration_acceleration",
    "avg_vibration_peak_to_peak": "vibration_peak_to_peak",
}
DIM_ATTRS = ("Path", "component_name", "uns_enterprise", "uns_site", "uns_area", "uns_machine", "uns_component")
HEALTH_COLUMNS = ("component_key", "time_bucket", *HEALTH_MEASURES, "power_on_ratio", *DIM_ATTRS)
# Baseline statistics are kept for these bucket means.
STAT_MEASURES = ("speed_hz", "temp_c", "vibration_velocity")


def time_bucket(ts: str = "event_ts", grain: str = "minute"):
    """Event time floored to the grain (UTC)."""
    return F.date_trunc(grain, F.col(ts))


def health_aggregates(fact: DataFrame, grain: str = "minute") -> DataFrame:
    """Per component and bucket: measurement means and the ON share, without dimension columns."""
    m = F.col("measurement")
    v = F.col("value_double")
    aggs = [F.avg(F.when(m == name, v)).alias(col) for col, name in HEALTH_MEASURES.items()]
    on, off = (F.count_if((m == "power_state") & (F.col("value_string") == state)) for state in ("ON", "OFF"))
    aggs.append(F.try_divide(on, on + off).alias("power_on_ratio"))
    rows = fact.where(m.isin(list(MEASUREMENT_UNITS)))
    return rows.groupBy(F.col("component_key"), time_bucket("event_ts", grain).alias("time_bucket")).agg(*aggs)


def with_component(buckets: DataFrame, dim: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   dim_rows: int | None = None) -> DataFrame:
    """Health rows with their component's attributes, NULL when it is unknown."""
    attrs = broadcast_if_small(dim.select("component_key", *DIM_ATTRS), broadcast_rows, dim_rows)
    return buckets.join(attrs, on="component_key", how="left")


def component_health(fact: DataFrame, dim: DataFrame, grain: str = "minute",
                     broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS, dim_rows: int | None = None) -> DataFrame:
    """One row per component and bucket with data; dimension attributes NULL when unknown."""
    return with_component(health_aggregates(fact, grain), dim, broadcast_rows, dim_rows).select(*HEALTH_COLUMNS)


def health_parts(fact: DataFrame) -> DataFrame:
    """Sums and counts behind each component's one-minute health, for some of its measurements.

    Parts of the same bucket add up, whenever and in whatever order they come.
    """
    m, v = F.col("measurement"), F.col("value_double")
    aggs = []
    for col, name in HEALTH_MEASURES.items():
        own = F.when(m == name, v)
        aggs += [F.sum(own).alias(f"sum_{col}"), F.count(own).alias(f"n_{col}")]
    aggs += [F.count_if((m == "power_state") & (F.col("value_string") == state)).alias(f"n_{state.lower()}")
             for state in ("ON", "OFF")]
    return (fact.where(m.isin(list(MEASUREMENT_UNITS)))
            .groupBy("component_key", time_bucket().alias("time_bucket")).agg(*aggs))


def health_from_parts(parts: DataFrame) -> DataFrame:
    """The buckets that the parts add up to, as ``health_aggregates`` gives them."""
    means = [F.try_divide(F.sum(f"sum_{col}"), F.sum(f"n_{col}")).alias(col) for col in HEALTH_MEASURES]
    on, off = F.sum("n_on"), F.sum("n_off")
    return parts.groupBy("component_key", "time_bucket").agg(*means, F.try_divide(on, on + off).alias("power_on_ratio"))


def component_stats(health: DataFrame) -> DataFrame:
    """Per component: mean and population deviation of the bucket means (each bucket weighs 1)."""
    aggs = []
    for x in STAT_MEASURES:
        aggs += [F.avg(f"avg_{x}").alias(f"mean_{x}"), F.stddev_pop(f"avg_{x}").alias(f"std_{x}")]
    return health.groupBy("component_key").agg(*aggs)


def signal_correlation(health: DataFrame) -> DataFrame:
    """Per component, Pearson r and pair counts for speed/temp, speed/velocity, temp/velocity."""
    s, t, v = F.col("avg_speed_hz"), F.col("avg_temp_c"), F.col("avg_vibration_velocity")
    pairs = {"speed_temp": (s, t), "speed_velocity": (s, v), "temp_velocity": (t, v)}
    aggs = []
    for name, (a, b) in pairs.items():
        aggs.append(pearson(a, b).alias(f"corr_{name}"))
    for name, (a, b) in pairs.items():
        aggs.append(F.count_if(a.isNotNull() & b.isNotNull()).cast("bigint").alias(f"n_{name}"))
    return health.groupBy("component_key").agg(*aggs)


def forward_fill_power(health: DataFrame) -> DataFrame:
    """Carry the last known ON share into later buckets without power samples.

    A running ``last(..., ignorenulls)`` per component in time order. A
    component's partition holds at most one row per minute of its history.
    """
    w = Window.partitionBy("component_key").orderBy("time_bucket").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.last("power_on_ratio", ignorenulls=True).over(w)
    return health.select(
        "component_key", "time_bucket", "power_on_ratio",
        F.coalesce(F.col("power_on_ratio"), filled).alias("power_on_ratio_filled"),
    ).withColumn("filled", F.col("power_on_ratio").isNull() & F.col("power_on_ratio_filled").isNotNull())


def rolling_baseline(health: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Score each bucket against the same component's buckets in [t - span, t).

    A range frame over the bucket's epoch seconds, so each bucket sees only
    the buckets that exist in its hour; gaps need no filling.
    """
    secs = F.col("time_bucket").cast("long")
    w = (Window.partitionBy("component_key").orderBy(secs)
         .rangeBetween(-span_minutes * 60, -1))
    out = health.select("component_key", "time_bucket", "avg_temp_c", "avg_vibration_velocity")
    cols = {}
    for x, src in (("temp", "avg_temp_c"), ("velocity", "avg_vibration_velocity")):
        val = F.col(src)
        n = F.count(val).over(w)
        mean = F.avg(val).over(w)
        var = F.var_pop(val).over(w)
        cols[f"n_{x}"] = n.cast("bigint")
        cols[f"rolling_mean_{x}"] = F.when(n > 0, mean)
        cols[f"rolling_std_{x}"] = F.when(n > 0, F.sqrt(F.greatest(var, F.lit(0.0))))
    out = out.withColumns(cols)
    out = out.withColumns({
        "z_temp": guarded_zscore(F.col("avg_temp_c"), F.col("rolling_mean_temp"), F.col("rolling_std_temp")),
        "z_velocity": guarded_zscore(F.col("avg_vibration_velocity"), F.col("rolling_mean_velocity"),
                                     F.col("rolling_std_velocity")),
    })
    return out.select("component_key", "time_bucket",
                      "avg_temp_c", "n_temp", "rolling_mean_temp", "rolling_std_temp", "z_temp",
                      "avg_vibration_velocity", "n_velocity", "rolling_mean_velocity", "rolling_std_velocity",
                      "z_velocity")


def run_sessions(health: DataFrame, anomalies: DataFrame | None = None, gap_minutes: int = 5) -> DataFrame:
    """Split each component's buckets into sessions at gaps over ``gap_minutes``; summarise each.

    ``lag`` marks session starts, a running sum numbers them, then one grouped
    aggregate summarises. Anomalous buckets come from ``anomalies`` (joined on
    the bucket key), or, without it, from a column ``_anom`` of ``health``
    that is non-NULL on anomalous buckets.
    """
    if anomalies is None:
        flagged = health.select("component_key", "time_bucket", "avg_speed_hz", "avg_temp_c", "_anom")
    else:
        flagged = health.select("component_key", "time_bucket", "avg_speed_hz", "avg_temp_c").join(
            anomalies.select("component_key", "time_bucket", F.lit(1).alias("_anom")),
            on=["component_key", "time_bucket"], how="left")
    w = Window.partitionBy("component_key").orderBy("time_bucket")
    gap = F.col("time_bucket").cast("long") - F.lag(F.col("time_bucket").cast("long")).over(w)
    start = F.when(gap.isNull() | (gap > gap_minutes * 60), 1).otherwise(0)
    numbered = flagged.withColumn("_start", start).withColumn(
        "_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("component_key", "_session").agg(
        F.min("time_bucket").alias("session_start"),
        F.max("time_bucket").alias("session_end"),
        F.count(F.lit(1)).alias("buckets"),
        F.avg("avg_speed_hz").alias("mean_speed_hz"),
        F.max("avg_temp_c").alias("max_temp_c"),
        F.count("_anom").alias("anomalous_buckets"),
    ).drop("_session")


def machine_hourly_rollup(health: DataFrame) -> DataFrame:
    """Machine and hour rollup of one-minute health for dashboards."""
    return health.groupBy("uns_site", "uns_machine", F.date_trunc("hour", "time_bucket").alias("hour")).agg(
        F.count_distinct("component_key").alias("components"),
        F.count(F.lit(1)).alias("buckets"),
        F.avg("avg_speed_hz").alias("avg_speed_hz"),
        F.max("avg_temp_c").alias("max_temp_c"),
        F.max("avg_vibration_velocity").alias("max_vibration_velocity"),
        F.avg("power_on_ratio").alias("power_on_ratio"),
    )


def power_on_time_daily(fact: DataFrame) -> DataFrame:
    """Per component and UTC day: ON and OFF power samples and their ratio."""
    s = F.col("value_string")
    return (
        fact.where((F.col("measurement") == "power_state") & s.isin("ON", "OFF"))
        .groupBy("component_key", F.to_date("event_ts").alias("event_date"))
        .agg(F.count_if(s == "ON").alias("on_samples"), F.count_if(s == "OFF").alias("off_samples"))
        .withColumn("on_ratio", F.col("on_samples") / (F.col("on_samples") + F.col("off_samples")))
    )


def measurement_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per component and measurement: exact count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a hot component never needs its values gathered in one place.
    """
    return (
        fact.where(F.col("measurement").isin("speed_hz", "temp_c", "vibration_velocity")
                   & F.col("value_double").isNotNull())
        .groupBy("component_key", "measurement")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value_double", 0.5, accuracy).alias("p50"),
            F.percentile_approx("value_double", 0.95, accuracy).alias("p95"),
        )
    )
