"""Queries without an exact answer, checked against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from plantwatch.operators.conform import narrow_readings
from plantwatch.plans import queries as q
from plantwatch.plans.model import TelemetryModel


def test_active_sensors_within_five_percent(spark, sf01):
    got = {(r.feed, r.event_date): r.active_sensors for r in q.approx_active_sensors_daily(spark, sf01).collect()}
    valid = narrow_readings(TelemetryModel.from_tables(spark, sf01).valid)
    exact = {(r.feed, r.d): r.n for r in valid.groupBy("feed", F.to_date("event_ts").alias("d"))
             .agg(F.count_distinct("sensor_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, sf001):
    got = q.measurement_quantiles(spark, sf001).collect()
    fact = TelemetryModel.from_tables(spark, sf001).fact
    values = {}
    for r in fact.where(F.col("measurement").isin("speed_hz", "temp_c", "vibration_velocity")
                        & F.col("value_double").isNotNull()).select("component_key", "measurement",
                                                                     "value_double").collect():
        values.setdefault((r.component_key, r.measurement), []).append(r.value_double)
    assert {(r.component_key, r.measurement) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.component_key, r.measurement)])
        n = len(xs)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sample_rows_are_quarantined_with_that_reason(spark, odd):
    got = q.quarantine_inspection_sample(spark, odd, k=5, seed=11).collect()
    m = TelemetryModel.from_tables(spark, odd)
    pool = Counter()
    per_reason = Counter()
    from plantwatch.operators.quality import validate
    from plantwatch.spec import readings_spec

    for f, raw in m.raw_readings.items():
        v = validate(raw.withColumn("timestamp_text", F.col("timestamp")), readings_spec(f)).where(~F.col("_is_valid"))
        for r in v.select("UID", "sensor_id", "timestamp_text", "_source_file",
                          F.explode("_quarantine_reason").alias("reason")).collect():
            pool[(f, r.reason, r.UID, r.sensor_id, r.timestamp_text, r._source_file)] += 1
            per_reason[(f, r.reason)] += 1
    drawn = Counter((r.feed, r.reason, r.UID, r.sensor_id, r.timestamp_text, r._source_file) for r in got)
    assert all(pool[k] >= n for k, n in drawn.items())
    by_reason = Counter((r.feed, r.reason) for r in got)
    assert by_reason == Counter({k: min(5, n) for k, n in per_reason.items()})
