"""Hand-built rows for every rule boundary and worked example.

All rows here are made up for the tests; they include deliberately malformed
text (bad dates, junk numbers, unknown units) to exercise each rule.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from plantwatch.functions.parsing import parse_date, parse_event_time, parse_number
from plantwatch.operators import health, quality, registry
from plantwatch.operators.ranking import global_row_number, top_k_per_group
from plantwatch.spec import readings_spec, registry_spec

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a)


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_event_time_shapes(spark):
    good = ["03/02/2026 10:00", "2026-02-03 10:00:00", "2026-02-03 10:00", "2026-02-03T10:00:00Z",
            "2026-02-03T11:00:00+01:00", "2026-02-03 10:00Z"]
    bad = ["31/02/2026 10:00", "3/2/2026 10:00", "03/02/2026 10:00:30", "10:00", None, "n/a", "", "2026-02-03",
           "2026-02-30 10:00"]
    got = one_col(spark, good + bad).select(parse_event_time("x").alias("t")).collect()
    assert [r.t for r in got[:len(good)]] == [ts(2026, 2, 3, 10, 0)] * len(good)
    assert all(r.t is None for r in got[len(good):])


def test_installation_dates(spark):
    got = one_col(spark, ["05/01/2025", "2025-01-05", "soon", "31/02/2025", "5/1/2025", "", None]).select(
        parse_date("x").alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, None, None, None]


def test_numbers(spark):
    vals = ["1.5", " 2 ", "NaN", "Infinity", "1e3", "+3", ".5", "1.", "abc", "49,8", "21.5C", "1.2.3", "-", "", " ",
            "1.5d", "0x10", None]
    got = [r.d for r in one_col(spark, vals).select(parse_number("x").alias("d")).collect()]
    assert got[:2] == [1.5, 2.0] and math.isnan(got[2]) and got[3] == math.inf
    assert got[4:8] == [1000.0, 3.0, 0.5, 1.0]
    assert all(v is None for v in got[8:])


def _speed(spark, rows):
    schema = "UID string, sensor_id string, timestamp string, hertz string, _ingest_date string, _source_file string"
    df = spark.createDataFrame([(u, s, t, h, "20260204", "f.csv") for u, s, t, h in rows], schema)
    return quality.validation_result(df, readings_spec("speed")).collect()


def test_speed_range_and_numeric(spark):
    rows = [("u1", "SPD-1", "03/02/2026 10:00", v) for v in ["0", "500", "-0.1", "500.1", "NaN", "abc", None]]
    got = _speed(spark, rows)
    assert [r._is_valid for r in got] == [True, True, False, False, False, False, False]
    assert got[2]._quarantine_reason == ["hertz out of range (0-500)"]
    assert got[4]._quarantine_reason == ["hertz out of range (0-500)"]
    # A value that is not a number fails only the numeric rule; its range flag is NULL.
    assert got[5]._quarantine_reason == ["hertz not numeric"] and got[5]._q_hz_rng is None
    assert got[6]._quarantine_reason == ["hertz not numeric"]


def test_reasons_keep_rule_order(spark):
    got = _speed(spark, [(None, "SPD-1", "bad", "600")])[0]
    assert got._quarantine_reason == ["UID is null", "timestamp parse failed", "hertz out of range (0-500)"]
    ok = _speed(spark, [("u", "SPD-1", "03/02/2026 10:00", "50")])[0]
    assert ok._quarantine_reason == [] and ok._is_valid


def test_power_status_exact(spark):
    schema = "UID string, sensor_id string, timestamp string, status string, _ingest_date string, _source_file string"
    vals = ["ON", "OFF", "on", "IDLE", "ON ", None]
    df = spark.createDataFrame([("u", "P", "03/02/2026 10:00", v, "d", "f") for v in vals], schema)
    got = quality.validation_result(df, readings_spec("power")).collect()
    assert [r._is_valid for r in got] == [True, True, False, False, False, False]
    assert got[5]._quarantine_reason == ["status not in ON/OFF"]


def test_temperature_units_and_range(spark):
    schema = ("UID string, sensor_id string, timestamp string, degrees string, unit string, _ingest_date string, "
              "_source_file string")
    vals = [("212", "F"), ("-40", "F"), ("300", "C"), ("350", "F"), ("20", "K"), ("20", None)]
    df = spark.createDataFrame([("u", "T", "03/02/2026 10:00", d, u, "d", "f") for d, u in vals], schema)
    got = quality.validation_result(df, readings_spec("temp")).collect()
    assert [round(r.degrees_c, 9) if r.degrees_c is not None else None for r in got] == [
        100.0, -40.0, 300.0, round((350 - 32) * 5 / 9, 9), None, None]
    assert [r._is_valid for r in got] == [True, True, True, False, False, False]
    assert got[3]._quarantine_reason == ["degrees out of range (-50..300)"]
    assert got[4]._quarantine_reason == ["unit not in C/F"]


def test_vibration_all_or_nothing(spark):
    schema = ("UID string, sensor_id string, timestamp string, acceleration string, velocity string, "
              "peak_to_peak string, firmware string, _ingest_date string, _source_file string")
    df = spark.createDataFrame([("u", "V", "03/02/2026 10:00", "100", "100", "1000", None, "d", "f"),
                                ("u", "V", "03/02/2026 10:00", "1", "101", "1", "1.0.0", "d", "f")], schema)
    got = quality.validation_result(df, readings_spec("vibration")).collect()
    assert got[0]._is_valid and not got[1]._is_valid
    assert got[1]._quarantine_reason == ["velocity out of range (0-100)"]


def test_valid_plus_quarantined_is_input(spark, odd):
    from plantwatch.sources.tables import load_readings

    for feed in ("power", "speed", "temp", "vibration"):
        raw = load_readings(spark, odd, feed)
        flagged = quality.validate(raw, readings_spec(feed))
        n, v, q = raw.count(), quality.valid_rows(flagged).count(), quality.quarantined_rows(flagged).count()
        assert v + q == n


def _registry(spark, rows):
    schema = ("UID string, Path string, installation_date string, sensor_id string, name string, "
              "_ingest_date string, _source_file string")
    return spark.createDataFrame(rows, schema)


def test_path_levels(spark):
    df = _registry(spark, [("u1", "a/b", "05/01/2025", "S1", "n", "d", "f"),
                           ("u2", "a/b/c/d/e/f", "05/01/2025", "S2", "n", "d", "f")])
    got = quality.bronze_registry(df, registry_spec("power")).collect()
    assert (got[0].uns_site, got[0].uns_area, got[0].uns_machine, got[0].uns_component) == ("b", None, None, None)
    assert got[1].uns_component == "e"


def test_replaced_sensor_and_resent_registry(spark):
    rows = [("u1", "p/s/a/m/c", "01/01/2024", "PWR-1", "old", "20260106", "f1"),
            ("u1", "p/s/a/m/c", "01/01/2024", "PWR-1", "old", "20260108", "f2"),   # resent
            ("u2", "p/s/a/m/c", "01/06/2025", "PWR-1-R", "new", "20260120", "f3")]  # replacement
    bronze = registry.bronze_registries({"power": _registry(spark, rows)})
    dim = registry.dim_component(bronze).collect()
    assert len(dim) == 1 and dim[0].sensor_id_power == "PWR-1-R" and dim[0].component_name == "new"
    lookup = {r.sensor_id: r.component_key for r in registry.sensor_lookup_map(bronze).collect()}
    assert lookup["PWR-1"] == lookup["PWR-1-R"]
    hist = {r.sensor_id: (r.registry_rows, r.is_current) for r in registry.registry_sensor_history(bronze).collect()}
    assert hist == {"PWR-1": (2, False), "PWR-1-R": (1, True)}


def _fact(spark, rows):
    schema = ("event_ts timestamp, component_key string, sensor_id string, measurement string, value_double double, "
              "value_string string, unit string, _ingest_date string, _source_file string")
    return spark.createDataFrame(rows, schema)


def test_power_ratio_counts_samples(spark):
    t = ts(2026, 2, 3, 10, 0)
    rows = [(t, "k", "P", "power_state", None, s, None, "d", "f") for s in ("ON", "ON", "OFF")]
    rows.append((t, "k2", "S", "speed_hz", 50.0, None, "Hz", "d", "f"))
    h = {r.component_key: r.power_on_ratio for r in health.health_aggregates(_fact(spark, rows)).collect()}
    assert h["k"] == pytest.approx(2 / 3) and h["k2"] is None


def test_correlation_guards(spark):
    rows = [Row(component_key="k", time_bucket=ts(2026, 2, 3, 10, i), avg_speed_hz=50.0, avg_temp_c=20.0 + i,
                avg_vibration_velocity=2.0 + 2 * i) for i in range(4)]
    got = health.signal_correlation(spark.createDataFrame(rows)).collect()[0]
    assert got.corr_speed_temp is None and got.corr_temp_velocity == pytest.approx(1.0)
    assert got.n_speed_temp == 4


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("v"), F.col("id"))
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id")], "r", partitions=5).collect()
    assert sorted((r.r, r.v) for r in ranked) == list(zip(range(1, 998), sorted((r.v for r in ranked), reverse=True)))


def test_top_k_per_group_matches_brute_force(spark):
    rows = [(g, i, (i * 37 + g * 11) % 50) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 7, max_slice_rows=30).collect()
    for g in range(3):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:7]
        mine = sorted([r for r in got if r.g == g], key=lambda r: r["rank"])
        assert [(r.i, r.v) for r in mine] == [(w[1], w[2]) for w in want]
