"""Specs drive validation: bundled specs load, and a new feed needs only a spec."""

from __future__ import annotations

from plantwatch.operators import quality
from plantwatch.spec import all_specs, spec_from_dict


def test_bundled_specs_load_in_feed_order():
    names = [s.name for s in all_specs()]
    assert names == ["power_components", "speed_components", "temp_components", "vibration_components",
                     "power_readings", "speed_readings", "temp_readings", "vibration_readings"]
    for s in all_specs():
        assert s.csv_delimiter == "," and s.retention_days == 365 and s.table_tags["retention"] == "365d"


def test_new_feed_validates_from_its_spec_alone(spark):
    # A made-up pressure feed, defined only by its spec.
    spec = spec_from_dict({
        "name": "pressure_readings", "feed": "pressure", "kind": "readings",
        "columns": [
            {"name": "UID", "type": "string", "nullable": False},
            {"name": "sensor_id", "type": "string", "nullable": False},
            {"name": "timestamp", "type": "timestamp", "source_type": "string", "nullable": False},
            {"name": "bar", "type": "double", "nullable": False},
        ],
        "rules": [
            {"flag": "_q_ts_ok", "check": "parsed", "column": "timestamp", "message": "timestamp parse failed"},
            {"flag": "_q_bar_ok", "check": "numeric", "column": "bar", "message": "bar not numeric"},
            {"flag": "_q_bar_rng", "check": "between", "column": "bar", "min": 0.0, "max": 16.0,
             "message": "bar out of range (0-16)"},
        ],
        "derived": [{"name": "kpa", "type": "double", "expression": "bar * 100"}],
    })
    rows = [("u1", "P1", "03/02/2026 10:00", "2.5"), ("u2", "P1", "n/a", "20"), ("u3", "P1", "2026-02-03 10:01", "x")]
    df = spark.createDataFrame(rows, "UID string, sensor_id string, timestamp string, bar string")
    got = quality.validate(df, spec).orderBy("UID").collect()
    assert [r._is_valid for r in got] == [True, False, False]
    assert got[0].kpa == 250.0
    assert got[1]._quarantine_reason == ["timestamp parse failed", "bar out of range (0-16)"]
    assert got[2]._quarantine_reason == ["bar not numeric"]
    counts = {r.rule: r.failed for r in quality.rule_failure_counts(df, spec).collect()}
    assert counts == {"_q_ts_ok": 1, "_q_bar_ok": 1, "_q_bar_rng": 1}
    # A spec without CSV options reads a header line and tab-separated cells.
    assert spec.csv_delimiter == "\t" and spec.csv_header
