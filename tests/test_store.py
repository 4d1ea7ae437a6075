"""Table store and retry idempotency, on rows and files built here (made up for the tests)."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import functions as F

from plantwatch.operators.registry import dim_picks, merge_picks
from plantwatch.plans.jobs import build_bronze
from plantwatch.session import new_run_folder
from plantwatch.sources.store import TableStore
from plantwatch.spec import readings_spec


def _store(spark, purpose):
    root = new_run_folder(spark, purpose)
    store = TableStore(spark, f"{root}/lake", prefix=f"t{uuid.uuid4().hex[:10]}")
    store.setup()
    return root, store


def _speed_rows(spark):
    schema = ("UID string, sensor_id string, timestamp string, hertz string, _ingest_ts timestamp, "
              "_ingest_date string, _source_file string, _source_file_mod_time timestamp, _source_file_size long")
    rows = [(f"u{i}", "SPD-1", "03/02/2026 10:00", h, None, "20260204", "f.csv", None, 10)
            for i, h in enumerate(["50", "abc", "600", "49.5"])]
    return spark.createDataFrame(rows, schema)


def test_tags_round_trip(spark):
    _, store = _store(spark, "tags")
    store.overwrite(spark.range(3).withColumn("_ingest_date", F.lit("20260101")), "raw", "x_raw", ("_ingest_date",))
    store.set_tags("raw", "x_raw", {"layer": "raw", "retention": "365d"})
    assert store.tags("raw", "x_raw") == {"layer": "raw", "retention": "365d"}


def test_bronze_reads_each_landed_row_once(spark):
    _, store = _store(spark, "bronze-once")
    spec, read = readings_spec("speed"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(cell):
        read.add(1)
        return cell

    build_bronze(store, spec, _speed_rows(spark).withColumn("hertz", counted("hertz")))
    assert read.value == 4
    assert store.read("bronze", spec.name).count() == store.read("bronze", f"{spec.name}_quarantine").count() == 2


def test_merging_into_the_dimension_broadcasts_nothing(spark, capsys):
    rows = [("site/a", "SPD-1", "one", datetime.date(2026, 1, 5), "u1", "speed"), ("site/b", "SPD-2", "two", datetime.date(2026, 1, 6), "u2", "speed")]
    picks = dim_picks(spark.createDataFrame(rows, "Path string, sensor_id string, name string, installation_date date, UID string, feed string"))
    changed = merge_picks(picks.where("Path = 'site/a'"), picks)
    assert [r.Path for r in changed.collect()] == ["site/b"]
    changed.explain()
    assert "Broadcast" not in capsys.readouterr().out
