"""Spark session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
# Generated methods above this many bytes are not JIT-compiled by the JVM; Spark
# then compiles such stages per operator instead of running them interpreted.
CODEGEN_METHOD_LIMIT = "8000"
# Whether each column expression records its line of Python for error messages, which
# takes longer than making the expression. It can be set only when a session is built.
CALL_SITES = "spark.python.sql.dataFrameDebugging.enabled"


def build_session(app_name: str = "plantwatch", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session configured for the jobs: UTC, AQE with skew handling, no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.codegen.hugeMethodLimit": CODEGEN_METHOD_LIMIT,
        CALL_SITES: "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Settings the jobs rely on.

    Event times, buckets and calendar days are UTC, so the session time zone
    is UTC. Validation puts many parsed expressions into one scan-side filter;
    capping generated method size keeps that code JIT-compiled.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) != CODEGEN_METHOD_LIMIT:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", CODEGEN_METHOD_LIMIT)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must persist state (landing progress, written tables, lineage
    cuts) keep it under this folder so every executor sees it. The setting is
    read from the session; it is an error to run such a job without it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a stateful job."""
    return f"{checkpoint_root(spark)}/plantwatch/{purpose}-{uuid.uuid4().hex[:12]}"
