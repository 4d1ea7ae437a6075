"""Jobs over the table store: landing reports, layer rebuilds, replays and retention."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators import conform, lineage
from plantwatch.sources.store import TableStore
from plantwatch.spec import FeedSpec
from plantwatch.streaming.ingest import raw_table


def file_name(col: str = "_source_file"):
    return F.element_at(F.split(F.col(col), "/"), -1)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for d in frames[1:]:
        out = out.unionByName(d)
    return out


def landing_report(store: TableStore, specs: list[FeedSpec]) -> DataFrame:
    """Per feed and landed file: day folder, landed data rows and the header's column count."""
    out = []
    for s in specs:
        rows = store.read("raw", raw_table(s)).groupBy("_source_file", "_ingest_date").agg(
            F.count(F.lit(1)).alias("rows"))
        heads = store.read("audit", f"{s.name}_landed_files").groupBy("_source_file").agg(
            F.max("header_columns").alias("header_columns"))
        out.append(rows.join(heads, on="_source_file", how="left").select(
            F.lit(s.name).alias("feed"), file_name().alias("file_name"), "_ingest_date", "rows",
            F.col("header_columns").cast("int")))
    return _union(out)


def raw_rows_per_date(store: TableStore, specs: list[FeedSpec]) -> DataFrame:
    """Raw rows per feed and ingest date."""
    return _union([store.read("raw", raw_table(s)).groupBy("_ingest_date").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(s.name).alias("feed"), "_ingest_date", "rows") for s in specs])


def apply_retention(spark: SparkSession, store: TableStore, specs: list[FeedSpec], as_of: date) -> DataFrame:
    """Split each raw table's dates into kept and expired, then remove the expired dates.

    Returns the split as it was before the removal (one row per feed and date).
    The expired dates are few partition folders; kept rows are not rewritten.
    """
    split = _union([lineage.retention_split(store.read("raw", raw_table(s)), s.name, as_of, s.retention_days)
                    for s in specs])
    split = split.checkpoint(eager=True)
    expired = split.where(F.col("expired")).select("feed", "_ingest_date").collect()
    by_name = {s.name: s for s in specs}
    for r in expired:
        store.drop_partition("raw", raw_table(by_name[r.feed]), "_ingest_date", r._ingest_date, ("_ingest_batch",))
    return split


# -- layer publication -------------------------------------------------------------
def with_column_tags(df: DataFrame, spec: FeedSpec, include_derived: bool) -> DataFrame:
    """Attach each declared (and optionally derived) column's tags as column metadata."""
    tags = {c.name: c.tags for c in spec.columns}
    if include_derived:
        tags.update({d.name: d.tags for d in spec.derived})
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={"tags": dict(tags[c])}) if tags.get(c) else F.col(f"`{c}`")
                       for c in df.columns])


def publish_raw(store: TableStore, spec: FeedSpec, rows: DataFrame) -> str:
    """Write landed rows of a feed as its raw table (replacing the dates present)."""
    from plantwatch.streaming.ingest import RAW_PARTITIONS

    if "_ingest_batch" not in rows.columns:
        rows = rows.withColumn("_ingest_batch", F.lit("b0"))
    rows = with_column_tags(rows, spec, include_derived=False)
    if store.exists("raw", raw_table(spec)):
        return store.replace_partitions(rows, "raw", raw_table(spec), RAW_PARTITIONS)
    return store.overwrite(rows, "raw", raw_table(spec), RAW_PARTITIONS)


def build_bronze(store: TableStore, spec: FeedSpec, raw: DataFrame) -> list[str]:
    """Bronze for one feed from its raw rows.

    Registries are typed and kept whole; readings are validated and split into
    ``{feed}`` (valid) and ``{feed}_quarantine``. Expectations are counted
    before the split into ``audit.{feed}_expectations``.
    """
    from plantwatch.operators.quality import bronze_registry, expectation_counts, validated_once

    raw = raw.drop("_ingest_batch")
    if spec.kind == "registry":
        store.overwrite(expectation_counts(raw, spec), "audit", f"{spec.name}_expectations")
        b = with_column_tags(bronze_registry(raw, spec), spec, include_derived=True)
        return [store.overwrite(b, "bronze", spec.name, ("_ingest_date",))]
    with validated_once(raw, spec) as (valid, bad, counts):
        store.overwrite(counts, "audit", f"{spec.name}_expectations")
        return [store.overwrite(with_column_tags(rows, spec, include_derived=True), "bronze", name, ("_ingest_date",))
                for name, rows in ((spec.name, valid), (f"{spec.name}_quarantine", bad))]


CONFORMED_EXPECTATIONS = {
    "dim_component": conform.DIM_EXPECTATIONS,
    "fact_measurement_long": conform.FACT_EXPECTATIONS,
    "component_health_1m": conform.HEALTH_EXPECTATIONS,
}
SILVER_GOLD = {
    "dim_component": "silver",
    "fact_measurement_long": "silver",
    "component_health_1m": "gold",
    "component_stats": "gold",
    "component_anomalies": "gold",
    "maintenance_recommendations": "gold",
}


def model_from_bronze(store: TableStore, specs: list[FeedSpec]):
    """A TelemetryModel whose bronze layer is read from the store's bronze tables."""
    from plantwatch.operators.quality import REASON_COL
    from plantwatch.operators.registry import bronze_registries as union_registries
    from plantwatch.plans.model import TelemetryModel

    regs = {s.feed: store.read("bronze", s.name) for s in specs if s.kind == "registry"}
    valid = {s.feed: store.read("bronze", s.name) for s in specs if s.kind == "readings"}
    m = TelemetryModel({}, {})
    bronze = None
    for feed, df in regs.items():
        d = df.withColumn("feed", F.lit(feed))
        bronze = d if bronze is None else bronze.unionByName(d, allowMissingColumns=True)
    m.__dict__["bronze_registries"] = bronze if bronze is not None else union_registries({})
    m.__dict__["valid"] = {f: df.withColumn("_is_valid", F.lit(True)) if REASON_COL in df.columns else df
                           for f, df in valid.items()}
    return m


def rebuild_silver_gold(store: TableStore, specs: list[FeedSpec]) -> dict[str, str]:
    """Discard and rebuild the silver and gold tables in full from the current bronze tables.

    Each table is written once and the next layer reads the written table, so
    every step starts from materialised input (and a lost executor never
    recomputes the chain from bronze). The fact and the health table are
    partitioned by UTC event date. Declared expectations are counted on the way to
    the tables, before rows are dropped, into ``audit.conformed_expectations``.
    """
    from plantwatch.operators import health, registry

    m = model_from_bronze(store, specs)
    out = {}
    seen = {name: Observation(name) for name in CONFORMED_EXPECTATIONS}

    def observed(df: DataFrame, name: str) -> DataFrame:
        return df.observe(seen[name], *conform.expectation_metrics(CONFORMED_EXPECTATIONS[name]))

    every = conform.fact_measurement_long(m.valid, m.sensor_lookup, m.broadcast_rows, m.registry_rows, unmapped=True)
    fact = (observed(every, "fact_measurement_long").where(F.col("component_key").isNotNull())
            .withColumn("event_date", F.to_date("event_ts")))
    paths = observed(registry.dim_component(m.bronze_registries, unnamed=True), "dim_component").where(F.col("Path").isNotNull())
    with ThreadPoolExecutor(2) as both:  # neither table reads the other
        first = both.submit(store.overwrite, paths, "silver", "dim_component")
        out["fact_measurement_long"] = store.overwrite(fact, "silver", "fact_measurement_long", ("event_date",))
        out["dim_component"] = first.result()
    dim = store.read("silver", "dim_component")
    fact = store.read("silver", "fact_measurement_long").drop("event_date")
    bound = m.registry_rows
    h = health.component_health(fact, dim, dim_rows=bound).withColumn("event_date", F.to_date("time_bucket"))
    out["component_health_1m"] = store.overwrite(observed(h, "component_health_1m"), "gold", "component_health_1m", ("event_date",))
    counts = [(table, name, seen[table].get[name], seen[table].get["rows"] - seen[table].get[name])
              for table, names in CONFORMED_EXPECTATIONS.items() for name in names]
    counts = store.spark.createDataFrame(counts, "table_name string, expectation string, passed long, failed long")
    with ThreadPoolExecutor(1) as aside:  # no later table reads the counts
        counted = aside.submit(store.overwrite, counts, "audit", "conformed_expectations")
        out |= rebuild_reports(store, bound)
        counted.result()
    return out


def rebuild_reports(store: TableStore, bound: int | None) -> dict[str, str]:
    """Baselines, anomalies and recommendations in full from the stored health table."""
    from plantwatch.operators import anomaly, health
    from plantwatch.operators.joins import broadcast_if_small

    out = {}
    h = store.read("gold", "component_health_1m").drop("event_date")
    out["component_stats"] = store.overwrite(health.component_stats(h), "gold", "component_stats")
    st = broadcast_if_small(store.read("gold", "component_stats"), rows=bound)
    out["component_anomalies"] = store.overwrite(anomaly.component_anomalies(h, st, broadcast_rows=None), "gold",
                                                 "component_anomalies")
    a = store.read("gold", "component_anomalies")
    out["maintenance_recommendations"] = store.overwrite(anomaly.maintenance_recommendations(a), "gold",
                                                         "maintenance_recommendations")
    return out


def table_counts(store: TableStore, tables: dict[str, str]) -> DataFrame:
    """One row per table with its row count."""
    return _union([store.read(SILVER_GOLD.get(name, "gold"), name).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "rows") for name in tables])


# -- governance --------------------------------------------------------------------
def apply_table_tags(store: TableStore, specs: list[FeedSpec]) -> None:
    """Each feed's tags on its raw and bronze tables, with ``layer`` naming the actual layer."""
    for s in specs:
        for layer, name in (("raw", raw_table(s)), ("bronze", s.name)):
            if store.exists(layer, name):
                store.set_tags(layer, name, {**s.table_tags, "layer": layer})


def table_tags_report(store: TableStore, specs: list[FeedSpec]) -> DataFrame:
    rows = []
    for s in specs:
        for layer, name in (("raw", raw_table(s)), ("bronze", s.name)):
            if store.exists(layer, name):
                rows += [(name, k, v) for k, v in sorted(store.tags(layer, name).items())]
    return store.spark.createDataFrame(rows, "table_name string, tag string, value string")


def column_tags_report(store: TableStore, specs: list[FeedSpec]) -> DataFrame:
    """Column tags as stored in the raw and bronze tables' schemas."""
    rows = []
    for s in specs:
        for layer, name in (("raw", raw_table(s)), ("bronze", s.name)):
            if not store.exists(layer, name):
                continue
            for f in store.read(layer, name).schema.fields:
                for k, v in sorted((f.metadata or {}).get("tags", {}).items()):
                    rows.append((name, layer, f.name, k, v))
    return store.spark.createDataFrame(rows, "table_name string, layer string, column_name string, tag string, "
                                             "value string")


# -- incremental silver and gold ---------------------------------------------------
DIM_BUCKETS = 16


def _path_bucket(n: int = DIM_BUCKETS):
    return F.pmod(F.xxhash64("Path"), F.lit(n)).cast("int")


def init_dimension(store: TableStore, bronze: DataFrame, buckets: int = DIM_BUCKETS) -> None:
    """Build the dimension and its merge state (winning rows per path and feed) from scratch."""
    from plantwatch.operators.registry import dim_from_picks, dim_picks

    picks = dim_picks(bronze).withColumn("_bucket", _path_bucket(buckets))
    store.overwrite(picks, "silver", "dim_component_state", ("_bucket",))
    state = store.read("silver", "dim_component_state")
    store.overwrite(dim_from_picks(state).withColumn("_bucket", _path_bucket(buckets)), "silver", "dim_component",
                    ("_bucket",))


def merge_dimension(store: TableStore, bronze_new: DataFrame, buckets: int = DIM_BUCKETS) -> int:
    """Merge new registry rows into the dimension in place; returns the number of changed paths.

    New rows are reduced to per-path winners, merged with the stored winners
    (a path's feed columns change only when a new row wins), and only the hash
    buckets holding changed paths are rewritten. Merging the same rows again
    changes nothing.
    """
    from plantwatch.operators.registry import dim_from_picks, dim_picks, merge_picks

    state = store.read("silver", "dim_component_state")
    changed = merge_picks(state.drop("_bucket"), dim_picks(bronze_new)).withColumn("_bucket", _path_bucket(buckets))
    changed = changed.checkpoint(eager=True)
    touched = [r._bucket for r in changed.select("_bucket").distinct().collect()]
    if not touched:
        return 0
    kept = state.where(F.col("_bucket").isin(touched)).join(changed.select("Path").hint("merge"), on="Path", how="left_anti")
    new_state = kept.unionByName(changed).checkpoint(eager=True)
    store.replace_partitions(new_state, "silver", "dim_component_state", ("_bucket",))
    dim = dim_from_picks(new_state).withColumn("_bucket", _path_bucket(buckets))
    store.replace_partitions(dim, "silver", "dim_component", ("_bucket",))
    return changed.count()


def incremental_health(store: TableStore, model_all, new_fact: DataFrame) -> list:
    """Recompute health only for the UTC event dates of new mapped readings; returns those dates."""
    dates = sorted(r.d for r in new_fact.select(F.to_date("event_ts").alias("d")).distinct().collect())
    if not dates:
        return []
    fresh = (model_all.health.withColumn("event_date", F.to_date("time_bucket"))
             .where(F.col("event_date").isin(dates)))
    store.replace_partitions(fresh, "gold", "component_health_1m", ("event_date",))
    return dates
