"""The table store: Parquet tables in layer namespaces of the session catalog.

Each layer (raw, bronze, silver, gold, audit) is a catalog namespace whose
location is a folder under the store's root, and every table is an external
Parquet table at ``{root}/{layer}/{name}``. Jobs write through these methods:

* ``overwrite`` replaces a table in full (silver and gold rebuilds);
* ``append`` adds rows (streams and incremental loads);
* ``replace_partitions`` overwrites only the partitions present in the new
  rows (dynamic partition overwrite): retried micro-batches and per-date
  refreshes are idempotent;
* ``replace_static_partition`` / ``drop_partition`` replace or remove every
  partition under a fixed value such as one ingest date (replays, retention).

Governance tags are table properties ``tag.<name>``; column tags travel in the
column metadata of the written schema. Streaming progress lives under
``{root}/_checkpoints``, in a folder for each generation; the table names the
generation that filled it, so table and progress always change together.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "bronze", "silver", "gold", "audit")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_VALUE = re.compile(r"^[A-Za-z0-9_.-]+$")
GENERATION = "stream.generation"


def new_generation() -> str:
    return f"g{uuid.uuid4().hex[:12]}"


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quote(v: str) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, prefix: str = "plant", domain: str = "iot"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = _ident(prefix)
        self.domain = domain
        # Store tables find their partitions in their folders, so partitions
        # written by path (dynamic overwrite from concurrent streams) are visible
        # after a refresh without registering each one in the catalog.
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")

    # -- names ------------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{_ident(layer)}"

    def fqn(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{_ident(name)}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str, generation: str = "g0") -> str:
        return f"{self.root}/_checkpoints/{name}/{generation}"

    # -- namespaces -------------------------------------------------------------
    def setup(self, layers=LAYERS) -> list[str]:
        """Create the layer namespaces (idempotent), each tagged with its layer and domain."""
        out = []
        for layer in layers:
            ns = self.namespace(layer)
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION {_quote(self.root + '/' + layer)}")
            self.spark.sql(f"ALTER NAMESPACE {ns} SET DBPROPERTIES ('layer'={_quote(layer)}, "
                           f"'domain'={_quote(self.domain)})")
            out.append(ns)
        return out

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.fqn(layer, name))

    # -- writes -----------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by=(), comment: str | None = None) -> str:
        """Make the table hold ``df``'s rows, in few files per partition however many tasks made them."""
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        w = df.write.mode("overwrite").format("parquet").option("path", self.path(layer, name))
        if partition_by:
            w = w.partitionBy(*partition_by)
        fqn = self.fqn(layer, name)
        w.saveAsTable(fqn)
        if comment:
            self.spark.sql(f"ALTER TABLE {fqn} SET TBLPROPERTIES ('comment'={_quote(comment)})")
        return fqn

    def append(self, df: DataFrame, layer: str, name: str, partition_by=()) -> str:
        fqn = self.fqn(layer, name)
        if not self.exists(layer, name):
            return self.overwrite(df, layer, name, partition_by)
        df.select(*self.spark.table(fqn).columns).write.mode("append").insertInto(fqn)
        return fqn

    def columns(self, layer: str, name: str) -> list[str]:
        self.refresh(layer, name)
        return self.spark.table(self.fqn(layer, name)).columns

    def add_columns(self, layer: str, name: str, columns: list[str], type_name: str = "STRING") -> None:
        """Schema evolution: add new (nullable) columns; rows written before read them as NULL."""
        have = set(self.columns(layer, name))
        new = [c for c in columns if c not in have]
        if new:
            cols = ", ".join(f"`{_ident(c)}` {type_name}" for c in new)
            self.spark.sql(f"ALTER TABLE {self.fqn(layer, name)} ADD COLUMNS ({cols})")

    def aligned(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """``df`` in the table's column order; columns it lacks are NULL."""
        table = self.spark.table(self.fqn(layer, name))
        types = dict(table.dtypes)
        return df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast(types[c]).alias(c)
                           for c in table.columns])

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by) -> str:
        """Overwrite exactly the partitions present in ``df``; create the table if needed.

        The overwrite mode is a write option, so concurrent jobs of one session
        never change each other's settings.
        """
        fqn = self.fqn(layer, name)
        if not self.exists(layer, name):
            return self.overwrite(df, layer, name, partition_by)
        (self.aligned(df, layer, name).hint("rebalance", *partition_by)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(layer, name)))
        self.refresh(layer, name)
        return fqn

    def refresh_partitions(self, df: DataFrame, layer: str, name: str, column: str, values: list) -> str:
        """Make the partitions ``column`` = one of ``values`` hold exactly ``df``'s rows, also where it has none.

        Rows carry the mark of the write that made them, so whatever an earlier or
        failed write left under these values is found and removed. A single value's
        folder is overwritten whole instead.
        """
        if len(values) == 1 and values[0] is not None and self.exists(layer, name):
            return self.replace_static_partition(df, layer, name, column, values[0])
        mark = uuid.uuid4().hex
        if self.exists(layer, name):
            self.add_columns(layer, name, ["_written"])
        fqn = self.replace_partitions(df.withColumn("_written", F.lit(mark)), layer, name, (column,))
        stale = self.read(layer, name).where(F.col(column).isin(values) & ~F.col("_written").eqNullSafe(F.lit(mark)))
        for r in stale.select(F.col(column).cast("string")).distinct().collect():
            self.drop_partition(layer, name, column, r[0])
        return fqn

    def replace_static_partition(self, df: DataFrame, layer: str, name: str, column: str, value: str,
                                 dynamic_rest: tuple[str, ...] = ()) -> str:
        """Replace everything under ``column = value`` (all sub-partitions) with ``df``'s rows.

        Spark overwrites that partition's folder alone, with no session setting
        changed, so jobs on other partitions or tables may run at the same time.
        """
        if not _VALUE.match(str(value)):
            raise ValueError(f"not a plain partition value: {value!r}")
        (self.aligned(df, layer, name).drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*dynamic_rest).parquet(f"{self.path(layer, name)}/{_ident(column)}={value}"))
        self.refresh(layer, name)
        return self.fqn(layer, name)

    def drop_partition(self, layer: str, name: str, column: str, value: str,
                       dynamic_rest: tuple[str, ...] = ()) -> str:
        """Remove every row under ``column = value`` (Spark empties the partition's folder)."""
        empty = self.spark.createDataFrame([], self.spark.table(self.fqn(layer, name)).schema)
        return self.replace_static_partition(empty, layer, name, column, value, dynamic_rest)

    def empty_partitions(self, layer: str, name: str, partitions: list[dict[str, str]]) -> None:
        """Remove the rows of partitions, each given by the values of all partition columns in order."""
        if bad := [v for p in partitions for v in p.values() if not _VALUE.match(str(v))]:
            raise ValueError(f"not plain partition values: {bad!r}")
        if not partitions:
            return
        empty = self.spark.createDataFrame([], self.spark.table(self.fqn(layer, name)).drop(*partitions[0]).schema).coalesce(1)

        def clear(partition: dict[str, str]) -> None:
            folder = "/".join(f"{_ident(c)}={v}" for c, v in partition.items())
            empty.write.mode("overwrite").parquet(f"{self.path(layer, name)}/{folder}")

        with ThreadPoolExecutor(8) as pool:
            list(pool.map(clear, partitions))
        self.refresh(layer, name)

    # -- tables kept by streams ---------------------------------------------------
    def generation(self, layer: str, name: str) -> str | None:
        """The generation of stream progress that the table belongs to; None if no stream filled it.

        ``overwrite`` makes the table anew and thereby forgets the generation, so a
        stream that runs after a full rebuild starts over instead of adding its
        backlog to rows that are already there.
        """
        if not self.exists(layer, name):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.fqn(layer, name)}").collect()
        return {r.key: r.value for r in rows}.get(GENERATION)

    def set_generation(self, layer: str, name: str, generation: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.fqn(layer, name)} SET TBLPROPERTIES ('{GENERATION}'={_quote(generation)})")

    def drop(self, layer: str, name: str) -> None:
        """Forget a table; Spark keeps the files of external tables."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fqn(layer, name)}")

    # -- reads ------------------------------------------------------------------
    def refresh(self, layer: str, name: str) -> None:
        self.spark.catalog.refreshTable(self.fqn(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        self.refresh(layer, name)
        return self.spark.table(self.fqn(layer, name))

    def tables(self, layer: str) -> list[str]:
        return sorted(r.tableName for r in self.spark.sql(f"SHOW TABLES IN {self.namespace(layer)}").collect()
                      if not r.isTemporary)

    # -- governance -------------------------------------------------------------
    def set_tags(self, layer: str, name: str, tags: dict[str, str]) -> None:
        if not tags:
            return
        props = ", ".join(f"{_quote('tag.' + k)}={_quote(v)}" for k, v in tags.items())
        self.spark.sql(f"ALTER TABLE {self.fqn(layer, name)} SET TBLPROPERTIES ({props})")

    def tags(self, layer: str, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.fqn(layer, name)}").collect()
        return {r.key[4:]: r.value for r in rows if r.key.startswith("tag.")}
