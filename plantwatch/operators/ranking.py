"""Distributed ranking: global row numbers and top-k per group without single-task windows.

A ``Window.orderBy`` with no partition moves every row into one task. These
helpers keep the work spread out:

* ``global_row_number`` range-partitions and sorts the rows, counts rows per
  partition (one small row per partition), turns the counts into offsets and
  adds each row's position inside its partition. The sorted frame is
  checkpointed first, so the two passes see the same partitioning.
* ``top_k_per_group`` splits every group into hash slices of at most
  ``max_slice_rows`` rows (the slice count per group comes from the group's
  row count, so a group holding a third of all rows gets proportionally many
  slices), keeps the top k of each slice, and ranks only those candidates per
  group. The top k of a group is always among the top k of its slices, so the
  result is exact, and no task sorts more than one slice or the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over the whole frame in ``order`` (a total order)."""
    from plantwatch.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny window.
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), on="_pid")
            .withColumn(name, (F.col("_off") + pos + 1).cast("int"))
            .drop("_pid", "_mid", "_off"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank",
                    max_slice_rows: int = 1_000_000, bucket_key: Column | None = None) -> DataFrame:
    """Rows ranked 1..k per group in ``order`` (a total order within the group)."""
    from plantwatch.operators.joins import broadcast_if_small

    key = bucket_key if bucket_key is not None else F.xxhash64(*df.columns)
    sizes = df.groupBy(*group).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(max_slice_rows))).cast("long").alias("_slices"))
    sliced = (df.join(broadcast_if_small(sizes), on=group, how="inner")
              .withColumn("_slice", F.pmod(key, F.col("_slices"))))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    cand = (sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
            .drop("_r", "_slice", "_slices"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(name, F.row_number().over(w2).cast("int")).where(F.col(name) <= k)
