"""A Merkle tree over a dataset: one digest for all rows, and for each row the proof that it belongs to them.

Rows are leaves, ordered within groups. A leaf's rank, written to base `FANOUT`, is its way up the tree. Blocks of
`FANOUT` ** `LEVELS` leaves are rolled up on their own: one digit column after the other is grouped away, and the
structs of its nodes are nested in that of their parent. Opening the nested structs again hands each leaf the
digests beside its way, so no join brings proofs to leaves. The digests of blocks are the leaves of the same
procedure one floor up, and groups are the last floor. Nested leaves hold digests and kept columns, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.shared import computed

FANOUT = 8
#: Digits that one block rolls up.
LEVELS = 4
BLOCK = FANOUT**LEVELS
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one behind the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes ahead, so that no two rows look alike; null is `-`."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds rank (from 0) and peers, the size of the group, for nodes (part, ...) in the order of `order` within each part.

    Sorted ranges count their own rows; only a count for each range and part goes on from there, so a part may hold
    all the rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("part", *order)]
    row = F.monotonically_increasing_id()
    placed = computed(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({"range": F.spark_partition_id(), "row": row}))
    sizes = placed.groupBy("part", "range").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    part = Window.partitionBy("part")
    starts = sizes.select(
        F.col("part").alias("of_part"), F.col("range").alias("of_range"),
        (F.sum("n").over(part.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(part).alias("peers"),
    )
    same = F.col("part").eqNullSafe(F.col("of_part")) & (F.col("range") == F.col("of_range"))
    return placed.join(starts, same).withColumn("rank", F.col("row") + F.col("shift")).drop("of_part", "of_range", "shift", "range", "row")


def beside(nodes: str, at: str) -> Column:
    """The digests before and after one of the nodes of a parent."""
    def side(ahead: bool) -> Column:
        chosen = F.filter(nodes, lambda _, i: (i < F.col(at)) if ahead else (i > F.col(at)))
        return F.array_join(F.transform(chosen, lambda n: n["digest"]), "")
    return F.struct(side(True).alias("before"), side(False).alias("after"))


def proven(nodes: DataFrame) -> DataFrame:
    """For nodes (part, rank, peers, digest, held) their parts' roots and their proofs: (part, digest, held, top, proof)."""
    block = F.floor(F.col("rank") / BLOCK).alias("block")
    digits = [F.pmod(F.floor(F.col("rank") / FANOUT**i), F.lit(FANOUT)).alias(f"digit_{i}") for i in range(LEVELS)]
    up = nodes.select("part", "peers", block, *digits, F.struct("digest", "held").alias("node")).repartition("part", "peers", "block")
    for level in range(LEVELS):
        rest = [f"digit_{i}" for i in range(level + 1, LEVELS)]
        up = up.groupBy("part", "peers", "block", *rest).agg(F.array_sort(F.collect_list(F.struct(f"digit_{level}", "node"))).alias("ranked"))
        children = F.transform("ranked", lambda c: c["node"])
        whole = digest(F.array_join(F.transform(children, lambda c: c["digest"]), ""))
        only = F.col("peers") <= FANOUT**level  # the tree ends below this level
        up = up.select("part", "peers", "block", *rest, F.struct(
            F.when(only, children[0]["digest"]).otherwise(whole).alias("digest"), children.alias("nodes")).alias("node"))
    blocks = up.select("part", "peers", "block", "node")
    single = F.col("peers") <= BLOCK
    if nodes.where(~single).isEmpty():
        down = blocks.select("part", "peers", "node", F.col("node.digest").alias("top"), F.array().cast(STEPS).alias("proof"))
    else:
        blocks = computed(blocks)
        above = proven(blocks.select("part", F.col("block").alias("rank"), F.ceil(F.col("peers") / BLOCK).alias("peers"), "node.digest", F.struct("block").alias("held")))
        above = above.select(F.col("part").alias("of_part"), F.col("held.block").alias("of_block"), "top", "proof")
        same = F.col("part").eqNullSafe(F.col("of_part")) & (F.col("block") == F.col("of_block"))
        down = blocks.join(above, same).select("part", "peers", "node", "top", "proof")
    for level in reversed(range(LEVELS)):
        down = down.select("part", "peers", "top", "proof", F.col("node.nodes").alias("nodes")).select(
            "part", "peers", "top", "proof", "nodes", F.posexplode("nodes").alias("at", "node"))
        step = F.when(F.col("peers") > FANOUT**level, F.array(beside("nodes", "at"))).otherwise(F.array().cast(STEPS))
        down = down.select("part", "peers", "top", F.concat(step, "proof").alias("proof"), "node")
    return down.select("part", "node.digest", "node.held", "top", "proof")


def build_manifest(rows: DataFrame, id: str, group: str, fields: list[str], keep: dict[str, Column] | None = None) -> DataFrame:
    """A row for each input row: id, leaf, subroot (of its group), root (of all), proof, and the columns of `keep`.

    `proof` lists, from the leaf to the root, the digests before and after the way, joined; `folded` turns a leaf and
    its proof into the root. Leaves are digests of `fields`. Groups ascend by `group` (null first, by bytes), rows by
    `id`; of rows with equal ids the one with the lesser digest is first. A single leaf or group needs no step. An
    empty table gives an empty manifest. Other columns of the input, whatever their names, play no part.
    """
    held = {"id": F.col(f"`{id}`"), **(keep or {})}
    leaves = rows.select(
        F.col(f"`{group}`").cast("string").alias("part"), F.col(f"`{id}`").alias("id"),
        leaf_digest(*(F.col(f"`{f}`") for f in fields)).alias("digest"), F.struct(*(c.alias(n) for n, c in held.items())).alias("held"))
    proofs = computed(proven(ranked(leaves, ["id", "digest"]).drop("id")))
    tops = proofs.groupBy("part").agg(F.first("top").alias("digest"))
    groups = ranked(tops.select(F.lit(0).alias("part"), F.col("part").alias("name"), "digest"), ["name"])
    above = proven(groups.select("part", "rank", "peers", "digest", F.struct("name").alias("held")))
    above = above.select(F.col("held.name").alias("name"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return proofs.join(above, F.col("part").eqNullSafe(F.col("name"))).select(
        F.col("held.id").alias(id), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"),
        *(F.col(f"held.`{n}`") for n in (keep or {})))
