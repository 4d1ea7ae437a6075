from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from plantwatch.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climbed(nodes):
    """The root over nodes, and for each node the digests beside its way."""
    beside, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, at in enumerate(where):
            beside[leaf] += [n for k, n in enumerate(runs[at // 8]) if k != at % 8]
        where = [at // 8 for at in where]
        nodes = [h(*run) for run in runs]
    return nodes[0], beside


def manifest_by_definition(rows):
    """For each (id, group, text) its leaf, subroot, root and the digests beside its way."""
    groups = defaultdict(list)
    for id, group, text in rows:
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (id, group, text)]
        groups[group].append((id, h(*values)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), *climbed([leaf for _, leaf in sorted(groups[g])])) for g in names}
    root, above = climbed([trees[g][1] for g in names])
    return sorted((id, leaf, trees[g][1], root, "".join(below + rest))
                  for g, rest in zip(names, above, strict=True) for (id, leaf), below in zip(trees[g][0], trees[g][2], strict=True))


def check(spark, rows):
    docs = spark.createDataFrame([(*row, 7) for row in rows], "id long, lang string, text string, digest int").repartition(5)
    found = merkle.build_manifest(docs, "id", "lang", ["id", "lang", "text"], {"other": F.lit("0" * 64)})
    found = found.withColumns({"again": merkle.folded(F.col("leaf"), F.col("proof")), "wrong": merkle.folded(F.col("other"), F.col("proof"))})
    got = found.collect()
    beside = {id(r): "".join(s["before"] + s["after"] for s in r["proof"]) for r in got}
    assert sorted((r["id"], r["leaf"], r["subroot"], r["root"], beside[id(r)]) for r in got) == manifest_by_definition(rows)
    assert all(r["again"] == r["root"] != r["wrong"] for r in got)


def test_manifest_equals_its_definition(spark):
    rows = [(i * 3, lang, None if i % 7 == 0 else f"téxt {i}") for lang, n in (("en", 70), (None, 9), ("é", 1), ("de", 8), ("", 64)) for i in range(n)]
    rows += [(i, f"g{i:02}", "") for i in range(12)] + [(5, "en", "twice"), (5, "en", "twice"), (5, "en", "other")]
    check(spark, rows)


def test_blocks_below_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 8)
    check(spark, [(i, "en" if i % 5 else "fr", str(i)) for i in range(700)])


def test_one_row_and_none(spark):
    check(spark, [(1, None, None)])
    empty = spark.createDataFrame([], "id long, lang string, text string")
    assert merkle.build_manifest(empty, "id", "lang", ["text"]).count() == 0
