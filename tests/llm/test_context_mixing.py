"""Text scores against a plain recount, and the model against word counts alone. All texts are made up."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from plantwatch.llm.context_mixing import score_texts


def made_up(n: int) -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    parts = ["ran", "tor", "mel", "is", "ow", "en"]
    rows = [(i, " ".join("".join(draw.choices(parts, k=draw.choice([1, 1, 2, 3, 4]))) for _ in range(60))) for i in range(n)]
    return [*rows, (n, None), (n + 1, ""), (n + 2, "RAN\tran\x0bÄran \n"), (n + 2, "RAN\tran\x0bÄran \n"), (n + 3, "qqq" * 20_000), (None, "tor")]


def test_counts_and_scores(spark):
    rows = made_up(150)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    found = score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    assert len(found) == len(rows)

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]

    seen = Counter(t for i, text in rows if i is not None and i % 5 != 1 for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    texts = dict(rows)
    for r in found:
        own = tokens(texts[r["doc_id"]])
        base = sum(math.log10((seen[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in seen for t in own), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isfinite(r["score"]) and r["score"] < 0
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 5 == 1 and r["doc_id"] < 150]
    letters = Counter("".join(text for i, text in rows[:150]))
    entropy = -sum(n * math.log2(n / letters.total()) for n in letters.values()) / letters.total()
    assert all(r["bits_per_byte"] < 0.8 * entropy for r in held_out)


def test_tables_without_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).first()["n_known"] == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_order_counts(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    start = [draw.randrange(200) for _ in range(300)]
    rows = [(i, " ".join(words[(at + j) % 200] for j in range(100)), True) for i, at in enumerate(start)]
    shuffled = rows[0][1].split()
    draw.shuffle(shuffled)
    rows += [(1000, rows[0][1], False), (1001, " ".join(shuffled), False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("learn")).where("doc_id >= 1000").collect()}
    assert math.isclose(found[1000]["base_score"], found[1001]["base_score"])
    assert found[1000]["score"] > 0.5 * found[1000]["base_score"] > found[1001]["score"]
