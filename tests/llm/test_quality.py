"""Quality scores on held-out rows. The pages are made up for the tests."""

import random

import numpy as np

from plantwatch.llm.quality import SURE, WEIGHT, Classifier, chance, handed_sums, score_quality, slope_and_bend

WORDS = [a + b for a in ("gar", "riv", "mor", "pla", "win") for b in ("den", "er", "ning", "nt", "dow", "ter", "low")]


def pages(n: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        good = i % 4 != 0
        words = draw.choices(WORDS, k=80) if good else draw.choices(WORDS[:3], k=80)
        rows.append((i, (" " if good else " | ").join(words) + ".", draw.choice("abc"), "en", int(good)))
    return rows


def test_held_out_pages_and_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, quality int"
    labelled = spark.createDataFrame(pages(300, 1), schema)
    odd = [(900, None, None, None, 1), (901, "", "a", "en", 1), (902, "word" * 50_000, "a", None, 1)]
    docs = spark.createDataFrame(pages(120, 2) + odd, schema).withColumnRenamed("quality", "Quality_Score")
    scored = score_quality(docs, labelled, keep=["doc_id", "Quality_Score"]).collect()
    assert len(scored) == 123 and all(0 <= r["quality_score"] <= 1 for r in scored)
    assert all((r["quality_score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in scored if r["doc_id"] < 900)
    assert score_quality(docs, labelled.limit(0)).first()["quality_score"] == 0.5
    assert score_quality(docs.limit(0), labelled).count() == 0


def test_every_document_that_a_view_is_sure_of_counts(spark):
    draw = np.random.default_rng(1)
    views = [draw.integers(0, 8, (30_000, 2)).astype(float) for _ in range(2)]
    both = [Classifier([np.arange(7) + 0.5] * 2) for _ in views]
    for one in both:
        one.weights = draw.normal(0, 3, len(one.weights))
    pool = spark.createDataFrame(list(zip(*(v.tolist() for v in views))), "__content array<float>, __page array<float>").repartition(7)
    weights = [draw.normal(0, 1, len(one.weights)) for one in both]
    found = handed_sums(pool, 5, both, weights)
    for view in (0, 1):
        p = chance(both[1 - view].logit(views[1 - view]))
        sure = np.abs(p - 0.5) >= SURE - 0.5
        wanted = slope_and_bend(both[view].columns(views[view][sure]), p[sure] > 0.5, np.full(sure.sum(), WEIGHT), weights[view])
        assert sure.sum() > 12_000 and np.allclose(found[view], wanted)
