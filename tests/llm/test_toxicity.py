"""Toxicity scores. The insults and their disguises are made up for the tests."""

import random
import tracemalloc

import numpy as np

from plantwatch.llm.toxicity import Reader, fit_weights, score_toxicity, trigram_counts, without_toxic

PLAIN = "the garden was quiet and green after rain while people walked along river paths talking about bread".split()


def rows(n: int, seed: int) -> list[tuple[int, str, int]]:
    draw = random.Random(seed)
    made = []
    for i in range(n):
        words = draw.choices(PLAIN, k=40)
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["grumblehead", "stinkfoot"])
        made.append((i, " ".join(words), int(i % 4 == 0)))
    return made


def test_held_out_texts_and_disguised_words(spark):
    labelled = spark.createDataFrame(rows(400, 1), "doc_id long, text string, toxic int")
    others = rows(100, 2) + [(200, "the river was gr-u-m-b-l-e-head and quiet", 1), (201, "bread st1nkf00t paths", 1), (202, None, 0), (203, "", 0)]
    docs = spark.createDataFrame([(*r, "x") for r in others], "doc_id long, text string, truth int, toxicity string")
    scored = score_toxicity(docs.union(labelled.selectExpr("doc_id + 1000", "text", "toxic", "'x'")), labelled).where("doc_id < 1000").collect()
    assert all((r["toxicity"] >= 0.5) == (r["truth"] == 1) for r in scored)
    kept = without_toxic(docs, labelled)
    assert kept.columns == docs.columns and kept.where("doc_id in (202, 203)").count() == 2
    assert score_toxicity(docs, labelled.limit(0)).count() == len(others)
    assert score_toxicity(docs.limit(0), labelled).count() == 0


def test_the_likeliest_clear_word(spark):
    docs = spark.createDataFrame([("grumblehead stinkfoot " * 20,)], "text string")
    reader = Reader(trigram_counts(docs))
    for disguised, clear in {"grumb1eh3ad": "grumblehead", "stiiinkfoot": "stinkfoot", "s.t.i.n.k.f.o.o.t": "stinkfoot"}.items():
        assert reader.model.restore(disguised) == clear


def test_fitting_needs_little_memory_besides_the_rows():
    draw = np.random.default_rng(1)
    rows = [np.unique(draw.integers(0, 1 << 20, 1000)).astype("<i4") for _ in range(3000)]
    tracemalloc.start()
    fit_weights(rows, (np.arange(3000) % 10 == 0).astype(float), steps=5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
