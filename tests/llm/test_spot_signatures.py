"""Fingerprints of made-up texts, and which text each is compared with."""

from plantwatch.llm.spot_signatures import compare_neighbours, edited, fingerprint, likeness, signatures


def test_chains_follow_common_words():
    assert signatures("The old house and a garden wall") == signatures("the old, house and A garden wall!")
    assert len(signatures("the old house")) == 1
    assert likeness(signatures(""), signatures("")) == 1.0


def test_each_text_meets_the_next_lower_id_across_ranges(spark):
    texts = {i: f"the number {i} of a long list with {i * 7} entries and the word{i} end" * (i % 5) for i in range(60)} | {60: None, 61: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in compare_neighbours(docs).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        own, after = text or "", texts[(i - 1) % len(texts)] or ""
        changed = edited(own, after)
        row = found[i]
        assert (row["n_chars"], row["fingerprint"]) == (len(own), fingerprint(signatures(own)))
        assert row["edited_fingerprint"] == fingerprint(signatures(changed))
        assert row["near_next"] == likeness(signatures(own), signatures(after))
    assert compare_neighbours(docs.limit(0)).count() == 0
    assert compare_neighbours(docs.limit(1)).count() == 1


def test_odd_rows(spark):
    rows = [(7, "the same text twice"), (7, "the same text twice"), (7, "another text"), (None, "no id"), (3, "word " * 200_000), (-2, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string").repartition(3)
    ordered = ["another text", "the same text twice", "the same text twice", "word " * 200_000, "", "no id"]
    expected = sorted((len(a), fingerprint(signatures(edited(a, b)))) for a, b in zip(ordered, ordered[1:] + ordered[:1]))
    assert sorted((r["n_chars"], r["edited_fingerprint"]) for r in compare_neighbours(docs).collect()) == expected
    only_nameless = docs.where("doc_id is null")
    assert [r["near_next"] for r in compare_neighbours(only_nameless).collect()] == [1.0]
