"""All stages of the corpus pipeline on a small table. Insults and the key are made up for the test."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline

PLAIN = [a + b for a in "ba de fi go lu mi no pu ra se".split() for b in "ton rel mas dir pok vun".split()]


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    draw = random.Random(2)
    texts = {i: " ".join(draw.choices(PLAIN, k=60)) for i in range(300)}
    toxic = {i for i in texts if i % 5 == 0}
    for i in toxic:
        texts[i] += " stinkfoot " + texts[i][:20]
    item = " ".join(draw.choices(PLAIN, k=14))
    other, keyed = (" ".join(draw.choices(PLAIN, k=60)) for _ in range(2))
    texts |= {300: texts[1], 301: f"{other} {item} end", 302: f"{keyed} AKIA{'Q7' * 8} end", 303: None, 304: "", 305: item}
    extra = ["toxicity", "item_ids", "n_words", "removal_spans", "secrets", "class_id", "near", "__text"]
    rows = [{"doc_id": i, "text": t, "lang": "en", "source": "web", "n_chars": len(t or ""), **dict.fromkeys(extra, f"own {i}")} for i, t in texts.items()]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist([{"item_id": "b1", "text": item}]), tmp_path / "benchmark.parquet")
    pq.write_table(pa.Table.from_pylist([{"doc_id": i, "quality": 1, "toxic": int(i in toxic)} for i in range(300)]), tmp_path / "labels.parquet")
    docs = before = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
            kept = {r["doc_id"]: r.asDict() for r in docs.collect()}
            assert all(r[c] == f"own {i}" for i, r in kept.items() for c in extra)
            if name == "toxicity":
                assert not toxic & kept.keys() and {1, 300, 303, 304} <= kept.keys()
            if name == "near_duplicates":
                assert len({1, 300} & kept.keys()) == 1
    assert 305 not in kept and item not in kept[301]["text"] and "AKIA" not in kept[302]["text"]
    assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} == kept.keys()
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(kept)
