import random

from plantwatch.llm.contamination import find_contamination, remove_contamination, words


def brute_force(text: str | None, items: list[tuple[str, str]], size: int) -> tuple[set[str], set[int]]:
    own, ids, hit = words((text or "").encode()), set(), set()
    for item, item_text in items:
        phrase_words = words(item_text.encode())
        for start in range(max(1, len(phrase_words) - size + 1)) if phrase_words else []:
            phrase = phrase_words[start : start + size]
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    ids.add(item)
                    hit.update(range(at, at + len(phrase)))
    return ids, hit


def test_equals_brute_force_on_few_words(spark):
    draw = random.Random(5)
    items = [(f"i{n}", " ".join(draw.choices("abc", k=draw.randrange(9)))) for n in range(12)]
    texts = [None, "", "A", *(" ".join(draw.choices("abcd", k=draw.randrange(60))) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_ids string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in find_contamination(docs, benchmark, size=5).collect():
        ids, hit = brute_force(texts[row["doc_id"]], items, 5)
        assert set(row["item_ids"]) == ids
        assert {w for s in row["removal_spans"] for w in range(s["start"], s["end"])} == hit
    assert remove_contamination(docs, benchmark, size=5).columns == docs.columns
    assert remove_contamination(docs, benchmark.limit(0)).count() == len(texts)
    assert find_contamination(docs.limit(0), benchmark).count() == 0
