"""Classes of made-up texts and their copies."""

import random
from collections import Counter

from plantwatch.llm.near_duplicates import near_duplicate_classes, one_of_each_class


def test_copies_meet_and_other_texts_stay_apart(spark):
    draw = random.Random(3)
    base = [[f"w{draw.randrange(10**6)}" for _ in range(300)] for _ in range(20)]
    rows = [(i, " ".join(words), i) for i, words in enumerate(base)]
    rows += [(100 + i, " ".join(words[:150] + ["new"] + words[151:]), i) for i, words in enumerate(base[:10])]
    rows += [(200 + i, rows[0][1], 0) for i in range(50)] + [(300, "", 300), (301, "", 301), (302, None, 302), (0, rows[0][1], 0)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, class_id string")
    found = near_duplicate_classes(docs).collect()
    assert sorted((r[0], r[1]) for r in found) == sorted((i, c) for i, _, c in rows)
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for *_, c in rows})
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_classes_equal_those_of_all_pairs(spark):
    """Copies with ever more changed words, so that many pairs lie close to the threshold on both sides."""
    draw = random.Random(5)
    texts = []
    for _ in range(25):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([60, 200, 400]))]
        for changes in (0, 1, 2, 3, 4, 5, 6, 8):
            copy = list(words)
            for at in draw.sample(range(len(words)), changes * len(words) // 200 + (changes > 0)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts.append("very long " * 100_000)
    bags = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    linked = []
    for i, a in enumerate(bags[:-1]):
        for j in range(i // 8 * 8, i):
            if (a & bags[j]).total() >= 0.8 * (a | bags[j]).total():
                linked.append((i, j))
    for _ in texts:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(near_duplicate_classes(docs).collect())
    assert all(found[i] == found[j] or least[i] != least[j] for i in range(len(texts)) for j in range(i))
    assert found == dict(enumerate(least))


def test_members_that_no_leader_is_like_are_linked(spark):
    """Made-up copies of one text, hardly like each other; each has one twin that is like it (0.817)."""
    draw = random.Random(11)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(600):
        places = draw.sample(range(0, 400, 5), 14)
        copy = [f"c{draw.randrange(10**9)}" if i in places[:6] else w for i, w in enumerate(base)]
        texts += [copy, [f"t{draw.randrange(10**9)}" if i in places[6:] else w for i, w in enumerate(copy)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = dict(near_duplicate_classes(docs).collect())
    assert [i for i in range(0, 1200, 2) if found[i] != found[i + 1]] == []
    assert len(set(found.values())) == 497  # Counted by comparing all pairs: some copies changed in the same places.
