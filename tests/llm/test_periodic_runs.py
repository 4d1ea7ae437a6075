import random

import pyarrow as pa

from plantwatch.llm.periodic_runs import find_runs, runs_and_rest


def runs_by_definition(words, least, periods):
    """Every stretch that keeps a period and can't grow, with the least period that fits."""
    found = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(least, periods * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def check(texts, least, periods):
    counts, found, rest = runs_and_rest(pa.array(texts), least, periods)
    for text, n, runs, left in zip(texts, counts, found, rest.to_pylist(), strict=True):
        words = text.encode().split()
        expected = runs_by_definition(words, least, periods)
        assert n == len(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == sorted(expected, key=lambda r: (r[0], r[2])), text
        gone = {i for s, length, q in expected for i in range(s + q, s + length)}
        assert left == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return found


def test_runs_equal_their_definition():
    r = random.Random(3)
    texts = [" ".join(r.choice("ab") for _ in range(r.randint(0, 60))) for _ in range(1500)]
    texts += [" ".join(r.choices("abc", k=r.randint(1, 7)) * r.randint(1, 12) + r.choices("abcd", k=r.randint(0, 9))) for _ in range(1500)]
    assert sum(map(len, check(texts, 6, 2))) > 3000
    assert sum(map(len, check(texts, 24, 3))) > 300


def test_long_runs_white_space_and_copies():
    unit = [f"w{i}" for i in range(700)]
    loop = " ".join(unit * 4)
    texts = [loop, loop, "x " * 30_000, " \t\n", "", "  a\x0bb\x0cc\r ", "same words " * 11 + "same", "same words " * 11 + "same words"]
    counts, found, _ = runs_and_rest(pa.array(texts), 24, 3)
    assert [[tuple(r.values()) for r in runs] for runs in found] == [[(0, 2800, 700)], [(0, 2800, 700)], [(0, 30_000, 1)], [], [], [], [], [(0, 24, 2)]]
    assert counts == [2800, 2800, 30_000, 0, 0, 4, 23, 24]


def test_rows_without_text_and_other_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "a b " * 15, "y"), (2, "a b " * 15, "y")], "doc_id long, text string, runs string")
    rows = sorted(find_runs(docs).collect(), key=lambda r: r["doc_id"])
    assert [(r["n_words"], len(r["runs"]), r["collapsed"]) for r in rows] == [(0, 0, ""), (30, 1, "a b"), (30, 1, "a b")]
    assert find_runs(docs.limit(0)).count() == 0
