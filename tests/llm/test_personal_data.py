"""Personal data against a plain search. All names, numbers and addresses are made up for the tests."""

import re

from plantwatch.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for rank, (kind, expression) in enumerate(PLAIN.items()):
        for m in re.finditer(expression, text):
            number = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(number) <= 19 and luhn(number), "phone": 10 <= len(number) <= 15}
            if fits[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def test_spans_by_shape(spark):
    texts = [
        None, "", "ünï a.b@c.de_f@g.hi, x@y and é1.2.3.4.5.6.7.8 or 256.1.1.1", "4111 1111 1111 1111 or 4111-1111-1111-1112",
        "+1 (974) 555-3436 call +1 23 or +49 30 1234567", "a@b.c@d.e@f.g.", "9" * 50_000, "a" * 50_000, "1.2." * 20_000, "x@a" + ".a" * 50_000,
        "001.002.003.004 \U0001f600 q@r.st", "1.2.3.4 " * 500,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "y")], "doc_id long, text string, spans string")
    found = find_personal_data(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        wanted = [(kind, start, end) for start, _, kind, end in plain_spans(texts[row["doc_id"]] or "")]
        assert [tuple(s) for s in row["personal_data"] if not s["kind"].startswith("context_")] == wanted


def test_unseen_identifiers_by_context(spark):
    texts = [f"please write. Phone number: +1 555 010 {1000 + i} thanks" for i in range(8)]
    texts += ["my phone number: 555/010/7777, thanks", "order number 555/010/9999 arrived", "in the year 2019 it rained"]
    found = {r["doc_id"]: r["personal_data"] for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[8]] == [("context_phone", 17, 29)]
    assert found[9] == found[10] == []
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_label_between_two_numbers(spark):
    texts = [f"Badge: {i}0{i} Phone: +1 555 010 {1000 + i} Room: 1{i}" for i in range(8)] + ["Badge: 77 Phone: 555/010/7777 Room: 12345678"]
    found = {r["doc_id"]: r["personal_data"] for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[8]] == [("context_phone", 17, 29)]
