import base64
import os
import random

import tiktoken

from plantwatch.llm.byte_bpe import decode_ids, encode_texts, round_trips

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_ids_equal_the_library_and_give_the_text_back(spark):
    r = random.Random(5)
    signs = [" ", "  ", "\n", "\t", " ", "\x1c", "\x85", " ", "　", "a", "é", "中", "'s", "'", "1", "½", "é", "!", "aaaa", "<|endoftext|>", "​", "\r", "\U0001f642"]
    texts = [None, "", "a" * 5000, " " * 3000, "".join(r.choices("acgt", k=20_000)), "=-" * 999]
    texts += ["".join(r.choices(signs, k=r.randint(1, 30))) for _ in range(6000)]
    texts += ["".join(r.choices("abcdeht ", k=80)) for _ in range(3000)] + ["the same row"] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    with open(FILE, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in decode_ids(encode_texts(docs, FILE), FILE).collect():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode_ordinary(text), text
        assert bytes(row["decoded"]) == text.encode()
    for row in round_trips(docs.where("doc_id < 500"), FILE, keep=["doc_id"]).collect():
        assert (row["token_ids"], bytes(row["decoded"])) == (library.encode_ordinary(texts[row["doc_id"]] or ""), (texts[row["doc_id"]] or "").encode())
    assert encode_texts(docs.limit(0), FILE).count() == 0
    half = spark.createDataFrame([([ranks["中".encode()[:1]]],), (None,)], "token_ids array<int>")
    assert [bytes(r["decoded"]) for r in decode_ids(half, FILE).collect()] == ["中".encode()[:1], b""]
