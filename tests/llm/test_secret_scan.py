"""Secret scans. All credentials, keys and tokens here are made up for the tests."""

import base64
import json

from plantwatch.llm.secret_scan import find_secrets, key_length, redact_secrets, secrets_in


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2)
    return bytes([tag]) + length + content


def made_up_key() -> bytes:
    numbers = [b"\0", *(bytes([0xA1 + i]) * 40 for i in range(8))]
    return der(0x30, b"".join(der(2, n) for n in numbers))


def kinds(text: str) -> list[tuple[int, str]]:
    return [(kind, text[start:end]) for start, kind, end in sorted(secrets_in(text))]


def test_shapes_and_their_least_lengths():
    assert kinds('é API_Key = "abcdef.12345"') == [(0, 'API_Key = "abcdef.12345')]
    assert kinds("password: short") == []
    assert kinds("password=a token=abcdefghijkl") == [(0, "token=abcdefghijkl")]
    assert kinds("AKIA1234567890ABCD AKIA123") == [(1, "AKIA1234567890ABCD")]
    assert kinds("0123456789abcdef 0123456789abcde") == [(2, "0123456789abcdef")]


def test_keys_count_only_if_their_lengths_nest():
    key = made_up_key()
    assert key_length(key) == len(key)
    assert key_length(key[:-1]) == 0
    broken = bytearray(key)
    broken[5] += 1
    assert key_length(bytes(broken)) == 0


def test_base64_key_over_lines_ends_where_its_length_says():
    letters = base64.b64encode(made_up_key()).decode().rstrip("=")
    lines = "\n".join(letters[i : i + 64] for i in range(0, len(letters), 64))
    assert kinds(f"key:\n{lines}\nafterwards") == [(3, lines)]
    digits = made_up_key().hex().upper()
    assert (3, digits) in kinds(digits)


def test_every_key_of_a_list_and_indented_keys():
    def short_key(i: int) -> str:
        wrapped = der(2, b"\0") + der(0x30, der(6, b"\x2b\x65\x70")) + der(4, der(4, bytes([i]) * 32))
        return base64.b64encode(der(0x30, wrapped)).decode()

    keys = [short_key(i) for i in range(5)]
    assert len(keys[0]) == 64 and "=" not in keys[0]
    certificate = "MIIB" + "A" * 60
    assert kinds("\n".join([certificate, *keys[:3], "afterwards", *keys[3:]])) == [(3, key) for key in keys]
    assert kinds("".join(keys)) == [(3, key) for key in keys]
    letters = base64.b64encode(made_up_key()).decode().rstrip("=")
    for line_end in ("\n    ", "\r\n\t", "\\n", "\\r\\n"):
        lines = line_end.join(letters[i : i + 64] for i in range(0, len(letters), 64))
        assert kinds(f"key: |{line_end}{lines}{line_end}{keys[0]}") == [(3, lines), (3, keys[0])]


def test_signed_tokens_name_an_algorithm():
    def token(header: dict) -> str:
        return base64.urlsafe_b64encode(json.dumps(header).encode()).decode().rstrip("=") + ".e30.c2ln"

    assert kinds(token({"alg": "HS256"})) == [(4, token({"alg": "HS256"}))]
    assert kinds(token({"a": "HS256"})) == []


def test_rows_of_every_sort_keep_their_columns(spark):
    rows = [(1, "x token=abcdefghijklmnop y", "a"), (1, "x token=abcdefghijklmnop y", "a"), (None, None, None), (2, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(docs).collect()}
    assert [tuple(s) for s in found[1]] == [("assign", 2, 24)] and found[None] == [] and found[2] == []
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(
        map(str, spark.createDataFrame([(i, t and t.replace("token=abcdefghijklmnop", "[secret]"), s) for i, t, s in rows], docs.schema).collect()))
    assert find_secrets(docs.limit(0)).count() == 0
