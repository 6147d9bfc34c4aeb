import hashlib
import re

import pytest
from pyspark.sql import functions as F

from credrisk.llm import private

# Everything here is made up for the test: no address, number or token is real.
TEXTS = [
    "write to a.b+c@mail.example.com, or x@y or me@host.example. Thanks",
    "a@b.example_x@d.example @@ nobody@ example.com",
    "from 10.0.0.1 and 1.2.3.4.5.6.7.8 not 300.1.1.1 or 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 12345678901234567890123",
    "call +1 (545) 555-0193 or +12 34 or +1-2-3-4-5-6-7-8-9-0-1-2-3-4-5-6-7",
    'é€😀 token = "0123456789abcdef0123456789abcdef01234567" 10.9.8.7',
    "version a1b2c3d4e5f6a7b8c9d0 of the page, see section-2024-part-0001",
    "nothing here, chapter 12 of 1999", "1" * 3000 + " " + "a" * 3000 + "@", "", None,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c.isdecimal()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


@pytest.fixture(scope="module")
def letters(spark):
    tokens = [f'key = "{hashlib.sha1(bytes([i])).hexdigest()}" and words' for i in range(100)]
    rows = list(enumerate([*TEXTS, *tokens, *[f"plain words number{i} again" for i in range(100)]]))
    return spark.createDataFrame([(i, text, "old") for i, text in rows], "doc_id long, text string, email string")


def test_base_spans_equal_plain_patterns(letters):
    found = {r.doc_id: r for r in private.private_spans(letters).where(F.col("doc_id") < len(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        for kind, pattern in PATTERNS.items():
            assert found[i][kind] == [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "")
                                      if valid(kind, m[0])], text


def test_texts_with_very_many_matches(spark):
    text = "".join(f"u{i}@x.example, 10.0.{i % 300}.1 é " for i in range(100_000))
    df = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    expected = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(PATTERNS[kind], text) if valid(kind, m[0])]
                for kind in ("email", "ip")}
    for found in private.private_spans(df).collect():
        assert {kind: found[kind] for kind in expected} == expected


def test_secrets_are_learned_and_masked(letters):
    shown = {r.doc_id: r.text for r in private.mask(letters).collect()}
    assert shown[5] == 'é€😀 token = "[SECRET]" [IP]'
    assert all("[SECRET]" in shown[i] for i in range(len(TEXTS), len(TEXTS) + 100))
    for i in (6, 7, 9, 10, len(TEXTS) + 150):
        assert shown[i] == dict(enumerate(TEXTS)).get(i, shown[i]) and "[" not in (shown[i] or "")


def test_reliable_labelers_outvote_a_random_one():
    counts = {(1, 1, 1): 40.0, (1, 1, -1): 40.0, (-1, -1, 1): 200.0, (-1, -1, -1): 200.0, (-1, 0, 1): 5.0}
    chance = private.learn_reliability(counts)
    assert chance[1, 1, -1] > 0.9 and chance[-1, -1, 1] < 0.1


def test_no_rows(no_docs):
    assert private.private_spans(no_docs).count() == 0
    assert private.mask(no_docs).columns == no_docs.columns
