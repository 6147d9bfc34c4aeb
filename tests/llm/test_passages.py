import numpy as np
import pytest
import xxhash

from credrisk.llm import passages

ODD = ["a" * 1000, "ab" * 300, "b" * 99, "a" * 100, None, "", "x" * 50 + "ab" * 60, ("p" * 77 + "q" * 40) * 3, "é" * 200]


def without_repeats(texts, length=100):
    seen, found = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                gone[at:at + length] = True
            seen.add(part)
        spans = int((np.diff(np.concatenate(([0], gone))) == 1).sum())
        found[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes())
    return found


@pytest.mark.parametrize("common", [1 << 16, 5, 1])
def test_removal_equals_brute_force(spark, rows, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    texts = {r[0]: r[1] for r in rows} | dict(enumerate(ODD, 1000))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(df).collect()}
    assert found == without_repeats(texts)


@pytest.mark.parametrize("shard", [300, 1 << 20])
def test_shards_find_what_earlier_ones_held(monkeypatch, shard):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard)
    rng = np.random.default_rng(3)
    strings = [bytes(rng.integers(97, 99, int(n)).astype(np.uint8)) for n in rng.integers(12, 60, 80)]
    seen, expected = set(), []
    for s in strings:
        marks = []
        for at in range(len(s) - 7):
            marks.append(s[at:at + 8] in seen)
            seen.add(s[at:at + 8])
        expected.append(marks)
    assert [m[:len(s) - 7].tolist() for m, s in zip(passages.repeated_strings(strings, 8), strings)] == expected


def test_suffix_array_orders_all_suffixes():
    words = [b"banana", b"anan", b"banana", b"a"]
    data = np.frombuffer(b"\xff".join([*words, b""]), np.uint8)
    room = np.concatenate([np.arange(len(w), -1, -1) for w in words])
    order = passages.suffix_array(data, room)
    suffix = [(data[i:i + room[i]].tobytes() + b"\xff", i) for i in order]
    assert suffix == sorted(suffix)


def test_no_rows_and_repeated_rows(docs, no_docs):
    assert passages.remove_repeats(no_docs).count() == 0
    one = docs.where("doc_id = 10")
    assert {bytes(r.kept) for r in passages.remove_repeats(one.union(one)).collect()} == {one.first().text.encode()}


def test_many_texts_without_doc_id_are_told_apart(spark):
    rng = np.random.default_rng(5)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    shared = letters(130)
    texts = [letters(int(n)) + shared + letters(20) for n in rng.integers(1, 200, 2000)]
    df = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    order = {int(np.uint64(xxhash.xxh64_intdigest(text, 42)).astype(np.int64)): text for text in texts}
    found = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(df).collect()]
    assert sorted(found) == sorted(without_repeats(order).values())


def test_no_group_holds_all_stretches_of_a_common_key(spark, monkeypatch):
    monkeypatch.setattr(passages, "COMMON", 200)
    rng = np.random.default_rng(6)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    shared = letters(110)
    docs = spark.createDataFrame([(i, 0, shared + letters(90)) for i in range(400)], "doc long, tie long, text string")
    common = passages.common_keys(docs, 100)
    assert len(common)
    filed = passages.file_stretches(docs, 100, 16, common).toPandas()
    strings = filed[filed["kind"] == "strings"].groupby("group")["packed"].apply(lambda parts: sum(map(len, parts)))
    assert len(strings) == 16 and strings.max() < strings.sum() / 8
    for packed in filed[filed["kind"] == "stretches"]["packed"]:
        keys = np.frombuffer(packed, passages.STRETCHES)["key"]
        assert np.unique(keys, return_counts=True)[1].max() < 200


def test_long_texts_are_read_in_pieces(spark):
    rng = np.random.default_rng(8)
    text = bytes(rng.integers(97, 123, passages.PIECE_BYTES + 5000).astype(np.uint8)).decode()
    edge = passages.PIECE_BYTES
    again = text[edge - 300:edge + 300]
    df = spark.createDataFrame([(1, text + "." + again + "."), (2, "?" + again)], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in passages.remove_repeats(df).collect()}
    assert found == {1: (600, 1, text + ".."), 2: (600, 1, "?")}


@pytest.mark.parametrize("size", [1, 70, 1000])
def test_every_string_starts_in_one_piece(monkeypatch, size):
    monkeypatch.setattr(passages, "PIECE_BYTES", size)
    text = bytes(np.random.default_rng(9).integers(97, 99, 700).astype(np.uint8))
    starts = [at for found, _ in passages.text_stretches(text, 100) for own in found
              for at in range(own["at"], own["at"] + own["n"])]
    assert starts == list(range(601))
    assert [len(found) for found, _ in passages.text_stretches(b"short", 100)] == [0]
