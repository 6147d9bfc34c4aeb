from itertools import combinations

import numpy as np
import pytest
import xxhash

from credrisk.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, bits):
    groups = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if bin(prints[a] ^ prints[b]).count("1") <= bits and groups[a] != groups[b]:
                groups[a] = groups[b] = min(groups[a], groups[b])
                changed = True
    return groups


@pytest.mark.parametrize("bits", [0, 4, 6])
def test_groups_equal_brute_force(docs, rows, bits):
    found = simhash.near_duplicates(docs, max_bits=bits).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = smallest_reachable(prints, bits)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert groups[200] == groups[201] == groups[202] == 200


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(0)
    prints = {i: int(p) for i, p in enumerate(np.unique([
        1 << int(a) | 1 << int(b) | 1 << int(c) for a, b, c in rng.integers(0, 60, (150, 3))]).tolist())}
    df = spark.createDataFrame([(p, i) for i, p in prints.items()], "print long, first long")
    from credrisk.llm.components import components
    found = {r.node: r.component for r in components(simhash.links(df, 2)).collect()}
    expected = smallest_reachable(prints, 2)
    assert {i: found.get(i, i) for i in prints} == expected


def test_any_matching_bytes_share_a_set():
    for matches in range(1, 9):
        sets = simhash.byte_sets(matches)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), matches))


def test_one_of_each_group_stays(docs, no_docs):
    twice = docs.union(docs.where("doc_id < 5"))
    kept = simhash.one_of_each(twice)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert kept.count() == kept.select("doc_id").distinct().count() == groups
    assert simhash.one_of_each(no_docs).count() == 0


def test_texts_without_an_own_doc_id_stay(spark):
    # Texts are made up for the test.
    texts = [" ".join(f"{word}{i}" for word in "lorem ipsum dolor sit amet consetetur sadipscing".split()) for i in range(8)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (9, texts[4]), (8, texts[4]), (None, texts[4]), (7, texts[5]), (3, texts[5])]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), max_bits=0)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (3, texts[5])}
    assert kept.count() == 6
