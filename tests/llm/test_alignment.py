import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from credrisk.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def odd_texts():
    """Made-up texts of odd spaces, marks and tokens' names."""
    rnd = random.Random(1)
    own = "ab é \xa0　 \n\t  .,!'s123▁<|endoftext|>ñ日本\x00\x7f\x85\x1c"
    return [None, "", " ", "  ", "a ", " a", "x<|endoftext|>y <s> </s>", "it's  a 'test'  \n\n b", "▁a",
            *("".join(rnd.choices(own, k=rnd.randint(1, 60))) for _ in range(300))]


def plain(texts):
    """The same results from whole texts, token by token."""
    by, found, counts = alignment.tokenizers(*FILES), [], Counter()
    for text in texts:
        a = by.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = by.b.encode(text) if text else []
        spelled = [[tokens[i] for i in ids] for ids, tokens in ((a, by.a_bytes), (b, by.b_bytes))]
        if not text or any(b"".join(side) != b" " + text.encode() for side in spelled):
            found.append(None)
            continue
        ends = [np.cumsum([len(token) for token in side]).tolist() for side in spelled]
        shared = sorted(set(ends[0]) & set(ends[1]))
        links = [(a[ends[0].index(end)], b[ends[1].index(end)]) for end in shared]
        counts.update(links)
        groups = ["|".join(",".join(str(i) for i, end in zip(ids, own) if low < end <= high) for ids, own in zip((a, b), ends))
                  for low, high in zip([0, *shared], shared)]
        found.append((len(a), len(b), links, ";".join(groups)))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(0, 0, 0, 0, 0, 0, "") if row is None else (
        row[0], row[1], len(row[2]), len(row[2]), sum(counts[link] == best[link[1]] for link in row[2]),
        sum(counts[link] for link in row[2]), sha256(row[3].encode()).hexdigest()) for row in found]


@pytest.mark.parametrize("part", [alignment.PART_BYTES, 200])
def test_equals_whole_texts_token_by_token(spark, rows, monkeypatch, part):
    monkeypatch.setattr(alignment, "PART_BYTES", part)
    texts = odd_texts() + [text for _, text, *_ in rows]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align(docs, *FILES).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts)


def test_groups_on_request(spark):
    docs = spark.createDataFrame([(1, "Hello world"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in alignment.align(docs, *FILES, groups=True).collect()}
    assert sha256(found[1].groups.encode()).hexdigest() == found[1].groups_sha256
    assert found[1].groups.count(";") + 1 == found[1].n_groups and found[2].groups == found[2].groups_sha256 == ""


@pytest.mark.parametrize("seed", range(5))
def test_pieces_find_all_shared_ends(monkeypatch, seed):
    monkeypatch.setattr(alignment, "PIECE_ENDS", 7)
    rng = np.random.default_rng(seed)
    a, b = (np.unique(rng.integers(0, 300, size)) for size in (100, 150))
    in_a, in_b = alignment.shared_ends(a, b)
    assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_no_rows(no_docs):
    assert alignment.align(no_docs, *FILES).count() == 0
