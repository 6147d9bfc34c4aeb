import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from credrisk.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.tokenizer_path())


def test_every_token_lies_in_one_piece_of_one_sequence(docs, rows, tokenizer):
    packed = packing.pack(docs, packing.tokenizer_path()).toPandas()
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4") for r in rows}
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() == len(ids[doc_id]) == pieces["doc_tokens"].iloc[0]
        for p in pieces.itertuples():
            assert zlib.crc32(ids[doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32
    assert set(packed["doc_id"]) == set(ids)
    windows = packed.sort_values("offset").groupby("sequence_id")
    for _, pieces in windows:
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
    assert windows["length"].sum().max() <= packing.CAPACITY
    assert len(windows) == -(-packed["length"].sum() // packing.CAPACITY)


def test_words_are_tokenized_as_whole_texts(tokenizer):
    import pyarrow as pa

    odd = ["A\x1cB it's x|y a., b. É. <|endoftext|> x<|endoftext|>. ΑΣ İ 1. ..", "", None, "  a  b ", "ÀÉ ﬁ y á."]
    ids, ends = packing.word_ids(packing.tokenizer_path()).encode(pa.array(odd))
    for text, a, b in zip(odd, ends, ends[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_differencing_evens_out_windows():
    lengths = np.random.default_rng(0).integers(1, 400, 300)
    place = packing.difference(lengths, 10)
    sums = np.bincount(place, lengths, 10)
    assert sums.max() - sums.min() <= 5
    assert (packing.fill_windows(np.full(6, 3000), 5, 4096)[1] == 1096).all()


def test_empty_table_and_repeated_rows(docs, no_docs):
    assert packing.pack(no_docs, packing.tokenizer_path()).count() == 0
    twice = docs.where("doc_id = 204").union(docs.where("doc_id = 204"))
    packed = packing.pack(twice, packing.tokenizer_path()).collect()
    assert len(packed) == 2 and len({(r.sequence_id, r.offset) for r in packed}) == 2


def test_many_tiny_pieces_fill_their_windows():
    lengths = np.array([1] * 5000 + [4000, 90, 3] + [40] * 30)
    place, room = packing.fill_windows(lengths, -(-int(lengths.sum()) // 4096), 4096)
    assert (4096 - np.bincount(place, lengths, len(room)) == room).all() and room.min() >= 0 and len(room) == 3
