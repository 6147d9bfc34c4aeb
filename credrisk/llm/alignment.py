"""Alignment of the tokens that two tokenizers make of one text.

The byte offsets at which tokens end rise in both token sequences.  Merging the
two finds the offsets where tokens of both end together: these cut a text into
groups of tokens that cover the same bytes.  Binary searches along diagonals of
the merge divide it into pieces of equal work that do not depend on each other;
a group that runs over several pieces is put together from their ends.

Neither tokenizer joins characters across a space after a visible character,
so both tokenize the distinct words of many texts instead of all texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.llm.tables import documents, slices, stored

#: Bytes of text whose words are aligned together.
PART_BYTES = 4_000_000
#: Words that a tokenizer gets in one call.
CALL_WORDS = 10_000
#: Words whose tokens a worker remembers.
KNOWN_STEMS = 200_000

LATIN = ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
LETTERS = re.compile(f" [{LATIN}]+")
#: Token ends in one piece of the merge.
PIECE_ENDS = 1 << 16


def rows_of(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """``values`` as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)


class Tokenizers:
    """A byte-level tokenizer (A) and one of pieces with byte fallback (B),
    with the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write each byte as one visible character.
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(c): c for c in kept} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(kept)))}
        assert set(shown) == set(pre_tokenizers.ByteLevel.alphabet())
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(shown.get(c, 0) for c in token) for token in tokens]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.space = self.b.piece_to_id("▁")
        shown_as = {byte: char for char, byte in shown.items()}
        self.spelling = {ord(char): "".join(shown_as[byte] for byte in char.encode()) for char in " " + LATIN}
        self.marks = {"": []} | {mark: self.a.encode(mark, add_special_tokens=False).ids for mark in ".,"}
        self.stems: dict[str, list[int]] = {}

    def encode(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """The number of tokens of each word and all ids, by A and by B.  Words
        begin with a space, which B adds itself."""
        sizes, ids = ([], []), ([], [])
        for begin in range(0, len(words), CALL_WORDS):
            own = words[begin:begin + CALL_WORDS]
            both = (self._encode_a(own),
                    [found or [self.space] for found in self.b.encode([word[1:] for word in own], num_threads=1)])
            for size, flat, found in zip(sizes, ids, both):
                size.append(np.fromiter(map(len, found), np.int64, len(found)))
                flat.append(np.fromiter(chain.from_iterable(found), np.int32, size[-1].sum()))
        return tuple((np.concatenate(size), np.concatenate(flat)) for size, flat in zip(sizes, ids))


    def _encode_a(self, words: list[str]) -> list[list[int]]:
        """Letters with a full stop or comma after them are looked up without
        those, which are tokens of their own; each stem is tokenized once."""
        if len(self.stems) > KNOWN_STEMS:
            self.stems.clear()
        found, odd = [], []
        for at, word in enumerate(words):
            mark = word[-1] if word[-1] in self.marks else ""
            stem = word[:-1] if mark else word
            ids = self.stems.get(stem)
            if ids is None and LETTERS.fullmatch(stem):
                ids = self.stems[stem] = [token.id for token in self.a.model.tokenize(stem.translate(self.spelling))]
            if ids is None:
                odd.append(at)
            found.append(ids + self.marks[mark] if ids else [])
        for at, own in zip(odd, self.a.encode_batch_fast([words[at] for at in odd], add_special_tokens=False)):
            found[at] = own.ids
        return found


@lru_cache(1)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Kept from task to task while a Python worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizers(byte_level, pieces)


def diagonals(a: np.ndarray, b: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` come before each of ``pieces + 1``
    equally spaced points of their merge; of equal ends, that of ``a`` is first."""
    total = np.linspace(0, len(a) + len(b), pieces + 1).astype(np.int64)
    low, high = np.maximum(0, total - len(b)), np.minimum(total, len(a))
    while (low < high).any():
        middle, searching = (low + high) // 2, low < high
        before = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(total - middle - 1, 0, len(b) - 1)]
        low, high = np.where(searching & before, middle + 1, low), np.where(searching & ~before, middle, high)
    return low, total - low


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b``, both rising, of all values that both hold."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    in_a, in_b = diagonals(a, b, -(-(len(a) + len(b)) // PIECE_ENDS))
    found = []
    for i, j, i_end, j_end in zip(in_a, in_b, in_a[1:], in_b[1:]):
        ends = np.concatenate((a[i:i_end], b[j:j_end]))
        order = np.argsort(ends, kind="stable")
        twice = np.flatnonzero(ends[order[1:]] == ends[order[:-1]])
        found.append((order[twice] + i, order[twice + 1] - (i_end - i) + j))
        if i_end and j_end < len(b) and a[i_end - 1] == b[j_end]:  # parted by the cut
            found.append((np.array([i_end - 1]), np.array([j_end])))
    return np.concatenate([places for places, _ in found]), np.concatenate([places for _, places in found])


class Aligned:
    """The alignment of distinct words: tokens, links and groups of each."""

    def __init__(self, words: pa.StringArray, by: Tokenizers):
        ids, ends, sizes, decimals = [], [], [], []
        good = np.ones(len(words), bool)
        for (size, flat), tokens in zip(by.encode(words.to_pylist()), (by.a_bytes, by.b_bytes)):
            spelled = pc.binary_join(rows_of(pa.array(tokens, pa.binary()).take(pa.array(flat)), size), b"")
            good &= pc.equal(spelled, words.cast(pa.binary())).to_numpy(zero_copy_only=False)
            ids.append(flat)
            sizes.append(size)
        for i, tokens in enumerate((by.a_bytes, by.b_bytes)):
            ids[i], sizes[i] = ids[i][np.repeat(good, sizes[i])], sizes[i] * good
            ends.append(np.cumsum(np.array([len(token) for token in tokens])[ids[i]]))
            decimals.append(pa.array([str(n) for n in range(len(tokens))]).take(pa.array(ids[i])))
        self.good, self.sizes = good, sizes
        places = shared_ends(*ends)
        self.links = ids[0][places[0]].astype(np.int64) * len(by.b_bytes) + ids[1][places[1]]
        self.groups = np.diff(np.searchsorted(places[0], np.append(0, np.cumsum(sizes[0]))))
        sides = [pc.binary_join(rows_of(text, np.diff(place, prepend=-1)), ",") for text, place in zip(decimals, places)]
        self.text = pc.binary_join(rows_of(pc.binary_join_element_wise(*sides, "|"), self.groups), ";")


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Where the words of ``texts`` begin in all texts in a row, the text of
    each, and these texts, each after a space.  A word begins with a space
    that follows a character which is surely none itself."""
    data = b"".join(b" " + text for text in texts)
    chars = np.frombuffer(data, np.uint8)
    begins = chars == 32
    visible = (chars > 32) & (chars != 127)
    # Wide spaces are two bytes from 0xC2 or three from 0xE1, 0xE2 or 0xE3.
    visible[1:] &= (chars[1:] < 128) | (chars[:-1] != 0xC2)
    visible[2:] &= (chars[2:] < 128) | (chars[:-2] < 0xE1) | (chars[:-2] > 0xE3)
    begins[1:] &= visible[:-1]
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    begins[starts] = True
    places = np.flatnonzero(begins)
    return places, np.searchsorted(starts, places, "right") - 1, data


def align_texts(texts: list[bytes], by: Tokenizers, groups: bool) -> list[dict]:
    """The alignment of each text; of one that a tokenizer changes, nothing."""
    rows = [{"n_a": 0, "n_b": 0, "n_groups": 0, "good": True, "links": [], "times": [], "digest": sha256(), "groups": []} for _ in texts]
    starts, owners, data = words_of(texts)
    edges = np.append(starts, len(data))
    begin = 0
    while begin < len(starts):
        end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + PART_BYTES, "right")) - 1)
        offsets = pa.py_buffer((edges[begin:end + 1] - edges[begin]).astype(np.int32))
        coded = pa.StringArray.from_buffers(end - begin, offsets, pa.py_buffer(data[edges[begin]:edges[end]])).dictionary_encode()
        known, word = Aligned(coded.dictionary, by), coded.indices.to_numpy()
        owner, first = np.unique(owners[begin:end], return_index=True)
        per_text = lambda values: np.add.reduceat(values[word], first)
        count = known.groups[word]
        place = np.repeat(np.cumsum(known.groups)[word] - np.cumsum(count), count) + np.arange(count.sum())
        distinct, number = np.unique(known.links, return_inverse=True)
        pair, times = np.unique(np.repeat(owners[begin:end], count) * max(1, len(distinct)) + number[place], return_counts=True)
        cuts = np.searchsorted(pair, np.append(owner, owner[-1] + 1) * max(1, len(distinct)))
        texts_of = pc.binary_join(rows_of(known.text.take(pa.array(word)), np.diff(np.append(first, end - begin))), ";")
        for at, n_a, n_b, n, good, a, b, text in zip(
                owner.tolist(), per_text(known.sizes[0]), per_text(known.sizes[1]), per_text(known.groups),
                np.logical_and.reduceat(known.good[word], first), cuts, cuts[1:], texts_of):
            row = rows[at]
            text = (b";" if row["n_groups"] else b"") + text.as_buffer().to_pybytes()
            row["digest"].update(text)
            if groups:
                row["groups"].append(text)
            row["n_a"], row["n_b"], row["n_groups"], row["good"] = row["n_a"] + n_a, row["n_b"] + n_b, row["n_groups"] + n, row["good"] and good
            row["links"].append(distinct[pair[a:b] % max(1, len(distinct))])
            row["times"].append(times[a:b])
        begin = end
    return rows


def align(docs: DataFrame, byte_level: str, pieces: str, groups: bool = False) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``
    per row of ``docs (doc_id, text)``, with the text of its ``groups`` on request.

    ``byte_level`` and ``pieces`` are tokenizer files.  Two tokens are linked
    where they end together.  ``count_sum`` adds up how often the tokens of each
    link are linked in all texts, ``n_best`` counts the links whose B token is
    linked to no other token more often.  ``groups`` lists the ids of each group
    as ``a1,a2|b1``, with semicolons between groups.

    Null and empty texts, and texts that a tokenizer does not give back
    unchanged, have no tokens.  Repeated rows count each; other columns are
    ignored; very long texts are read in parts; an empty table gives an empty
    result.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = tokenizers(byte_level, pieces)
        for batch in slices(batches, PART_BYTES):
            texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
            rows = []
            for doc_id, text, row in zip(batch["doc_id"].to_pylist(), texts, align_texts(texts, by, groups)):
                if not text or not row["good"]:
                    rows.append((doc_id, 0, 0, 0, [], [], "", "" if groups else None))
                    continue
                links, times = np.concatenate(row["links"]), np.concatenate(row["times"])
                if len(row["links"]) > 1:
                    links, number = np.unique(links, return_inverse=True)
                    times = np.bincount(number, times).astype(np.int64)
                rows.append((doc_id, row["n_a"], row["n_b"], row["n_groups"], links, times, row["digest"].hexdigest(),
                             b"".join(row["groups"]).decode() if groups else None))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    id_kind = docs.schema["doc_id"].dataType
    names = ["doc_id", "n_a", "n_b", "n_groups", "links", "times", "groups_sha256", "groups"]
    kinds = [None, pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.string(), pa.string()]
    aligned = stored(docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {id_kind.simpleString()}, n_a long, n_b long, n_groups long, links array<long>, times array<int>, "
              "groups_sha256 string, groups string"), "aligned")

    # Tokens that end together are equal or one ends with the other, so there
    # are no more links than bytes in all tokens, however large the corpus.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, number = np.unique(batch["links"].flatten().to_numpy(), return_inverse=True)
            n = np.bincount(number, batch["times"].flatten().to_numpy(), len(links)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], names=["link", "n"])

    counts = aligned.select("links", "times").mapInArrow(count, "link long, n long").groupBy("link").agg(
        F.sum("n").alias("n")).toPandas().sort_values("link")
    link, n = counts["link"].to_numpy(), counts["n"].to_numpy()
    token = link % len(tokenizers(byte_level, pieces).b_bytes)
    best = np.zeros(token.max(initial=0) + 1, np.int64)
    np.maximum.at(best, token, n)
    shared = docs.sparkSession.sparkContext.broadcast((link, n, n == best[token]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, most = shared.value
        for batch in batches:
            sizes = pc.list_value_length(batch["links"]).to_numpy()
            place = np.searchsorted(link, batch["links"].flatten().to_numpy())
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            sums = [np.concatenate(([0], np.cumsum(values))) for values in (times, times * most[place], times * n[place])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names[:4]), *(pa.array(total[ends] - total[ends - sizes]) for total in sums),
                 batch["groups_sha256"], batch["groups"]], names=[*names[:4], "n_links", "n_best", "count_sum", *names[6:]])

    weighed = aligned.mapInArrow(weigh, f"doc_id {id_kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
                                        "n_best long, count_sum long, groups_sha256 string, groups string")
    return weighed if groups else weighed.drop("groups")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers, whose files are in ``TOKENIZER_DIR``, divide all documents."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align(documents(spark, folder), *files)
