"""Packing documents into token sequences of nearly equal length.

Documents are tokenized once and cut into pieces of at most a window, for each
of which only its place, length and checksum travel on.  Groups of pieces are
then partitioned into windows by Karmarkar-Karp multiway differencing: two
partial partitions with large, opposing imbalances are merged again and again
until one is left.  When a window exceeds the capacity, the group gets more
windows.  The small gaps left are filled with the tokens of a few documents
set aside for that, which are cut to fit.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.llm.tables import documents, stored

CAPACITY = 4096
END_ID = 2
#: Windows that one call fills together.
GROUP_WINDOWS = 192
#: One document in so many is set aside to fill gaps.
FILLER_SHARE = 16
#: Words whose ids a worker remembers.
KNOWN_WORDS = 400_000

#: Bytes of text that are tokenized together.
PART_BYTES = 4 << 20
LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
ENDING = re.compile("[0-9a-zÀ-ÖØ-öø-ÿ][.,]$")

PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
PIECE_TYPES = [pa.int64()] * 5 + [pa.binary()]
PIECE_SCHEMA = ", ".join(f"{name} long" for name in PIECE)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds:
    """Token ids of whole texts.

    The tokenizer ignores the case of A to Z and never joins characters across
    white space, so every distinct word of a batch is looked up once.  A last
    full stop or comma is a token of its own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.marks = {mark: self._ids([mark])[0] for mark in ".,"}
        # The model reads bytes as characters; these are the letters' ones.
        spelled = {c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in LATIN}
        self.spelling = str.maketrans(spelled)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last's end."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        ids = [self.known[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, begins, word = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        sizes = sizes[word]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        taken = flat[np.repeat(begins[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return taken, ends[offsets - offsets[0]]

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > KNOWN_WORDS:  # the first words met are the frequent ones
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        new = [word for word in words if word not in self.known]
        marked = [word for word in new if ENDING.search(word)]
        stems = list(set(new).difference(marked).union(word[:-1] for word in marked).difference(self.known))
        odd = [word for word in stems if not LETTERS.fullmatch(word)]
        self.known.update(zip(odd, self._ids(odd)))
        for word in set(stems).difference(odd):
            spelled = word.lower().translate(self.spelling)
            self.known[word] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        self.known.update((word, self.known[word[:-1]] + self.marks[word[-1]]) for word in marked)

    def _ids(self, words: list[str]) -> list[bytes]:
        return [array("I", got.ids).tobytes()
                for got in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """Kept from task to task while a Python worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document of ``docs (doc_id, text)``; those set aside
    to fill gaps carry their ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // PART_BYTES
            for lo, hi in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]):
                ids, ends = words.encode(batch["text"][lo:hi])
                rows = []
                for doc_id, a, b in zip(batch["doc_id"][lo:hi].to_pylist(), ends.tolist(), ends[1:].tolist()):
                    filler = zlib.crc32(str(doc_id).encode()) % FILLER_SHARE == 0
                    own = ids[a:b].tobytes() + end
                    for at in range(0, len(own), 4 * capacity):
                        piece = own[at:at + 4 * capacity]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(own) // 4,
                                     piece if filler else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)],
                                                 names=[*PIECE, "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + ", ids binary")


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window (from 0) of each length, by multiway differencing."""
    # A partial partition has one sum per window, falling, and one member of
    # each window; the other members point to that one.
    leader = np.arange(len(lengths))
    heap = []
    for i in np.argsort(-lengths, kind="stable"):
        sums, members = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], members[0] = lengths[i], i
        heap.append((-int(lengths[i]), int(i), sums, members))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, a, ours = heapq.heappop(heap)
        _, _, b, theirs = heapq.heappop(heap)
        sums, theirs = a + b[::-1], theirs[::-1]
        both = (ours >= 0) & (theirs >= 0)
        leader[theirs[both]] = ours[both]
        members = np.where(ours >= 0, ours, theirs)
        order = np.argsort(-sums, kind="stable")
        sums, members = sums[order], members[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), made, sums, members))
        made += 1
    while (leader != leader[leader]).any():
        leader = leader[leader]
    place = np.zeros(len(lengths), np.int64)
    members = heap[0][3]
    place[members[members >= 0]] = np.flatnonzero(members >= 0)
    return place[leader]


def bundles(lengths: np.ndarray, least: int) -> np.ndarray:
    """Numbers that put pieces shorter than ``least`` together, up to about
    that length; others get one each."""
    small = np.flatnonzero(lengths < least)
    number = np.arange(len(lengths))
    bundle = np.cumsum(lengths[small]) // least
    number[small] = small[np.searchsorted(bundle, bundle)]
    return np.unique(number, return_inverse=True)[1]


def fill_windows(lengths: np.ndarray, windows: int, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each length, and the room left in each of at least
    ``windows`` windows.  Tiny pieces are placed in bundles."""
    bundle = bundles(lengths, max(1, capacity // 64))
    together = np.bincount(bundle, lengths).astype(np.int64)
    while True:
        place = difference(together, windows)[bundle] if len(lengths) else np.zeros(0, np.int64)
        room = capacity - np.bincount(place, lengths, windows).astype(np.int64)
        if room.min() >= 0:
            return place, room
        windows += max(1, windows // 100)


def fill_group(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pieces with their window and offset; pieces that carry ids are cut to
    fill what room the others leave."""
    group = group.sort_values(["length", "doc_id", "start"], ascending=False, ignore_index=True)
    fixed, fillers = group[group["ids"].isna()], group[group["ids"].notna()]
    place, room = fill_windows(fixed["length"].to_numpy(), -(-int(group["length"].sum()) // capacity), capacity)
    rows, window = [], 0
    for doc_id, start, length, tokens, ids in fillers[["doc_id", "start", "length", "doc_tokens", "ids"]].itertuples(index=False):
        at = 0
        while at < length:
            while not room[window]:
                window += 1
            take = min(length - at, int(room[window]))
            rows.append((doc_id, start + at, take, zlib.crc32(ids[4 * at:4 * (at + take)]), tokens, window))
            room[window] -= take
            at += take
    packed = pd.concat([fixed[PIECE].assign(sequence_id=place),
                        pd.DataFrame(rows, columns=[*PIECE, "sequence_id"])]).astype({name: "int64" for name in [*PIECE[1:], "sequence_id"]})
    packed = packed.sort_values(["sequence_id", "doc_id", "start"], ignore_index=True)
    packed["offset"] = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    return packed


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of every document, with the sequence that holds it
    and its offset there.

    Each token of a document, its end id included, lies in exactly one piece.
    Null and empty texts give one piece of one token; repeated rows are packed
    each; an empty table gives an empty result.  Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (GROUP_WINDOWS * capacity)))

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        packed = fill_group(group, capacity)
        packed["sequence_id"] += int(key[0]) << 32
        return packed

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("_group")
    return pieces.select("*", group).groupBy("_group").applyInPandas(
        fill, PIECE_SCHEMA + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack(documents(spark, folder), tokenizer_path())
