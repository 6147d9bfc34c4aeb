"""Removal of repeated passages with suffix arrays.

A string of ``length`` bytes that occurred before is removed wherever it
recurs.  Every such string is filed under the smallest hash of its ``GRAM``
-byte parts, so all its occurrences meet under one key; neighbouring strings
with the same key travel as one stretch, of which only a digest is needed at
first.  A later stretch with the digest of an earlier one is repeated as a
whole.  Stretches that share only a key, as at the edges of passages and
edits, are cut out of the texts and compared in suffix arrays, built for each
shard by Larsson-Sadakane refinement; Kasai's common prefixes show which
strings are equal, and binary search finds those of earlier shards.

A key that very many stretches share, as at the end of a passage that many
texts continue in their own way, would fill a group by itself.  The strings of
such keys are filed one by one under their own digests instead: each task
passes on only the earliest start of a string, and the others are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from credrisk.llm.tables import documents, stored

LENGTH = 100
GRAM = 24
#: Strings that start in one stretch, at most.
STRETCH = 100
#: Text bytes whose stretches meet in one group, and bytes in one suffix array.
GROUP_BYTES = 16 << 20
SHARD_BYTES = 2 << 20
#: Text bytes whose stretches are found in one piece.
PIECE_BYTES = 1 << 20
#: Stretches of one key, about, from which its strings are filed one by one.
COMMON = 1 << 16

STRETCHES = np.dtype([("key", "<u4"), ("digest", "<u8"), ("doc", "<i8"), ("tie", "<i8"), ("at", "<u4"),
                      ("n", "u1"), ("loop", "?")])
STRINGS = np.dtype([("digest", "<u8"), ("key", "<u4"), ("doc", "<i8"), ("tie", "<i8"), ("at", "<u4")])
RUNS = np.dtype([("doc", "<i8"), ("tie", "<i8"), ("at", "<u4"), ("n", "<u4")])
BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def spread(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of a text (where they start, how many strings start in
    them, whether they may hold a string twice) and their keys."""
    from xxhash import xxh64_intdigest

    if len(text) < length:
        return np.zeros(0, STRETCHES), np.zeros(0, np.uint64)
    part = BYTE_CODES[np.frombuffer(text, np.uint8)]
    sizes = {1: part}
    size = 1
    while size < GRAM:  # hashes of parts of 1, 2, 4, 8, 16 and then GRAM bytes
        more = min(size, GRAM - size)
        part = part[:len(part) - more] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + sizes[more][size:][:len(part) - more]
        size += more
        sizes[size] = part
    part = (part ^ (part >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    high, place = part & ~np.uint64(127), np.arange(len(part), dtype=np.uint64) & np.uint64(127)
    width = length - GRAM + 1
    one = spread(high | place, width, np.minimum)
    # Among equal smallest parts, this finds another one.
    other = spread(high | (np.uint64(127) - place), width, np.minimum)
    twice = (one ^ other) & np.uint64(127) != np.uint64(127)
    key = one >> np.uint64(7)

    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    count = np.diff(np.append(first, len(key)))
    pieces = -(-count // STRETCH)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    long = np.repeat(count > width, pieces)
    at = np.repeat(first, pieces) + STRETCH * within
    count = np.minimum(np.repeat(count, pieces) - STRETCH * within, STRETCH)
    found = np.zeros(len(at), STRETCHES)
    found["at"], found["n"] = at, count
    found["loop"] = np.logical_or.reduceat(twice, at) | long
    found["digest"] = [xxh64_intdigest(text[a:b]) for a, b in zip(at.tolist(), (at + count + length - 1).tolist())]
    return found, key[at]


def text_stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``stretches`` of a text, piece by piece, so that long texts need no
    more memory than short ones.  Each string starts in exactly one piece."""
    for begin in range(0, max(1, len(text) - length + 1), PIECE_BYTES):
        found, key = stretches(text[begin:begin + PIECE_BYTES + length - 1], length)
        found["at"] += begin
        yield found, key


def suffix_array(data: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Suffixes of all strings in ``data`` in order; equal ones by position.

    ``room`` counts the bytes up to the end of each suffix's string, where the
    byte 255 stands.  Groups of one suffix are left alone; in the others, the
    rank of what follows the sorted part decides, which doubles that part.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    start = np.zeros(len(data), np.uint64)
    for i in range(8):
        start = start << np.uint64(8) | padded[i:i + len(data)] * (room >= i)
    order = np.argsort(start, kind="stable")
    new = np.append(True, start[order][1:] != start[order][:-1]) | (room[order] < 8)
    rank, done = np.zeros(len(data), np.int64), 8
    while True:
        rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            return order
        rows = order[open_]
        both = rank[rows] * len(data) + rank[rows + done]
        turn = np.argsort(both, kind="stable")
        order[open_], both = rows[turn], both[turn]
        new[open_[1:]] |= both[1:] != both[:-1]
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, room: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to
    the end of either string.

    As Kasai found, a suffix shares at most one byte less than the suffix that
    starts a byte earlier.  All strings are walked side by side.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    most = np.where(before >= 0, np.minimum(room, room[before]), 0)
    shared = np.zeros(len(data), np.int64)
    at, height = begins, np.zeros(len(begins), np.int64)
    while len(at):
        height = np.maximum(height - 1, 0)
        going = np.flatnonzero(height < most[at])
        while len(going):
            here, other = at[going] + height[going], before[at[going]] + height[going]
            going = going[data[here] == data[other]]
            height[going] += 1
            going = going[height[going] < most[at[going]]]
        shared[at] = height
        live = room[at] > 1
        at, height = at[live] + 1, height[live]
    return shared


def repeated_strings(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, in order, where a part of ``length`` bytes starts that occurred before.

    Every string has at least one such part and none holds the byte 255.
    """
    from xxhash import xxh3_64_intdigest

    marks: list[np.ndarray] = []
    seen = np.zeros(0, np.uint64)
    ends = np.cumsum([len(s) for s in strings])
    for shard in np.split(np.arange(len(strings)), np.flatnonzero(np.diff(ends // SHARD_BYTES)) + 1):
        own = [strings[i] for i in shard]
        text = b"\xff".join([*own, b""])
        data = np.frombuffer(text, np.uint8)
        sizes = np.array([len(s) + 1 for s in own])
        begins = np.cumsum(sizes) - sizes
        room = np.repeat(begins + sizes - 1, sizes) - np.arange(len(data))
        order = suffix_array(data, room)
        shared = common_prefixes(data, order, room, begins)
        order = order[room[order] >= length]
        new = shared[order] < length
        first = np.minimum.reduceat(order, np.flatnonzero(new))
        repeated = room >= length
        repeated[first] = False
        if len(shard) < len(strings):
            digests = np.array([xxh3_64_intdigest(text[a:a + length]) for a in first.tolist()], np.uint64)
            place = np.searchsorted(seen, digests)
            old = np.append(seen, 0)[place] == digests
            old &= place < len(seen)
            repeated[order[old[np.cumsum(new) - 1]]] = True
            seen = np.sort(np.concatenate((seen, digests[~old])))
        marks += np.split(repeated, begins[1:])
    return marks


def common_keys(docs: DataFrame, length: int) -> np.ndarray:
    """In order, the keys of about ``COMMON`` stretches or more, counted in a
    share of the texts that holds about a thousand of each."""
    step = max(1, COMMON >> 10)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                for _, key in text_stretches(text.encode(), length):
                    key, n = np.unique(key, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    some = docs.where(F.pmod(F.xxhash64("doc", "tie"), F.lit(step)) == 0)
    counts = some.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.array(sorted(r["key"] for r in counts.where(F.col("n") * step >= COMMON).collect()), np.uint64)


def strings_of(text: bytes, found: np.ndarray, length: int) -> np.ndarray:
    """Every string that starts in the stretches ``found`` of a text."""
    from xxhash import xxh3_64_intdigest

    n = found["n"].astype(np.int64)
    own = np.zeros(n.sum(), STRINGS)
    own["at"] = np.repeat(found["at"] - (np.cumsum(n) - n), n) + np.arange(len(own))
    for name in ("key", "doc", "tie"):
        own[name] = np.repeat(found[name], n)
    own["digest"] = [xxh3_64_intdigest(text[a:a + length]) for a in own["at"].tolist()]
    return own


def split_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest start of each string, and the runs of starts of all others."""
    strings = strings[np.lexsort([strings[c] for c in ("at", "tie", "doc", "key", "digest")])]
    new = np.append(True, (strings["digest"][1:] != strings["digest"][:-1]) | (strings["key"][1:] != strings["key"][:-1]))
    new = new[:len(strings)]
    first = strings[new]
    own = first[np.cumsum(new) - 1]
    # Equal rows of the input start a string at the same place, which counts once.
    rest = strings[np.any([strings[c] != own[c] for c in ("doc", "tie", "at")], axis=0)]
    rest = rest[np.lexsort([rest[c] for c in ("at", "tie", "doc")])]
    apart = np.any([rest[c][1:] != rest[c][:-1] for c in ("doc", "tie")], axis=0) | (np.diff(rest["at"].astype(np.int64)) > 1)
    begins = np.flatnonzero(np.append(True, apart)[:len(rest)])
    runs = np.zeros(len(begins), RUNS)
    for name in ("doc", "tie", "at"):
        runs[name] = rest[name][begins]
    runs["n"] = rest["at"][np.append(begins[1:], len(rest))[:len(begins)] - 1] - runs["at"] + 1
    return first, runs


def pack(kind: str, rows: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """``rows`` as one value for each ``group``."""
    order = np.argsort(group, kind="stable")
    full, begins = np.unique(group[order], return_index=True)
    parts = np.split(rows[order], begins[1:]) if len(full) else []
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(full), pa.string()), pa.array(full.astype(np.int64)),
         pa.array([part.tobytes() for part in parts], pa.binary())], names=["kind", "group", "packed"])


def file_stretches(docs: DataFrame, length: int, groups: int, common: np.ndarray) -> DataFrame:
    """The stretches of all texts of ``docs (doc, tie, text)``, packed by group.

    Of stretches whose key is among ``common``, the strings are packed by
    their digests, and those found to be repeated as runs.
    """

    def gathered(found: list, keys: list, strings: list) -> Iterator[pa.RecordBatch]:
        own, group = np.concatenate(found), (np.concatenate(keys) >> np.uint64(32)) % np.uint64(groups)
        yield pack("stretches", own, group)
        if strings:
            first, runs = split_strings(np.concatenate(strings))
            yield pack("strings", first, first["digest"] % np.uint64(groups))
            yield pack("runs", runs, runs["tie"] % groups)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys, strings, held = [], [], [], 0
            for doc, tie, text in zip(*[batch[c].to_pylist() for c in ("doc", "tie", "text")]):
                text = text.encode()
                for own, key in text_stretches(text, length):
                    own["doc"], own["tie"], own["key"] = doc, tie, key.astype(np.uint32)
                    if len(common):
                        often = common[np.minimum(np.searchsorted(common, key), len(common) - 1)] == key
                        if often.any():
                            strings.append(strings_of(text, own[often], length))
                            own, key, held = own[~often], key[~often], held + len(strings[-1])
                    found.append(own)
                    keys.append(key)
                    held += len(own)
                    if held > 1 << 18:
                        yield from gathered(found, keys, strings)
                        found, keys, strings, held = [], [], [], 0
            if found:
                yield from gathered(found, keys, strings)

    return docs.select("doc", "tie", "text").mapInArrow(scan, "kind string, group long, packed binary")


def match_group(packed: pd.DataFrame) -> pd.DataFrame:
    """What ``match_stretches`` finds, for a group of any kind."""
    kind = packed["kind"].iloc[0]
    if kind == "stretches":
        return match_stretches(packed)
    rows = np.concatenate([np.frombuffer(b, STRINGS if kind == "strings" else RUNS) for b in packed["packed"]])
    runs = split_strings(rows)[1] if kind == "strings" else rows
    return pd.DataFrame({"doc": runs["doc"], "tie": runs["tie"], "at": runs["at"].astype(np.int64),
                         "n": runs["n"].astype(np.int64), "key": np.zeros(len(runs), np.int64), "whole": True})


def match_stretches(packed: pd.DataFrame) -> pd.DataFrame:
    """Of the stretches of a group, those repeated as a whole, and the first of
    each kind where others share its key."""
    all_ = np.concatenate([np.frombuffer(b, STRETCHES) for b in packed["packed"]])
    all_ = all_[np.argsort(all_["key"], kind="stable")]
    new = np.append(True, all_["key"][1:] != all_["key"][:-1])
    single = new & np.append(new[1:], True)
    all_ = all_[~single | all_["loop"]]
    all_ = all_[np.lexsort([all_[c] for c in ("at", "tie", "doc", "digest", "key")])]
    # Equal rows of the input give equal stretches, which count once.
    once = [all_[c][1:] != all_[c][:-1] for c in ("key", "doc", "tie", "at")]
    all_ = all_[np.append(True, np.any(once, axis=0))[:len(all_)]]
    if not len(all_):
        return pd.DataFrame(columns=["doc", "tie", "at", "n", "key", "whole"])
    new_key = np.append(True, all_["key"][1:] != all_["key"][:-1])
    first = new_key | np.append(True, all_["digest"][1:] != all_["digest"][:-1])
    kinds = np.add.reduceat(first, np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
    kept = ~first | (kinds > 1) | all_["loop"]
    own = all_[kept]
    group = int(packed["group"].iloc[0])
    return pd.DataFrame({"doc": own["doc"], "tie": own["tie"], "at": own["at"].astype(np.int64),
                         "n": own["n"].astype(np.int64), "key": own["key"].astype(np.int64) | group << 32,
                         "whole": ~first[kept]})


def compare_stretches(found: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of bytes to remove from the stretches of a group, by their text."""
    found = found.drop_duplicates(["doc", "tie", "at"]).sort_values(["doc", "tie", "at"], ignore_index=True)
    rows = []
    for doc, tie, at, marks in zip(found["doc"], found["tie"], found["at"],
                                   repeated_strings(list(found["bytes"]), length)):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], marks, [0]))))
        rows += [(doc, tie, at + a, at + b - 1 + length) for a, b in edges.reshape(-1, 2).tolist()]
    return pd.DataFrame(rows, columns=["doc", "tie", "start", "end"]).astype("int64")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, tie, ranges)``: the bytes of each text of ``docs (doc, tie,
    text)`` that lie in a string of ``length`` bytes that occurred before."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, size // GROUP_BYTES)
    filed = file_stretches(docs, length, groups, common_keys(docs, length))
    matches = stored(filed.groupBy("kind", "group").applyInPandas(
        match_group, "doc long, tie long, at long, n long, key long, whole boolean"), "stretches")

    unclear = matches.where("not whole").groupBy("doc", "tie").agg(F.collect_list(F.struct("at", "n", "key")).alias("cuts"))

    names = ["key", "doc", "tie", "at", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.binary()]
        for batch in batches:
            rows = []
            for doc, tie, text, cuts in zip(*[batch[c] for c in ("doc", "tie", "text", "cuts")]):
                doc, tie, text, cuts = doc.as_py(), tie.as_py(), text.as_py().encode(), cuts.values
                places = zip(*[cuts.field(c).to_pylist() for c in ("key", "at", "n")])
                for key, at, n in places:
                    rows.append((key, doc, tie, at, text[at:at + n + length - 1]))
                    if len(rows) == 1 << 16:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    texts = docs.join(unclear, ["doc", "tie"]).mapInArrow(cut, "key long, doc long, tie long, at long, bytes binary")
    some = F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")
    compared = texts.select("*", some).groupBy("group").applyInPandas(
        lambda found: compare_stretches(found, length), "doc long, tie long, start long, end long")
    whole = matches.where("whole").select("doc", "tie", F.col("at").alias("start"),
                                          (F.col("at") + F.col("n") + length - 1).alias("end"))
    return whole.union(compared).groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row of ``docs
    (doc_id, text)``; ``kept`` is what is left of the text's UTF-8 bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in the same document, or in one with a smaller ``doc_id``.  What
    is left may end within a character.  Null texts count as empty; a null
    ``doc_id`` comes first.  Rows that repeat a ``doc_id`` are told apart by
    their texts; rows that are equal count as one and keep the same bytes.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"),
                        F.xxhash64("text").alias("tie"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(keyed, length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                text, at, spans, kept = text.encode(), 0, 0, []
                for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                    if start > at or not spans:
                        kept.append(text[at:start])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(ranges, ["doc", "tie"], "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
