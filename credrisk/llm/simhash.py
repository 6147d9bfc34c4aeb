"""Near-duplicate documents by SimHash and a byte-position inverted index.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree in at
least ``8 - max_bits`` of their eight bytes.  The index lists fingerprints
under small sets of positional bytes, chosen so that any pair with that many
bytes in common meets in at least one list.  Within a list the common bytes of
each pair are counted, pairs below the guaranteed number are left, and the
rest are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from credrisk.llm.components import components
from credrisk.llm.tables import documents, stored

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one list that are compared with each other in one piece.
BLOCK = 1024


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the text's word shingles, repeats included, as a signed number."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = (ends - 1)[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())),
                         np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at:at + 8192]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, print)`` of every document."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "print": np.array([fingerprint(t, shingle) for t in batch["text"]], np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(compute, "doc_id long, print long")


def byte_sets(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``matches`` of the eight positions
    include one of the sets."""
    if matches < 4:
        return list(combinations(range(8), matches))
    # Positions in three groups in a circle: three of one group, or two of a
    # group and one of the next, occur among any four positions.
    group = (0, 0, 0, 1, 1, 1, 2, 2)
    fits = lambda s: any(s.count(g) == 3 or s.count(g) == 2 and (g + 1) % 3 in s for g in range(3))
    return [c for c in combinations(range(8), 3) if fits([group[i] for i in c])]


def bytes_at(positions: tuple[int, ...]) -> Column:
    mask = sum(0xFF << 8 * i for i in positions)
    return F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def join_groups(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of the rows ``a`` and ``b``."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label = label[label]


def link_lists(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by ``cell``, the first row that each is linked to, over
    any number of links within its cell."""
    label = np.arange(len(cell))
    left, lag = np.arange(len(cell) - 1), 1
    while len(left := left[left + lag < len(cell)]) and len(left := left[cell[left] == cell[left + lag]]):
        differ = prints[left] ^ prints[left + lag]
        common = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        kept = np.flatnonzero(common >= 8 - max_bits)
        kept = kept[np.bitwise_count(differ[kept].view(np.uint64)) <= max_bits]
        if len(kept):
            label = join_groups(left[kept], left[kept] + lag, label)
        lag += 1
    return label


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join the same fingerprints as all pairs of
    ``prints (print, first)`` within ``max_bits`` bits do.

    Long lists are cut into blocks; every two blocks are compared as a list of
    their own, so that no task holds a whole list.  Rows are linked by
    ``first``.
    """
    sets = byte_sets(8 - max_bits)
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("set"), bytes_at(s).alias("bytes"))
                                  for i, s in enumerate(sets)]))
    index = prints.select("print", "first", entries.alias("key")).select("print", "first", "key.*")
    long = (index.groupBy("set", "bytes").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
            .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    cells = (index.join(long, ["set", "bytes"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("print", "first", F.xxhash64("set", "bytes", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            done = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[done:]
            yield linked(rows.iloc[:done])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        label = link_lists(rows["cell"].to_numpy(), rows["print"].to_numpy(), max_bits)
        first = rows["first"].to_numpy()
        found = label != np.arange(len(rows))
        return pd.DataFrame({"a": first[found], "b": first[label[found]]})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``max_bits`` bits apart.  Texts of fewer words than a shingle hash as
    one shingle; null texts and texts without words have fingerprint zero and
    are linked like any other.  Rows without a ``doc_id`` take part in the
    fingerprint groups but never name one.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "prints")
    groups = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "groups")
    found = components(links(groups.where("first is not null"), max_bits))
    named = (groups.join(found, groups["first"] == found["node"], "left")
             .select("print", F.coalesce("component", "first").alias("component_id")))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, that with the
    smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so different texts that share
    a ``doc_id`` or have none are grouped each by its own text; rows without a
    ``doc_id`` come last within their group.
    """
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    prints = stored(fingerprints(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle), "prints")
    found = components(links(prints.select("print", F.col("print").alias("first")).distinct(), max_bits))
    groups = prints.distinct().join(found, F.col("print") == F.col("node"), "left").select(
        F.col("doc_id").alias("_row"), F.coalesce("component", "print").alias("group"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("long"), "_row")
    first = (keyed.select("doc_id", "_row").join(groups, "_row").groupBy("group").agg(F.min(order).alias("first"))
             .select("first._row"))
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole table."""
    return near_duplicates(documents(spark, folder))
