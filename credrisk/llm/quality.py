"""Quality scores of texts, learned from labelled documents.

A text is summed up by some statistics of its characters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, on which a
ridge regression is fitted: every task sums its share of the normal equations,
in folds, and only those sums are solved together.  Scores of documents that a
fold left out then give an isotonic calibration to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from credrisk.llm.tables import documents, stored
from credrisk.session import read_table

#: Random Fourier features, and the width of the kernel in deviations.
FEATURES = 192
WIDTH = 6.0
#: Weight of the penalty, for each labelled document.
PENALTY = 1e-4
FOLDS = 3
#: Steps between the least and the largest score in which documents are counted for the calibration.
STEPS = 1000
#: Score from which a text counts as good.
GOOD = 0.7

#: Texts are read in stretches of so many bytes; each is counted for itself.
STRETCH_BYTES = 1 << 20
#: Bytes that are counted together.
PART_BYTES = 4 << 20

KINDS = ["lower", "upper", "digit", "space", "line", "stop", "comma", "loud", "quote", "bracket", "symbol", "control", "foreign"]


def kind_of(byte: int) -> str:
    char = chr(byte)
    if byte >= 128:
        return "foreign"
    if char.isalpha():
        return "lower" if char.islower() else "upper"
    marks = {" ": "space", "\t": "space", "\n": "line", "\r": "line", ".": "stop", ",": "comma", ";": "comma", ":": "comma",
             "!": "loud", "?": "loud", '"': "quote", "'": "quote", "-": "quote"}
    return marks.get(char) or ("digit" if char.isdigit() else "bracket" if char in "()[]{}<>" else
                               "control" if byte < 32 or byte == 127 else "symbol")


KIND = np.array([KINDS.index(kind_of(byte)) for byte in range(256)], np.uint8)
SPACE, LINE = KINDS.index("space"), KINDS.index("line")
COUNTED = [*KINDS, "doubled", "words", "distinct_words", "squared_lengths", "wordless", "lines", "distinct_lines"]


def runs(chars: np.ndarray, inside: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and number of every run of bytes ``inside``; equal
    runs have one number.  Runs end where the owner changes."""
    begins = inside & np.append(True, ~inside[:-1] | (owner[1:] != owner[:-1]))
    starts, total = np.flatnonzero(begins), np.cumsum(inside)
    if not len(starts):
        return starts, starts, starts
    offsets = np.append(total[starts] - 1, total[-1])
    array = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars[inside])])
    return starts, np.diff(offsets), array.dictionary_encode().indices.to_numpy().astype(np.int64)


def tallies(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """The counts named in ``COUNTED`` of each of the stretches that make up ``data``."""
    count, chars = len(sizes), np.frombuffer(data, np.uint8)
    owner, kinds = np.repeat(np.arange(count), sizes), KIND[chars]
    per = lambda owners, weights=None: np.bincount(owners, weights, count)
    doubled = (chars[1:] == chars[:-1]) & (owner[1:] == owner[:-1])
    columns = [*np.bincount(owner * len(KINDS) + kinds, minlength=count * len(KINDS)).reshape(count, -1).T, per(owner[1:][doubled])]
    letters = np.concatenate(([0], np.cumsum((kinds < 2) | (kinds == KINDS.index("foreign")))))
    for inside in ((kinds != SPACE) & (kinds != LINE), kinds != LINE):
        starts, lengths, number = runs(chars, inside, owner)
        owners = owner[starts]
        base = int(number.max(initial=0)) + 1
        columns += [per(owners), per(np.unique(owners * base + number) // base)]
        if len(columns) < len(COUNTED) - 2:
            columns += [per(owners, lengths.astype(float) ** 2), per(owners[letters[starts + lengths] == letters[starts]])]
    return np.column_stack(columns).astype(float)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null texts count as empty."""
    found = np.zeros((len(texts), len(COUNTED)))
    held: list[tuple[int, bytes]] = []

    def count() -> None:
        sizes = np.array([len(part) for _, part in held])
        np.add.at(found, [at for at, _ in held], tallies(b"".join(part for _, part in held), sizes))
        held.clear()

    room = PART_BYTES
    for at, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        for begin in range(0, len(text or b""), STRETCH_BYTES):
            held.append((at, text[begin:begin + STRETCH_BYTES]))
            room -= len(held[-1][1])
            if room <= 0:
                count()
                room = PART_BYTES
    if held:
        count()
    value = dict(zip(COUNTED, found.T))
    size, words, lines = (np.maximum(1, x) for x in (found[:, :len(KINDS)].sum(1), value["words"], value["lines"]))
    filled = size - value["space"] - value["line"]
    shares = [np.sqrt(value[kind] / size) for kind in [*KINDS, "doubled"]]
    length = filled / words
    return np.column_stack([
        *shares, np.log1p(value["words"]), length, np.sqrt(np.maximum(0, value["squared_lengths"] / words - length ** 2)),
        value["distinct_words"] / words, value["wordless"] / words, np.log1p(words / lines), value["distinct_lines"] / lines])


@dataclass
class Scorer:
    """Random features, the ridge weights on them, and the calibration: steps
    of the raw score with a rising chance of being good."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.centre, self.spread) @ self.weights

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.chances)


def fourier(stats: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel of the
    standardized statistics, and a constant."""
    draw = np.random.default_rng(5)
    turns, shift = draw.normal(0, 1 / WIDTH, (stats.shape[1], FEATURES)), draw.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos((stats - centre) / spread @ turns + shift) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(stats))])


def isotonic(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never falling values nearest to ``means`` in weighted squares."""
    blocks: list[list[float]] = []
    for mean, weight in zip(means.tolist(), weights.tolist()):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, n, i), (b, m, j) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def normal_equations(labelled: DataFrame, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Per fold of ``labelled (stats, quality, fold)``, the products of all
    pairs of features and, in the last column, of features and quality."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                x = fourier(np.stack(rows["stats"]), centre, spread)
                sums[fold] += x.T @ np.column_stack([x, rows["quality"]])
        fold, row = np.divmod(np.arange(FOLDS * (FEATURES + 1)), FEATURES + 1)
        yield pd.DataFrame({"fold": fold, "row": row, "sums": list(sums.reshape(-1, FEATURES + 2))})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1).assign(sums=[np.sum(np.stack(rows["sums"]), axis=0)])

    schema = "fold int, row int, sums array<double>"
    summed = labelled.mapInPandas(multiply, schema).groupBy("fold", "row").applyInPandas(lambda rows: add(rows), schema).toPandas()
    return np.stack(summed.sort_values(["fold", "row"])["sums"]).reshape(FOLDS, FEATURES + 1, FEATURES + 2)


def solve(sums: np.ndarray) -> np.ndarray:
    products, rows = sums[:, :-1], sums[-1, -2]
    return np.linalg.solve(products + (PENALTY * rows + 1e-6) * np.eye(len(products)), sums[:, -1])


def fit(labelled: DataFrame) -> Scorer:
    """A scorer from all rows of ``labelled (doc_id, stats, quality)``.

    Without labels every text scores 0.5; with labels of one kind, all score as
    that kind.
    """
    size = statistics(pa.array([""])).shape[1]
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    about = labelled.select(F.count("*"), F.avg("quality"), *[f(F.get("stats", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    if not about[0]:
        return Scorer(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    centre, spread = np.array(about[2:], float).reshape(2, size)
    spread = np.where(spread > 1e-9, spread, 1.0)
    sums = normal_equations(labelled, centre, spread)
    weights = solve(sums.sum(0))
    others = np.stack([solve(sums.sum(0) - own) if sums.sum(0)[-1, -2] > own[-1, -2] else weights for own in sums])

    # Each labelled document is scored by the weights that did not see it.
    @F.pandas_udf("int")
    def step(stats: pd.Series, fold: pd.Series) -> pd.Series:
        raw = (fourier(np.stack(stats), centre, spread) * others[fold]).sum(1)
        return pd.Series(np.clip(np.round(raw * STEPS), -STEPS, 2 * STEPS).astype(np.int32))

    seen = labelled.select(step("stats", "fold").alias("step"), "quality").groupBy("step").agg(
        F.avg("quality").alias("mean"), F.count("*").alias("n")).toPandas().sort_values("step")
    return Scorer(centre, spread, weights, seen["step"].to_numpy() / STEPS,
                  isotonic(seen["mean"].to_numpy(), seen["n"].to_numpy()))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` with the statistics of the text in its place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics(batch["text"])
            offsets = pa.array(np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(stats.ravel()))],
                                             names=["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, stats array<double>")


def score(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, score)``: the chance that each text of ``docs (doc_id, text)``
    is good, learned from ``labels (doc_id, quality)``, 0 or 1, of the rows
    where ``training`` holds.

    Only the text is looked at.  Null and empty texts are scored as a text
    without any characters.  Rows of one ``doc_id`` are scored each, and each
    row of its labels counts; labels that are null or of no document are left
    out.  Of a very long text, repeated words are told within stretches of a
    megabyte.  Other columns are ignored; an empty table gives an empty result.
    """
    counted = stored(with_statistics(docs), "statistics")
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).where("quality is not null")
    scorer = fit(stored(counted.where(training).join(known, "doc_id"), "labelled"))

    @F.pandas_udf("double")
    def rate(stats: pd.Series) -> pd.Series:
        return pd.Series(scorer(np.stack(stats)) if len(stats) else [], dtype=float)

    return counted.select("doc_id", rate("stats").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learned from the labels of three in four of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score(documents(spark, folder), read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
