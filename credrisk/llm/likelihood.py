"""Scores of documents under language models of the corpus.

Counts of all training words give a smoothed unigram score and the share of
each rare word.  A recurrent network over the frequent words adds context.  It
reads every training document once, in rounds: every task trains a copy on its
documents, and the mean of all copies starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from credrisk.llm.recurrent import Network
from credrisk.llm.tables import documents, stored

#: The network tells a word apart if it makes up one in so many training words.
NETWORK_SHARE = 20_000
#: A word is looked up in the workers if it makes up one in so many training
#: words, so that table never has more rows than that; others are joined.
LOOKUP = 1 << 20
#: Rounds of training, each on an equal share of the training documents.
ROUNDS = 2
#: Bytes of text whose words are scored side by side.
PART_BYTES = 8 << 20
END = ""


class Words:
    """The distinct words of some texts, and all their words in a row as
    numbers of those; every text ends with an end word."""

    def __init__(self, texts: pa.Array):
        from xxhash import xxh64_intdigest

        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        number, real = coded.indices.to_numpy(), np.array([word != END for word in distinct], bool)
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        kept = real[number] if len(real) else np.zeros(0, bool)
        ends = np.concatenate(([0], np.cumsum(kept)))[offsets[1:]]
        self.hashes = np.array([xxh64_intdigest(word) for word in [*distinct, END]], np.uint64).view(np.int64)
        self.number = np.insert(number[kept], ends, len(distinct))
        self.sizes = np.diff(ends, prepend=0) + 1


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // PART_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word, by its hash, occurs in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            words = Words(batch["text"])
            n = np.bincount(words.number, minlength=len(words.hashes))
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes[n > 0]), pa.array(n[n > 0])], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_network(docs: DataFrame, network: Network, numbers: dict[int, int]) -> Network:
    """One round: the mean of the networks that tasks train on their part of ``docs``."""
    shapes = {name: weight.shape for name, weight in network.weights.items()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        own, seen = Network(network.words, {k: v.copy() for k, v in network.weights.items()}), 0
        for batch in parts(batches):
            words = Words(batch["text"])
            own.train(np.array([numbers.get(h, network.words) for h in words.hashes.tolist()])[words.number], words.sizes)
            seen += len(words.number)
        if seen:
            flat = np.concatenate([own.weights[name].ravel() for name in shapes]).astype(np.float64) * seen
            yield pa.RecordBatch.from_pylist([{"seen": seen, "weights": flat.tobytes()}])

    def add(copies: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(weights) for weights in copies["weights"])
        return pd.DataFrame({"seen": [copies["seen"].sum()], "weights": [total.tobytes()]})

    schema = "seen long, weights binary"
    trained = docs.select("text").mapInArrow(learn, schema).withColumn("group", F.spark_partition_id() % 64)
    sums = trained.groupBy("group").applyInPandas(lambda copies: add(copies), schema).toPandas()
    if not len(sums):
        return network
    sums = add(sums)
    mean, at, weights = np.frombuffer(sums["weights"][0]) / sums["seen"][0], 0, {}
    for name, shape in shapes.items():
        size = int(np.prod(shape))
        weights[name] = mean[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return Network(network.words, weights)


def score(docs: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per row
    of ``docs (doc_id, text)``, learned from the rows where ``training`` holds.

    Scores are base-10 logarithms of the probability of the lower-cased words
    and the end of a text: ``base_score`` by counts with one added, ``score``
    by the network.  Null and empty texts are an end alone.  Repeated rows are
    scored each.  Without training rows all words are equally unknown.  The
    network's weights, and so ``score``, depend a little on how the input is
    split into tasks.  Of very long texts, memory and time grow with the length.
    """
    spark = docs.sparkSession
    learned = docs.where(training)
    counts = stored(word_counts(learned), "counts")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = [(r["word"], r["n"]) for r in counts.where(F.col("n") * NETWORK_SHARE >= total).orderBy(F.desc("n"), "word").collect()]
    numbers = {word: i for i, (word, _) in enumerate(top)}
    other = total - sum(n for _, n in top)
    network = Network.start(np.array([*(n for _, n in top), other]))
    for turn in range(ROUNDS):
        network = train_network(learned.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn), network, numbers)

    common = F.col("n") * LOOKUP >= total
    table = counts.where(common).toPandas().sort_values("word")
    # Rare words share the network's last class by their counts with one added.
    rest = np.log10(other + max(0, distinct - len(top)) + 1)
    shared = spark.sparkContext.broadcast((network, numbers, table["word"].to_numpy(), table["n"].to_numpy()))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, numbers, known, n = shared.value
        for batch in parts(batches):
            words = Words(batch["text"])
            ends = np.cumsum(words.sizes)
            per_text = lambda values: np.add.reduceat(values[words.number], ends - words.sizes)
            place = np.minimum(np.searchsorted(known, words.hashes), max(0, len(known) - 1))
            found = known[place] == words.hashes if len(known) else np.zeros(len(words.hashes), bool)
            logs = np.log10(np.where(found, n[place], 0) + 1) if len(known) else np.zeros(len(found))
            number = np.array([numbers.get(h, network.words) for h in words.hashes.tolist()])
            rare = number == network.words
            model = np.add.reduceat(network.score(number[words.number], words.sizes), ends - words.sizes) / np.log(10)
            missing = ~found[words.number]
            offsets = np.concatenate(([0], np.cumsum(missing)[ends - 1])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(words.sizes), pa.array(per_text(found.astype(np.int64))),
                pa.array(per_text(logs)), pa.array(model + per_text(np.where(rare, logs - rest, 0.0))),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.hashes[words.number[missing]]))],
                names=["doc_id", "n_tokens", "known", "base", "model", "unsure"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rated = docs.select("doc_id", "text").mapInArrow(
        rate, f"doc_id {kind}, n_tokens long, known long, base double, model double, unsure array<long>")
    rated = stored(rated.withColumn("row", F.monotonically_increasing_id()), "rated")
    unsure = rated.select("row", F.explode("unsure").alias("word")).join(counts.where(~common), "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return rated.join(unsure, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score(documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
