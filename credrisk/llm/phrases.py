"""Collocations: phrases whose words keep company more than chance would have it.

Every prefix of one or two words keys a stripe, an associative counter of the
words that come next.  Tasks build the stripes of their texts; stripes of one
prefix are merged word by word.  A merged stripe gives the counts of all its
extensions, their sum is the count of the prefix, and their maximum tells
whether the prefix mostly occurs as part of one longer phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from credrisk.llm.tables import documents, slices, stored

#: Least number of occurrences of a phrase.
LEAST = 10
#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
SUBSUMED = 50
TOP = 2000
UNKNOWN = "und"

#: Parts of a language whose phrases are ranked apart at first.
RANK_PARTS = 64

#: Bytes of text whose stripes are built together; at most 2 million distinct
#: words fit, so that three word numbers fit into 63 bits.
PART_BYTES = 5_000_000
#: Bytes of all texts for each group of prefixes that is merged by one call.
GROUP_BYTES = 8_000_000
#: Counts that a merging call holds before it adds up equal ones.
PENDING = 1_000_000

SPACE, BREAK = ord(" "), ord("\n")
#: Lower-cases A to Z and tells spaces from the marks that part phrases.
FORMS = bytes(BREAK if chr(i) in ".,;:!?\n\v\f\r" else SPACE if i == 9 else i + 32 if 65 <= i <= 90 else i for i in range(256))
NEXT_WORDS = re.compile(rb"[ \n]*[^ \n]*[ \n]*[^ \n]*[ \n]*[^ \n]*")

STRIPES = "bucket long, lang string, prefixes string, sizes array<int>, nexts string, counts array<int>"
PHRASES = "lang string, phrase string, n long, longer long"


def windows(data: bytes) -> Iterator[tuple[bytes, int]]:
    """Pieces of ``data`` of bounded size that begin and end between words,
    each with the words that follow it and its own length without those."""
    start = 0
    while start < len(data):
        end = start + PART_BYTES
        if end < len(data):
            cut = max(data.rfind(b"\n", start, end), data.rfind(b" ", start, end))
            end = cut + 1 if cut >= start else NEXT_WORDS.match(data, end).end()
        yield data[start:NEXT_WORDS.match(data, min(end, len(data))).end()], min(end, len(data)) - start
        start = end


def joined(words: pa.Array) -> str:
    """The words as lines of one text."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\n")[0].as_py()


def stripes(data: bytes, own: int, lang: str, buckets: int) -> Iterator[dict]:
    """The stripes of the words that begin in the first ``own`` bytes of
    ``data``, one row for each bucket of prefixes.

    ``prefixes`` and ``nexts`` have a line for each; the second word of a
    prefix may be empty, as the next word is where none follows.  ``sizes``
    tells how many of the ``nexts`` and their ``counts`` belong to each prefix.
    """
    chars = np.frombuffer(data, np.uint8)
    inside = (chars != SPACE) & (chars != BREAK)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    kept = int(np.searchsorted(starts, own))
    if not kept:
        return
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    coded = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(chars[inside])).dictionary_encode()
    distinct = pa.concat_arrays([coded.dictionary, pa.array([""])])
    none, word = len(distinct) - 1, coded.indices.to_numpy().astype(np.int64)
    piece = np.searchsorted(np.flatnonzero(chars == BREAK), starts)
    word, piece = np.append(word, (none, none)), np.append(piece, (-1, -1))
    second, third = (np.where(piece[by:kept + by] == piece[:kept], word[by:kept + by], none) for by in (1, 2))
    word = word[:kept]

    base, followed = none + 1, second != none
    code, n = np.unique(((word * base + second) * base + third)[followed], return_counts=True)
    alone = np.bincount(word, minlength=base)
    single = np.flatnonzero(alone)
    prefix = np.concatenate((code // base, single * base + none))
    after = np.concatenate((code % base, np.full(len(single), none)))
    n = np.concatenate((n, alone[single])).astype(np.int32)

    mark = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
    first = np.flatnonzero(np.diff(prefix, prepend=-1))
    mixed = (mark[prefix[first] // base] * np.uint64(0x9E3779B97F4A7C15)) ^ mark[prefix[first] % base]
    bucket = (mixed >> np.uint64(16)) % np.uint64(buckets)
    width = np.diff(first, append=len(prefix))
    order = np.argsort(bucket, kind="stable")
    for heads in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        size = width[heads]
        rows = np.repeat(first[heads] - np.cumsum(size) + size, size) + np.arange(size.sum())
        a, b = (distinct.take(pa.array(places)) for places in np.divmod(prefix[first[heads]], base))
        yield {"bucket": int(bucket[heads[0]]), "lang": lang,
               "prefixes": joined(pc.binary_join_element_wise(a, b, " ")), "sizes": size,
               "nexts": joined(distinct.take(pa.array(after[rows]))), "counts": n[rows]}


def added(counts: pa.Table) -> pa.Table:
    """One row per prefix and next word."""
    return counts.group_by(["prefix", "next"], use_threads=False).aggregate([("n", "sum")]).rename_columns(
        ["prefix", "next", "n"])


def merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The phrases of one bucket with at least ``least`` occurrences, and for
    each language the number of its words in a row without a phrase."""
    held: dict[str, list[pa.Table]] = {}
    for batch in batches:
        for i, lang in enumerate(batch["lang"].to_pylist()):
            prefixes, nexts = (pc.split_pattern(batch[name].slice(i, 1), "\n").flatten() for name in ("prefixes", "nexts"))
            sizes, counts = (batch[name][i].values for name in ("sizes", "counts"))
            prefixes = prefixes.take(pa.array(np.repeat(np.arange(len(sizes)), sizes.to_numpy())))
            tables = held.setdefault(lang, [])
            tables.append(pa.table({"prefix": prefixes, "next": nexts, "n": counts.cast(pa.int64())}))
            if len(tables) > 1 and sum(map(len, tables[1:])) > max(PENDING, len(tables[0])):
                held[lang] = [added(pa.concat_tables(tables))]
    for lang, tables in held.items():
        counts = added(pa.concat_tables(tables))
        single = pc.ends_with(counts["prefix"], " ")
        words = pc.sum(counts.filter(single)["n"]).as_py() or 0
        goes_on = pc.and_(pc.not_equal(counts["next"], ""), pc.greater_equal(counts["n"], least))
        longer = pc.if_else(goes_on, counts["n"], 0)
        whole = counts.append_column("longer", longer).group_by("prefix", use_threads=False).aggregate(
            [("n", "sum"), ("longer", "max")])
        whole = whole.filter(pc.greater_equal(whole["n_sum"], least))
        more = counts.filter(goes_on)
        phrase = pa.chunked_array([
            *pc.ascii_rtrim(whole["prefix"], " ").chunks,
            *pc.binary_join_element_wise(more["prefix"], more["next"], " ").chunks, pa.nulls(1, pa.string())]).combine_chunks()
        n = np.concatenate((whole["n_sum"].to_numpy(), more["n"].to_numpy(), [words])).astype(np.int64)
        longer = np.concatenate((whole["longer_max"].to_numpy(), np.zeros(len(more) + 1))).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase)), phrase, pa.array(n), pa.array(longer)],
                                         names=["lang", "phrase", "n", "longer"])


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``(lang, phrase, n, longer)``: all phrases of up to three words of
    ``docs (text, lang)`` that occur ``least`` times or more, and the most
    occurrences of such a phrase that goes on with another word.  Rows without a phrase
    add up to the number of words of their language."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // GROUP_BYTES) + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("lang", pa.string()), ("prefixes", pa.string()),
                            ("sizes", pa.list_(pa.int32())), ("nexts", pa.string()), ("counts", pa.list_(pa.int32()))])
        for batch in slices(batches, PART_BYTES):
            langs = batch["lang"].fill_null(UNKNOWN)
            for lang in langs.unique():
                texts = batch["text"].filter(pc.equal(langs, lang)).drop_null().cast(pa.binary())
                data = b"\n".join(texts.to_pylist()).translate(FORMS)
                for window, own in windows(data):
                    for row in stripes(window, own, lang.as_py(), buckets):
                        yield pa.RecordBatch.from_pylist([row], schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merged(batches, least)

    return docs.select("text", "lang").mapInArrow(build, STRIPES).groupBy("bucket").applyInArrow(merge, PHRASES)


def collocations(docs: DataFrame, least: int = LEAST, subsumed: int = SUBSUMED, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two
    and three words of each language of ``docs (text, lang)``.

    Texts are read without regard to the case of A to Z; full stops, commas,
    other marks and line breaks part phrases.  ``a`` counts the phrase, ``l``
    and ``r`` its two parts where it is cut, ``n`` all words of the language.
    The score is ``a * a / (l * r)`` in millionths, at the cut that makes it
    lowest.  Phrases go that mostly occur inside a longer one.

    Documents without a language form one, ``und``; null and empty texts add
    nothing; repeated rows count each; other columns are ignored.  A text of
    any length is read in pieces.  An empty table gives an empty result.
    """
    found = stored(phrase_counts(docs, least), "phrases")
    totals = found.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    known = found.where("phrase is not null").select("lang", "phrase", "n", "longer", F.split("phrase", " ").alias("words"))
    tails = known.where(F.size("words") == 3).groupBy("lang", F.expr("concat(words[1], ' ', words[2])").alias("phrase")).agg(
        F.max("n").alias("before"))
    kept = known.where(F.size("words") > 1).join(tails, ["lang", "phrase"], "left").where(
        F.greatest("longer", F.coalesce("before", F.lit(0))) * 100 < F.when(F.size("words") == 2, F.col("n") * subsumed)
        .otherwise(F.lit(2 ** 62)))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.size("words")).alias("tail"))
    count = lambda name, total: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(total))
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    lowest = cuts.join(count("head", "l"), ["lang", "head"]).join(count("tail", "r"), ["lang", "tail"]).groupBy(
        "lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The best of each part of a language first, so that no task ranks all of it.
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(
        F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(documents(spark, folder))


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), words AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[ \x09]+'), lambda w: w <> '') AS w FROM pieces
), phrases AS (
  SELECT lang, k, unnest([array_to_string(w[i:i + k - 1], ' ') for i in range(1, len(w) - k + 2)]) AS phrase
  FROM words, (VALUES (1), (2), (3)) AS sizes(k)
), counted AS (
  SELECT lang, k, phrase, count(*)::HUGEINT AS f FROM phrases GROUP BY ALL
), totals AS (
  SELECT lang, sum(f) AS n FROM counted WHERE k = 1 GROUP BY lang
), longer AS (
  SELECT lang, unnest([array_to_string(string_split(phrase, ' ')[1:2], ' '),
                       array_to_string(string_split(phrase, ' ')[2:3], ' ')]) AS phrase, f
  FROM counted WHERE k = 3 AND f >= 10
), around AS (
  SELECT lang, phrase, max(f) AS f FROM longer GROUP BY ALL
), candidates AS (
  SELECT c.lang, c.k, c.phrase, c.f AS a, string_split(c.phrase, ' ') AS w
  FROM counted c LEFT JOIN around o ON c.lang = o.lang AND c.phrase = o.phrase
  WHERE c.k > 1 AND c.f >= 10 AND (c.k = 3 OR o.f IS NULL OR 100 * o.f < 50 * c.f)
), cuts AS (
  SELECT c.lang, c.phrase, c.a, place, l.f AS l, r.f AS r, (1000000 * c.a * c.a) // (l.f * r.f) AS score
  FROM (SELECT *, unnest(range(1, k)) AS place FROM candidates) c
  JOIN counted l ON l.lang = c.lang AND l.phrase = array_to_string(w[1:place], ' ')
  JOIN counted r ON r.lang = c.lang AND r.phrase = array_to_string(w[place + 1:], ' ')
), lowest AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, place) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM lowest
)
SELECT lang, rank::BIGINT AS rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
