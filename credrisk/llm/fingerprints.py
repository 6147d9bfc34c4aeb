"""Document fingerprints after I-Match, over randomised lexicons.

Very common and very rare terms say little about a document.  The lexicon
holds those between, by their document frequency in the whole corpus.  A
fingerprint has one hash per random subset of the lexicon, of the document's
distinct terms in it, in order.  An edit changes only the hashes of subsets
that hold an edited term, so the share of equal hashes tells how alike two
documents are.  Subsets of different sizes serve short and long documents.
"""

from __future__ import annotations

import random
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from credrisk.llm.tables import documents, stored

#: Shares of all documents that a term of the lexicon occurs in, and documents at least.
BAND = (0.0005, 0.2)
LEAST_DOCS = 2
#: Binary logarithm of the number of places in the lexicon.
PLACES = 20
#: Families of subsets; each subset of a family holds one term in so many of the one before.
FAMILIES = 12
SHRINK = (8, 4, 4, 4)
#: Bytes of text that are put in order together.
RANGE_BYTES = 24 << 20


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))))


def place(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - PLACES)


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """One row with the bits of all places whose document frequency is in the band."""
    count = docs.count()
    found = docs.select(F.explode(F.array_distinct(F.transform(terms(F.col("text")), place))).alias("place"))
    least, most = max(LEAST_DOCS, band[0] * count), band[1] * count
    kept = found.groupBy("place").count().where(F.col("count").between(least, max(most, least)))
    bits = kept.groupBy((F.col("place") / 64).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    words = docs.sparkSession.range(1 << PLACES - 6).join(bits, F.col("id") == F.col("word"), "left")
    row = F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))
    return stored(words.agg(F.transform(F.array_sort(row), lambda word: word["bits"]).alias("lexicon")), "lexicon")


def families(seed: int = 5) -> list[list[int]]:
    """For each family of subsets, the bits that a term's hash must lack to be
    in the first, then also to be in the second, and so on."""
    found = []
    for family in range(FAMILIES):
        free = random.Random(seed + family).sample(range(64 - PLACES), 64 - PLACES)
        found.append([sum(1 << free.pop() for _ in range(share.bit_length() - 1)) for share in SHRINK])
    return found


def fingerprint(text: Column, lexicon: Column) -> Column:
    """One hash per lexicon subset.  A text without any term of the lexicon is
    hashed by all its terms."""
    known = lambda all_: F.filter(all_, lambda t: F.getbit(F.get(lexicon, F.shiftright(place(t), 6).cast("int")),
                                                           place(t).bitwiseAND(F.lit(63)).cast("int")) == 1)
    # Binding each step to a name keeps it from being worked out once per subset.
    bind = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)

    def hashes(kept: Column, masks: list[int]) -> Column:
        return bind(F.filter(kept, lambda term: term.bitwiseAND(F.lit(masks[0])) == 0), lambda own: F.concat(
            F.array(F.xxhash64(own)), hashes(own, masks[1:])) if masks[1:] else F.array(F.xxhash64(own)))

    chosen = lambda all_: bind(known(all_), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(all_))
    return bind(bind(terms(text), chosen), lambda kept: F.concat(*[hashes(kept, masks) for masks in families()]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either document has terms in, 0 to 1."""
    nothing = F.xxhash64(F.array().cast("array<bigint>"))
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != nothing) | (p["b"] != nothing))
    return F.when(a == b, 1.0).otherwise(F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / F.size(pairs))


def printed(hashes: Column) -> Column:
    """The lower 32 bits of each hash in hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_`` columns of the next document by falling
    ``doc_id``; after the last comes the first.

    Documents are dealt to ranges of ids that are ordered side by side.  The
    first document of a range also stands at the end of the range before it.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, ceil(size / RANGE_BYTES))
    tops = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges + 1)], 100 * ranges).alias("tops")).first()[0]
    tops = sorted(set(tops or ()))
    edges = F.array(*map(F.lit, tops)).cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(tops).bit_length()))]
    below = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(tops)) & (F.get(edges, at + step - 1) < F.col("doc_id")), at + step).otherwise(at)) if tops else F.lit(0)
    part = lambda part, last: F.struct(part.cast("int").alias("_range"), F.lit(last).alias("_last"))
    is_top = F.get(edges, F.col("_below")) == F.col("doc_id")
    parts = F.when(is_top & (F.col("_below") == len(tops) - 1), F.array(part(F.col("_below"), 0), part(F.lit(0), 2))).when(
        is_top, F.array(part(F.col("_below"), 0), part(F.col("_below") + 1, 1))).otherwise(F.array(part(F.col("_below"), 0)))
    dealt = docs.withColumn("_below", F.coalesce(below, F.lit(0))).withColumn("_part", F.explode(parts)).select(
        *docs.columns, "_part.*")
    order = Window.partitionBy("_range").orderBy("_last", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("_last = 0").drop("_range", "_last"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Each document of ``docs (doc_id, text)`` beside an edited copy and the
    document after it, by their fingerprints.

    The edited copy has the last half of its characters replaced by the first
    as many of the next document.  Null texts count as empty; rows without a
    ``doc_id`` come last.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = lexicon(docs)
    hashed = docs.withColumn("lexicon", known.scalar()).select(
        "doc_id", "text", fingerprint(F.col("text"), F.col("lexicon")).alias("hashes"))
    edited = F.concat(F.expr("left(text, char_length(text) - char_length(text) div 2)"),
                      F.expr("left(coalesce(next_text, text), char_length(text) div 2)"))
    return (with_next(hashed, ["text", "hashes"]).withColumns({"edited": edited, "lexicon": known.scalar()})
            .withColumn("edited_hashes", fingerprint(F.col("edited"), F.col("lexicon"))).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("hashes")).alias("fingerprint"), printed(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.coalesce("next_hashes", "hashes")).alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited copy from the next document."""
    return compare_edits(documents(spark, folder))
