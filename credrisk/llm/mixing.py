"""Mixing document sources to target weights by systematic sampling.

Every source gets a share of all words in proportion to its weight, but never
more than ``max_copies`` times its own size.  The documents of a source then
expect the same number of copies; running sums of that expectation, shifted
by one random offset per source, emit a document once per whole number they
cross.  Documents of like size stand together, so whichever offset is drawn,
about the same number of words is taken.  What a few very long documents take
above or below their share, all others of the source make up for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from credrisk.llm.tables import documents, stored, without_clash
from credrisk.operators.ranking import ranked

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
ADDED = ["size", "source_size", "target", "copies"]
#: Documents of one source that are put in order by one task.
BLOCK_ROWS = 5_000
#: A document is long if it holds more than this share of its source's target
#: and more than so many times the mean words of the source's documents.
LONG, LONG_MEANS = 0.005, 1.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source of ``sizes (source, size)``: its number of documents,
    its words and the words the mix should take from it.

    Sources in code-point order, null last, take ``weights`` in turn.  What a
    source cannot supply is shared anew among the others until none is above
    its limit.
    """
    by_source = sizes.groupBy("source").agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.col("place") % len(weights)).cast("int") + 1)
    sources = stored(ranked(by_source, F.col("source").asc_nulls_last(), "place").withColumn("weight", turn).drop("place"), "sources")

    limit = F.col("source_size") * float(max_copies)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= limit
        now = sources.agg(F.count_if(above), F.sum(F.when(above, limit).otherwise(0.0)),
                          F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (total - now[1]) / now[2]
    return sources.withColumn("target", F.least(F.col("weight") * level, limit)).drop("weight")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
        seed: int = 7) -> DataFrame:
    """``docs (doc_id, text, source, ...)`` with ``size``, ``source_size``,
    ``target`` and ``copies``, the number of times the mix takes the document.

    A null text has size 0; null sources form one source, the last.  A source
    without words has target 0 and no copies.  Repeated rows count as separate
    documents.  Columns of these names in ``docs`` are replaced.  An empty
    table gives an empty result.
    """
    sized = docs.drop(*ADDED).withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(sized.select("source", "size"), weights, max_copies)

    # A source's documents are dealt to blocks by their id; each block is put
    # in order by itself and starts where the blocks before it end.
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("source_rows") / BLOCK_ROWS)).alias("_block")
    plans = targets.withColumnRenamed("source", "_source")
    joined = lambda df: df.join(plans, df["source"].eqNullSafe(plans["_source"])).drop("_source")
    counts = (joined(docs.select("doc_id", "source")).select("source", block)
              .groupBy("source", "_block").agg(F.count("*").alias("_rows")))
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select(F.col("source").alias("_source"), F.col("_block").alias("_of"),
                                  F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")), "blocks")

    # Sizes rise in one block and fall in the next: a block then takes too much
    # at one end by about what its neighbour takes too little there.
    turned = F.when(F.col("_block") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    inside = Window.partitionBy("source", "_block").orderBy(turned, F.xxhash64("doc_id", F.lit(seed)), "doc_id", "_tie")
    placed = (joined(sized.withColumn("_tie", F.xxhash64("text"))).select("*", block)
              .withColumn("_place", F.row_number().over(inside)))
    placed = placed.join(starts, placed["source"].eqNullSafe(starts["_source"]) & (placed["_block"] == starts["_of"]))

    # The offset has 20 binary places: its sums with whole numbers are exact.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("_start") + F.col("_place")

    def copies(expected: Column) -> Column:
        crossed = F.floor(offset + expected * place) - F.floor(offset + expected * (place - 1))
        return F.least(crossed, F.lit(max_copies)).cast("long")

    # Long documents are settled first; the others then share what is left.
    mean = F.col("source_size") / F.col("source_rows")
    long = (F.col("size") > F.col("target") * LONG) & (F.col("size") > mean * LONG_MEANS)
    settled = stored(placed.where(long).groupBy(F.col("source").alias("_long_source")).agg(
        F.sum("size").alias("_long_size"), F.sum(copies(each) * F.col("size")).alias("_long_taken")), "long")
    rest = F.col("source_size") - F.coalesce("_long_size", F.lit(0))
    left = F.greatest(F.col("target") - F.coalesce("_long_taken", F.lit(0)), F.lit(0.0))
    others = F.when(rest > 0, F.least(left / rest, F.lit(float(max_copies)))).otherwise(0.0)
    return (placed.join(settled, placed["source"].eqNullSafe(settled["_long_source"]), "left")
            .withColumn("copies", F.when(long, copies(each)).otherwise(copies(others)))
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken."""
    def repeat(own: DataFrame) -> DataFrame:
        return mix(own, **options).where("copies > 0").withColumn("copies", F.explode(F.expr("sequence(1, copies)")))

    return without_clash(docs, ADDED, repeat)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mix(documents(spark, folder).select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
