"""Language identification with bit-sliced Bloom filters of character n-grams.

One Bloom filter holds the frequent n-grams of all languages: every position
is a bitmask with one bit per language, so a lookup returns all languages that
have the n-gram at once.  Per text, the hits of each language are counted,
corrected for the share of false positives its bits give, and the largest
share of known n-grams decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from credrisk.llm.tables import documents, without_clash

#: Characters of an n-gram.
GRAM = 4
#: Labelled documents of each language that the filters are fitted on, about.
SAMPLE = 2000
#: An n-gram belongs to a language that has it in this share of its documents.
SHARE = 0.005
#: Binary logarithm of the number of filter positions.
BITS = 19
#: Documents whose n-grams are counted together.
CHUNK = 500
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
UNKNOWN = "und"


@lru_cache(1)
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray:
    """Codes of the n-grams of the lower-cased letters, with one space for
    anything between them; none if there is no letter."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letter = letters()[chars]
    if not letter.any():
        return np.zeros(0, np.uint64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    spaced = np.where(letter, chars, 32)[kept]
    spaced = np.concatenate(([32] * (GRAM - 1), spaced, [32])).astype(np.uint64)
    code = spaced[:1 - GRAM].copy()
    for i in range(1, GRAM):
        code = code * np.uint64(1_000_003) + spaced[i:len(spaced) - GRAM + 1 + i]
    return code


def positions(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint64(probe)) >> np.uint64(64 - BITS) for probe in PROBES]


@dataclass
class LanguageFilters:
    """Languages, most frequent first, and one bitmask of them per position."""

    languages: list[str]
    masks: np.ndarray  # one row of positions for every 64 languages

    @classmethod
    def build(cls, languages: list[str], known: dict[str, np.ndarray]) -> LanguageFilters:
        masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << BITS), np.uint64)
        for i, language in enumerate(languages):
            for place in positions(known.get(language, np.zeros(0, np.uint64))):
                masks[i // 64, place] |= np.uint64(1 << i % 64)
        return cls(languages, masks)

    def false_positives(self) -> np.ndarray:
        """Chance that an unknown n-gram hits, by language."""
        filled = [np.count_nonzero(self.masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))]
        return (np.array(filled) / (1 << BITS)) ** len(PROBES)

    def shares(self, codes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Share of the n-grams that each language knows, 0 to 1."""
        hits = np.zeros(len(self.languages))
        places = positions(codes)
        for row, masks in enumerate(self.masks):
            found = masks[places[0]]
            for place in places[1:]:
                found &= masks[place]
            for i in range(row * 64, min(len(hits), row * 64 + 64)):
                hits[i] = np.count_nonzero(found & np.uint64(1 << i % 64))
        return np.clip((hits / len(codes) - chance) / (1 - chance), 0, 1)


def fit(labelled: DataFrame, sample: int = SAMPLE, share: float = SHARE) -> LanguageFilters:
    """Filters of the languages in ``labelled (doc_id, text, lang)``.

    About ``sample`` documents of each language are read, chosen by a hash of
    their id.  Rows without a language are ignored.
    """
    sizes = {r["lang"]: r["count"] for r in
             labelled.where("lang is not null").groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda language: (-sizes[language], language))
    if not languages:
        return LanguageFilters.build([], {})
    rates = labelled.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(language).alias("lang"), F.lit(min(1.0, sample / sizes[language])).alias("rate"))
        for language in languages])))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.join(rates, "lang").where(draw < F.col("rate")).select("lang", "text")

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (language, _), texts in batch.groupby(["lang", np.arange(len(batch)) // CHUNK])["text"]:
                codes, counts = np.unique(np.concatenate([np.unique(grams(t)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": language, "code": codes.view(np.int64), "docs": counts})

    least = F.greatest(F.lit(1), F.col("size") * share)
    counted = chosen.mapInPandas(distinct, "lang string, code long, docs long").groupBy("lang", "code").agg(
        F.sum("docs").alias("docs"))
    drawn = chosen.groupBy("lang").agg(F.count("*").alias("size"))
    known = counted.join(drawn, "lang").where(F.col("docs") >= least).select("lang", "code").toPandas()
    return LanguageFilters.build(
        languages, {language: codes.to_numpy().view(np.uint64) for language, codes in known.groupby("lang")["code"]})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's
    n-grams that the language knows.

    A text that is null or has no letter, or any text if no language was
    learned, is ``und`` with score 0.  Of languages with equal shares, the one
    with most labelled documents is taken.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filters = shared.value
        chance = filters.false_positives()
        for texts in batches:
            rows = []
            for text in texts:
                codes = grams(text)
                if len(codes) and filters.languages:
                    shares = filters.shares(codes, chance)
                    rows.append((filters.languages[shares.argmax()], float(shares.max())))
                else:
                    rows.append((UNKNOWN, 0.0))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_found", predict("text")).select(*kept.columns, "_found.*")


def held_out() -> Column:
    """Documents that no filter is fitted on: one in five, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def known_languages(docs: DataFrame, least: float = 0.05) -> DataFrame:
    """``docs`` in a learned language: those without a letter go, and those of
    whose n-grams not even the share ``least`` is known."""
    filters = fit(docs.where(~held_out()))
    return without_clash(docs, ["lang_pred", "score"], lambda own: identify(own, filters).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four in five of them."""
    docs = documents(spark, folder)
    filters = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), filters).select(
        "doc_id", "held_out", "lang_pred", "score")
