import pytest
from pyspark.sql import functions as F

from credrisk.llm import language


def test_held_out_texts_get_their_language(docs):
    found = language.identify(docs, language.fit(docs.where(~language.held_out()), share=0.01))
    judged = found.where(language.held_out() & (F.col("doc_id") < 200))
    assert judged.count() > 15
    assert judged.where("lang_pred <> lang").count() == 0
    assert found.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_are_unknown(docs):
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert [found[i].lang_pred for i in (200, 201, 202, 205)] == ["und"] * 4
    assert found[204].lang_pred in ("en", "de")


def test_filters_tell_more_than_64_languages_apart():
    known = {f"l{i}": language.grams(chr(0x4E00 + i) * 3) for i in range(70)}
    filters = language.LanguageFilters.build(list(known), known)
    for name, codes in known.items():
        assert filters.languages[filters.shares(codes, filters.false_positives()).argmax()] == name


def test_without_labels_or_rows(docs, no_docs):
    nothing = language.fit(docs.where("lang is null"))
    assert {r.lang_pred for r in language.identify(docs, nothing).select("lang_pred").distinct().collect()} == {"und"}
    assert language.known_languages(no_docs).count() == 0


def test_stage_keeps_clean_documents_and_columns(docs):
    kept = language.known_languages(docs.withColumn("score", F.lit("mine")))
    assert kept.columns == [*docs.columns, "score"]
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= set(range(150)) and not ids & {200, 201, 202, 205}


@pytest.mark.parametrize("text,count", [(None, 0), ("12 !", 0), ("ab", 3), ("ab - cd", 6)])
def test_grams(text, count):
    assert len(language.grams(text)) == count
