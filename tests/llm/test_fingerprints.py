import hashlib

import pytest
from pyspark.sql import functions as F

from credrisk.llm import fingerprints


@pytest.mark.parametrize("range_bytes", [1000, 1 << 20])
def test_edited_texts_take_half_of_the_next(docs, rows, monkeypatch, range_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", range_bytes)
    found = {r.doc_id: r for r in fingerprints.compare_edits(docs).collect()}
    falling = sorted(rows, reverse=True)
    for i, (doc_id, text, *_) in enumerate(falling):
        text, after = text or "", falling[(i + 1) % len(falling)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (found[doc_id].n_chars, found[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_likeness_tells_edits_from_other_documents(docs):
    found = fingerprints.compare_edits(docs.where("doc_id < 150 and length(text) > 60"))
    edited, other = found.agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert edited > 2 * other
    assert found.where("near_edited not between 0 and 1 or near_next not between 0 and 1").count() == 0


def test_equal_texts_have_equal_fingerprints(docs):
    prints = fingerprints.compare_edits(docs).join(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    assert prints.groupBy("text").agg(F.count_distinct("fingerprint").alias("n")).where("n > 1").count() == 0


def test_one_row_and_no_rows(docs, no_docs):
    alone = fingerprints.compare_edits(docs.where("doc_id = 3")).first()
    assert alone.near_next == 1.0
    assert fingerprints.compare_edits(no_docs).count() == 0
