import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from credrisk.llm import quality


@pytest.fixture(scope="module")
def labels(spark, rows):
    """Made-up labels: texts with marks between the words are bad."""
    return spark.createDataFrame([(i, i % 4 != 1, None) for i in range(150)] + [(7, None, 1), (999, True, 1)],
                                 "doc_id long, good boolean, text int").selectExpr("doc_id", "int(good) quality", "text")


def test_held_out_documents_are_told_apart(docs, labels):
    marred = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 1, F.regexp_replace("text", " ", "## ")).otherwise(F.col("text")))
    found = {r.doc_id: r.score for r in quality.score(marred, labels, F.col("doc_id") % 3 != 0).collect()}
    assert len(found) == docs.count() and all(0 <= score <= 1 for score in found.values())
    tested = [i for i in range(0, 150, 3)]
    assert np.mean([(found[i] >= 0.5) == (i % 4 != 1) for i in tested]) >= 0.9


def test_statistics_count_plainly(monkeypatch):
    texts = ["Ab ab, ab!\nab ab, ab!", "", None, "ééé 12", " \n ", "aa"]
    monkeypatch.setattr(quality, "PART_BYTES", 8)
    found = quality.statistics(pa.array(texts))
    for text, row in zip(texts, found):
        words, lines = (text or "").split(), [line for line in (text or "").split("\n") if line]
        size = max(1, len((text or "").encode()))
        assert row[quality.KINDS.index("upper")] == pytest.approx(np.sqrt(sum(c.isupper() for c in text or "") / size))
        assert row[-4] == pytest.approx(len(set(words)) / max(1, len(words)))
        assert row[-1] == pytest.approx(len(set(lines)) / max(1, len(lines)))


def test_long_texts_are_counted_in_stretches(monkeypatch):
    text = "some words and others again " * 50
    whole = quality.statistics(pa.array([text]))[0]
    monkeypatch.setattr(quality, "STRETCH_BYTES", 280)
    apart = quality.statistics(pa.array([text]))[0]
    assert apart[:len(quality.KINDS)] == pytest.approx(whole[:len(quality.KINDS)])


def test_isotonic_is_the_nearest_rising_line():
    found = quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9, 0.2]), np.array([1.0, 1, 3, 1, 1]))
    assert found == pytest.approx([0.1, 0.35, 0.35, 0.55, 0.55])


def test_without_labels_or_rows(docs, no_docs, labels):
    assert {r.score for r in quality.score(docs, labels, F.lit(False)).collect()} == {0.5}
    assert {r.score for r in quality.score(docs, labels.where("quality = 1"), F.lit(True)).collect()} == {1.0}
    assert quality.score(no_docs, labels, F.lit(True)).count() == 0
