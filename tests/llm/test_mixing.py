import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.llm import mixing


def shared(sizes, weights=(1, 2, 3), most=3):
    """Word targets by repeated sharing of what full sources leave."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_ = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_ for s in sizes}
        if not (above := {s for s in sizes if s not in full and target[s] > most * sizes[s]}):
            return target
        full |= above


def test_words_taken_come_near_the_targets(docs, rows):
    found = mixing.mix(docs).toPandas()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").encode().split())
    target = shared(sizes)
    assert found["copies"].between(0, 3).all() and len(found) == len(rows)
    for source, size in sizes.items():
        own = found[found["source"].isna() if source is None else found["source"] == source]
        assert own["source_size"].eq(size).all()
        assert own["target"].to_list() == pytest.approx([target[source]] * len(own))
        assert abs((own["copies"] * own["size"]).sum() - target[source]) <= own["size"].max()


@pytest.mark.parametrize("block", [7, 5_000])
def test_documents_expect_equal_copies(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    sizes = {"a": [i % 40 + 1 for i in range(400)], "b": [i % 90 for i in range(300)], None: [3] * 50}
    rows = [(i, "w " * size, source) for source, own in sizes.items() for i, size in enumerate(own)]
    rows += [(1000, "w w", "a")] * 5
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == len(rows)
    for _, own in found.groupby("source", dropna=False):
        each = own["target"].iloc[0] / own["source_size"].iloc[0]
        assert own["copies"].between(np.floor(each) - 1, np.ceil(each) + 1).all()
        assert abs(own["copies"].sum() / (each * len(own)) - 1) < 0.05
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 2 * own["size"].max()


def test_reruns_agree_and_repeats_become_rows(docs):
    first, again = (mixing.mix(docs.repartition(n)).select("doc_id", "copies").toPandas().set_index("doc_id")["copies"]
                    for n in (1, 5))
    assert first.sort_index().equals(again.sort_index())
    taken = mixing.mixed(docs)
    assert taken.columns == docs.columns and taken.count() == first.sum()


def test_tables_without_words_or_rows(docs, no_docs):
    assert mixing.mix(no_docs).count() == 0
    empty = mixing.mix(docs.where("doc_id in (200, 201)").withColumn("size", F.lit("old")))
    assert {(r["size"], r.target, r.copies) for r in empty.collect()} == {(0, 0.0, 0)}


def test_others_make_up_for_a_very_long_document(spark):
    rows = [(i, "w " * (i % 50 + 1), "ab"[i % 2]) for i in range(2000)] + [(5000, "w " * 9000, "a"), (5001, "w " * 9000, "b")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for _, own in found.toPandas().groupby("source"):
        assert (own["copies"] * own["size"]).sum() == pytest.approx(own["target"].iloc[0], rel=0.01)
