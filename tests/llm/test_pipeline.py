import corpus_pipeline
from pyspark.sql import functions as F

CLASHING = ["score", "lang_pred", "size", "source_size", "target", "copies"]


def test_stages_follow_each_other_and_keep_other_columns(spark, docs):
    before = docs = docs.withColumns({name: F.concat_ws("-", F.lit(name), "doc_id") for name in CLASHING})
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, "").persist()
        assert after.count() > 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns, name
            changed = [F.col(column) != F.concat_ws("-", F.lit(column), "doc_id") for column in CLASHING]
            assert after.where(F.coalesce(F.greatest(*changed), F.lit(True))).count() == 0, name
        before.unpersist()
        before = after
    kept = {r.doc_id for r in before.select("doc_id").distinct().collect()}
    before.unpersist()
    assert kept <= set(range(150)) | {203, 204}
