"""The pipeline's stages on the small tables: each works on what the one before it kept."""

import corpus_pipeline
from marketlens.sources.tables import read_table


def test_stages_keep_columns_and_only_remove_rows(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf001).cache()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before.count()
        assert kept.exceptAll(before).isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert kept.select("text").distinct().count() == kept.count() < docs.count()
