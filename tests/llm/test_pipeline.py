"""Stages of the corpus pipeline on rows that repeat or have no id."""

from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm.suffix_dedup import remove_repeats


def test_repeated_rows_and_rows_without_id_keep_one_whole_text(spark, documents, prose):
    texts = [prose(i, 60) for i in range(4)]
    docs = documents(texts)
    nameless = docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = docs.where("doc_id < 3").unionByName(docs.where("doc_id = 1"))
    docs = docs.unionByName(nameless).unionByName(nameless).select(corpus_pipeline.COLUMNS)
    found = corpus_pipeline.keep_languages(spark, docs, "").checkpoint()
    assert found.count() == docs.count()
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.remove_repeated_passages):
        found = stage(spark, found, "").checkpoint()
    rows = found.orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts
    assert [r.doc_id for r in rows[:3]] == [0, 1, 2] and rows[3].doc_id >= 1 << 62


def test_passages_of_rows_without_id_stay(documents, prose):
    docs = documents([prose(1, 60)] * 3).withColumn("doc_id", F.expr("nullif(doc_id, 0)"))
    removed = {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()}
    assert removed[None] == removed[1] == 0 and removed[2] > 100
