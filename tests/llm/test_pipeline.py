from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm.near_dedup import MISSED, ROWS, collection_size
from tests.llm.conftest import prose


def test_every_stage_takes_effect(spark, tmp_path, sf001):
    source = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    clean = [r.text for r in source.where("length(text) BETWEEN 1500 AND 3000 AND lang = 'en'").orderBy("doc_id").limit(12).collect()]
    item = " ".join(clean[0].split()[10:50])
    near = " ".join([*clean[1].split()[:-2], "other", "ending"])
    texts = [*clean, clean[2].upper(), near, None, "12345 67", ""]
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, source.schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    # Gone: the leak (0), one of each pair of copies (2 or 12, 13), texts without a language.
    assert left == {1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12}


def test_near_copies_share_four_fifths_of_their_shingles(documents):
    words = prose(4, 204).split()
    changed = {n: " ".join("other" if i in range(20, 20 + 20 * n, 20) else w for i, w in enumerate(words)) for n in (4, 5)}
    # Of 200 shingles each, 180 and 175 are shared: 0.82 and 0.78 of all.
    for n, left in ((4, [1]), (5, [1, 2])):
        docs = documents([(1, " ".join(words)), (2, changed[n])])
        assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(docs.sparkSession, docs, "").collect()) == left
    assert 2 * (1 - corpus_pipeline.NEAR_COPY**ROWS) ** collection_size(corpus_pipeline.NEAR_COPY) <= MISSED


def test_only_dropped_documents_are_shuffled(spark):
    docs = spark.range(0, 100, 1, 5).withColumnRenamed("id", "doc_id")
    left = corpus_pipeline.without(docs, docs.where("doc_id % 10 = 3")).select("doc_id", F.spark_partition_id().alias("part"))
    assert sorted(left.collect()) == [(i, i // 20) for i in range(100) if i % 10 != 3]


def test_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = docs.selectExpr("*", "'own' AS score", "1 AS lang_pred", "2 AS kept")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).dtypes == docs.dtypes
