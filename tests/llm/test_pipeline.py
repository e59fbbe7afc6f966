"""The corpus pipeline on odd rows: what each stage drops and what it leaves alone."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents, prose


def test_stages_keep_clean_documents_once(spark, scratch):
    clean = [prose(i, 150) for i in range(60)]
    junk = [" ".join(word + "###" for word in prose(900 + i, 150).split()) for i in range(10)]
    toxic = [prose(300 + i, 100) + " grobblewit snarkfool " + prose(400 + i, 100) for i in range(30)]  # made-up insults
    docs = documents(spark, clean + junk + toxic + clean[:5] + ODD_TEXTS, sequence_id="clash")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(not 60 <= i < 70), int(70 <= i < 100)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    ids = {row["doc_id"] for row in kept.collect()}
    assert ids == set(range(60))
    packed = corpus_pipeline.run(spark, scratch)
    assert {row["doc_id"] for row in packed.select("doc_id").collect()} == ids


def test_quality_rules_hold_one_python_worker_a_task(spark, scratch):
    documents(spark, [prose(i, 80) for i in range(20)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_well_formed(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_tables(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
