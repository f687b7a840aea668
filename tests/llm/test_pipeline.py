import os

import pytest
from pyspark.sql import functions as F
from tests.llm.samples import ODD, frame, prose

import corpus_pipeline


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    secret = "token=" + "0af3" * 8  # made up
    texts = [*ODD, *[prose(i, 80) for i in range(40)], prose(1, 80), prose(2, 80) + f"\nHere is {secret} now.\n{prose(77, 80)}"]
    docs = frame(spark, texts)
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if stage is not corpus_pipeline.pack_windows:
            assert docs.dtypes == before.dtypes
        if stage is corpus_pipeline.clean_documents:
            assert {r["doc_id"] for r in docs.collect()} >= set(range(len(ODD), len(texts)))
        if stage is corpus_pipeline.drop_near_duplicates:
            assert docs.where(F.col("doc_id") >= len(ODD)).count() == 41
        if stage is corpus_pipeline.redact_secrets:
            assert docs.where(F.col("text").contains("0af3")).count() == 0
            assert docs.where("n_chars <> length(text)").count() == 0
    assert docs.agg(F.sum("length")).first()[0] > 0


def test_duplicates_are_decided_by_row_where_ids_repeat(spark):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = frame(spark, [a, a, b, c, c, c]).withColumn("doc_id", F.element_at(F.array(*map(F.lit, [1, 2, 2, 3, 3, 4])), F.col("doc_id").cast("int") + 1).cast("long"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in left.collect()) == sorted([a, b, c])
    assert left.columns == docs.columns


def test_empty_documents_pass_all_stages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
