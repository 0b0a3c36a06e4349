"""The corpus pipeline's stages on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefgh", k=5)) for _ in range(500)]


def test_rows_without_own_id_stay(spark, tmp_path):
    texts = [" ".join(RNG.choices(WORDS, k=70)) for _ in range(6)]
    rows = list(zip([None, None, 1, 1, 2, 3, 3], [*texts, texts[0]]))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    for stage in (corpus_pipeline.drop_equal_texts, corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert sorted(r.text for r in left.collect()) == sorted(texts)
        assert {tuple(r) for r in left.collect()} <= set(rows)


def test_any_column_names_pass_through(spark, tmp_path):
    names = ["doc_id", "text", "_row", "_path", "_file", "_given_id", "drawn", "log_weight", "kept", "row", "place", "file", "number"]
    rows = [(i, " ".join(RNG.choices(WORDS, k=80)), *[f"{i}-{c}" for c in names[2:]]) for i in range(5)]
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect())) == rows
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(5))


def test_packed_sequences_hold_the_tokens(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert packed and all(len(r.ids) == r.length for r in packed)


def test_every_stage_sends_texts_in_small_batches(spark, tmp_path):
    spark.createDataFrame([(1, "some words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, key = spark.read.parquet(f"{tmp_path}/documents.parquet"), "spark.sql.execution.arrow.maxBytesPerBatch"
    for _, stage in corpus_pipeline.STAGES:
        spark.conf.unset(key)
        stage(spark, docs, str(tmp_path))
        assert spark.conf.get(key) == str(corpus_pipeline.BATCH_BYTES)
    spark.conf.unset(key)
