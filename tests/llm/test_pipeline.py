"""The corpus pipeline over the table with odd rows, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_change_rows(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir("odd")).cache()
        assert after.columns == docs.columns
        counts.append(after.count())
        docs = after
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0


def test_token_ids_are_decoded_again(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "s", "en", "One two, ñ 3"), (2, "s", None, None), (3, None, "en", "")],
                                 "doc_id long, source string, lang string, text string")
    rows = corpus_pipeline.token_ids(spark, docs, "").collect()
    assert len(rows) == 3 and all(r["round_trip"] for r in rows)
    # An encoder that gets every text wrong.
    encode = corpus_pipeline.bpe.encode
    monkeypatch.setattr(corpus_pipeline.bpe, "encode", lambda df, words: encode(df.withColumn("text", F.lit("other")), words))
    assert not any(r["round_trip"] for r in corpus_pipeline.token_ids(spark, docs, "").collect())


def test_encoding_and_decoding_are_separate_tasks(spark, capsys):
    docs = spark.createDataFrame([(1, "s", "en", "One two")], "doc_id long, source string, lang string, text string")
    corpus_pipeline.token_ids(spark, docs, "").explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "CoGroups" not in plan


def test_stages_keep_the_values_of_clashing_columns_and_empty_tables(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").limit(60)
    for name in ("quality", "kept", "uses", "takes"):
        docs = docs.withColumn(name, F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and stage(spark, docs.limit(0), "").isEmpty()
        assert {tuple(r) for r in kept.select("quality", "kept", "uses", "takes").collect()} == {("own",) * 4}
