"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cabcast.llm.frames import saved


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = start = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids = {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, sf0001), name)
        assert docs.dtypes == start.dtypes
        if name != "mixture":
            left = {r[0] for r in docs.select("doc_id").collect()}
            assert left <= ids and len(left) >= 0.85 * len(ids)
            ids = left
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}


def test_one_copy_stays_whatever_the_ids(spark, sf0001):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (None, b + " more"), (5, c), (5, d), (3, c + " more"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, sf0001).collect()]
    kept_b = [r for r in left if r in ((None, b), (None, b + " more"))]
    assert len(kept_b) == 1
    assert sorted(left, key=str) == sorted([(1, a), *kept_b, (5, d), (3, c + " more"), (None, None), (7, "")], key=str)


def test_only_learned_languages_stay(spark, sf001):
    """Documents without a label teach nothing: all Spanish ones, and a fifth of the others, some of them cut to a few words."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unseen, held_out = F.col("lang") == "es", F.col("doc_id") % 5 == 0
    short = F.when(held_out & ~unseen & (F.col("doc_id") % 2 == 0), F.substring_index("text", " ", 3)).otherwise(F.col("text"))
    rows = docs.select("doc_id", short.alias("text"), F.when(~unseen & ~held_out, F.col("lang")).alias("lang"))
    left = {r[0] for r in corpus_pipeline.keep_known_languages(spark, rows, sf001).select("doc_id").collect()}
    spanish, others = ({r[0] for r in docs.where(x).select("doc_id").collect()} for x in (unseen, ~unseen))
    assert others <= left
    assert len(left & spanish) <= 0.2 * len(spanish)
