"""Token counts through a cache keyed by digests of content and tokenizer.

Counts are looked up by digest; only distinct texts that the cache lacks are
encoded, and their counts appended to it for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.encoder import encoder

SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, *, doc_id: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``tokenizer`` is the content of a tokenizer's .json file and ``cache`` a
    folder that all executors reach; it is created if it is missing. A null
    text counts as the empty one. Texts are compared byte by byte, since any
    other normal form could change a count. Equal texts are encoded once.
    Should two runs store the same text, either count is used.
    """
    spark = docs.sparkSession
    table = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(tokenizer.encode()).hexdigest()}"
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(table)
    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            n = [len(ids) // 4 for ids in encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(n, pa.int64())], ["digest", "n_tokens"])

    known = spark.read.schema(SCHEMA).parquet(table)
    misses = rows.select("digest", "text").dropDuplicates(["digest"]).join(known, "digest", "left_anti")
    misses.mapInArrow(counts, SCHEMA).write.mode("append").parquet(table)
    stored = spark.read.schema(SCHEMA).parquet(table).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return (rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(stored, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
