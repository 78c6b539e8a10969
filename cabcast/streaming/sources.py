"""Streaming readers over landing folders and the writer that fills them.

Trip records and weather payloads land as Parquet files in arrival order;
a streaming query reads a landing folder with the file source, a bounded
number of files per micro-batch, and keeps its progress in a checkpoint
folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int = 4) -> DataFrame:
    """A stream over the Parquet files landing anywhere below ``path``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").option("recursiveFileLookup", "true")
            .parquet(path))


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has read everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
