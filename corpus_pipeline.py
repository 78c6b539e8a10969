"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept, as written Parquet files:
documents without a language go, boilerplate lines are removed, one document
of each group of near-duplicates stays, sources are mixed to their target
weights, and the result is packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm import boilerplate, jaccard_join, language, mixture, packing
from cabcast.llm.encoder import definition
from cabcast.llm.frames import BREAKS, saved
from cabcast.session import prepare

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Texts in a learned language score above this, even single words; most longer texts in other languages score below.
LEAST_LANGUAGE_SCORE = 0.33


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where a stage has changed it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language: null texts, those without a letter and those unlike every profile.

    If no document names its language there is nothing to tell them apart by,
    and every text with a letter stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), language.language(F.col("text"), profiles).alias("found"))
    return found.where(F.col("found.score") >= LEAST_LANGUAGE_SCORE).select("doc.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many sources share, and documents of which nothing else is left."""
    cleaned = boilerplate.remove_boilerplate(docs)
    left = (F.col("n_removed") == 0) | (F.btrim(F.col("doc.text"), F.lit(BREAKS)) != "")
    return _recounted(cleaned.where(left).select("doc.*"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their runs of five words, keep the one with the smallest id.

    Documents are told apart by id and text, so ids may be null or repeated:
    of rows equal in both one stays, and a row with an id goes before one
    without.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    ids = saved(keyed.select("row_key", "doc_id"), "row_keys")
    repeated = saved(ids.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated_rows")
    single = (keyed.join(repeated, "row_key", "left_semi").groupBy("row_key")
              .agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("doc")).select("row_key", "doc.*"))
    rows = keyed.join(repeated, "row_key", "left_anti").unionByName(single)
    groups = jaccard_join.near_duplicates(rows, doc_id="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    members = saved(groups.join(ids, "row_key"), "group_members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    copies = members.join(first.select("first.row_key"), "row_key", "left_anti").select("row_key").distinct()
    return rows.join(copies, "row_key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources meet their target weights."""
    return _recounted(mixture.repeated(mixture.mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document of the mix in training sequences."""
    return packing.pack(docs, definition("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = prepare(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
