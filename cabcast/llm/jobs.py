"""The text operators over the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm import (
    alignment,
    boilerplate,
    fill_in_middle,
    jaccard_join,
    language,
    line_quality,
    mixture,
    nearest,
    packing,
    personal_data,
    pieces,
    token_cache,
    toxicity,
)
from cabcast.llm.encoder import definition
from cabcast.session import prepare, run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept from training by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.language(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and word measures of every document, and whether it is worth keeping."""
    rated = line_quality.assess(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rated.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def document_tokens(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Token counts of every document, through the digest cache in folder ``cache`` (a new one by default)."""
    docs = _table(spark, data_dir, "documents")
    return token_cache.count_tokens(docs, definition("byte_bpe_50k.json"), cache or run_dir(spark, "token_counts"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources at target weights."""
    mixed = mixture.mix(_table(spark, data_dir, "documents"), ["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    cleaned = boilerplate.remove_boilerplate(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), definition("word_bpe_49k.json"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document: 85 % of its runs of four words in common."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by its id."""
    return nearest.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is low in quality and, given that, toxic."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    categories = ["low_quality", "toxic"]
    chain = toxicity.train(docs, labels.withColumn("low_quality", 1 - F.col("quality")), categories)
    return (docs.select("doc_id", toxicity.toxicity(F.col("text"), chain, categories).alias("p"))
            .select("doc_id", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("toxic_probability"),
                    F.col("p.low_quality").alias("low_quality_probability")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: by rule, and by likeness to what the rules find."""
    docs = _table(spark, data_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up over every document, and how usual each link is."""
    found = alignment.alignment(F.col("text"), definition("byte_bpe_50k.json"), pieces.model_file("piece_bpe_32k.model"))
    rows = (_table(spark, data_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")
            .withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups"))
    return alignment.score_links(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded in pieces and decoded again, as digests."""
    model = pieces.model_file("piece_bpe_32k.model")
    encoded = _table(spark, data_dir, "documents").select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, and restored, as digests."""
    found = _table(spark, data_dir, "documents").select(
        "doc_id", fill_in_middle.rearrange(F.col("text"), F.col("doc_id")).alias("fim")).select("doc_id", "fim.*")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
