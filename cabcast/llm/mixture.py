"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but no more than a
maximum number of epochs over its own text. What a full source cannot take
is shared among the others by weight, until none is over its limit. The
words of a source are then taken as whole repetitions of all its documents
and one fractional repetition: documents in a seeded order, the last of them
cut, so that the total meets the target to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.frames import BREAK, NOT_BREAK, Slices, same, saved, word_count


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code point order, a null source last.
    Sources fill up in order of limit over weight. So one sorted pass finds
    the level at which redistribution ends: a source is full if the level
    that the words left would give it and all later ones reaches its limit.
    The windows see one row per source, not its documents.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", "place")
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    limits = (sources.withColumn("place", F.row_number().over(named) - 1)
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share))))
    levels = limits.withColumn(
        "level",
        (F.col("budget") - F.sum("limit").over(filling) + F.col("limit"))
        / (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")))
    full = F.col("level") >= F.col("fills_at")
    final = F.min_by(F.when(~full, F.col("level")), F.when(~full, F.struct("fills_at", "place"))).over(everything)
    return (levels.withColumn("target", F.when(full, F.col("limit")).otherwise(final * F.col("weight")))
            .select("source", "source_size", "target"))


def _ends(sizes: DataFrame, slices: Slices, sums: DataFrame, goals: DataFrame) -> DataFrame:
    """Where each source's fractional repetition ends: ``of``, ``last`` (drawn), ``last_size`` and the words ``taken`` of it.

    The sums tell the slice in which ``rest`` words are reached; only its rows are put in order.
    """
    up_to = Window.partitionBy("group").orderBy("slice")
    reached = (sums.withColumn("start", F.sum("total").over(up_to) - F.col("total"))
               .join(goals, same(F.col("group"), F.col("source")))
               .where("start <= rest AND rest < start + total")
               .select(F.col("source").alias("of"), "slice", (F.col("rest") - F.col("start")).alias("open")))
    before = F.sum("last_size").over(Window.partitionBy("of").orderBy("last")) - F.col("last_size")
    return (sizes.join(reached, same(F.col("source"), F.col("of")) & (slices.slice == F.col("slice")))
            .groupBy("of", "open", F.col("drawn").alias("last")).agg(F.sum("size").alias("last_size"))
            .withColumn("taken", F.col("open") - before)
            .where("taken >= 0 AND taken < last_size").drop("open"))


def mix(docs: DataFrame, keep: list[str] | None = None, *, doc_id: str = "doc_id", text: str = "text",
        source: str = "source", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document is taken into the mix.

    Returns one row per document: ``doc`` (a struct of the columns in
    ``keep``, by default all), ``size`` in words, ``source_size``,
    ``target``, ``whole`` (full repetitions) and ``part`` (words taken once
    more from its start).

    A null source is a source of its own; documents without words have size 0
    and take nothing. Rows of equal id and text are separate documents; if the
    last repetition ends among them, they share its words, rounded down. No
    rows give no rows. Texts are read twice and never shuffled, unless there
    are too many sources for Spark to send a row of each to every executor.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("doc"),
        docs[source].alias("source"), word_count(docs[text]).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[doc_id], docs[text]), 1).alias("drawn"))
    sizes = saved(rows.select("source", "drawn", "size"), "mixture_sizes")
    slices = Slices("source", "drawn", "size")
    sums = saved(slices.sums(sizes), "mixture_slices")
    sources = sums.groupBy(F.col("group").alias("source")).agg(F.sum("total").alias("source_size"))
    goals = saved(source_targets(sources, weights, share, max_epochs)
                  .withColumn("whole", F.expr("coalesce(cast(round(target) as long) div nullif(source_size, 0), 0)"))
                  .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size")), "mixture_targets")
    ends = goals.join(_ends(sizes, slices, sums, goals), same(F.col("source"), F.col("of")), "left").drop("of")
    ends = saved(ends.withColumnRenamed("source", "of"), "mixture_ends")
    part = (F.when(F.col("drawn") < F.col("last"), F.col("size"))
            .when(F.col("drawn") == F.col("last"), F.expr("size * taken div last_size")).otherwise(F.lit(0)))
    return (rows.join(ends, same(F.col("source"), F.col("of")))
            .select("doc", "size", "source_size", "target", "whole", part.alias("part")))


def repeated(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: the documents' columns, a row for each repetition.

    A document's last repetition may hold only its first ``part`` words.
    """
    cut = F.array_join(F.slice(F.split(F.col(f"doc.{text}"), f"(?<={NOT_BREAK})(?={BREAK})"), 1, F.col("part").cast("int")), "")
    copies = F.concat(
        F.array_repeat(F.col(f"doc.{text}"), F.col("whole").cast("int")),
        F.when(F.col("part") == 0, F.array().cast("array<string>"))
        .when(F.col("part") == F.col("size"), F.array(f"doc.{text}")).otherwise(F.array(cut)))
    return (mixed.withColumn("copy", F.explode(copies))
            .select(F.col("doc").withField(text, F.col("copy")).alias("doc")).select("doc.*"))
