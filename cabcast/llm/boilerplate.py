"""Line deduplication by the number of distinct sites that carry a line.

A long line is shared as soon as two sites carry it; a short one, which sites
may well write independently, only on many. Hashes of lines are counted first;
only lines seen often enough to reach the threshold are looked up again and
get a HyperLogLog sketch of their sites, merged by aggregation.
Where the estimate lies too near the threshold to decide, the sites are
counted exactly. Of a shared line the first occurrence stays, all others go.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.frames import BREAK, BREAKS, same, saved

#: A line of more words than this is long.
LONG = 50
#: Parts into which the occurrences of each line are dealt, since one line may hold many of all.
PARTS = 16


def _line_hashes(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """Every line with a word: its document, position, site, a 128-bit hash and whether it is long."""
    lines = docs.select(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("content"),
                        F.xxhash64(F.coalesce(docs[site].cast("string"), F.lit(""))).alias("site"),
                        F.posexplode(F.split(docs[text], "\n")).alias("pos", "raw"))
    line = F.btrim("raw", F.lit(BREAKS))
    long = (F.length("line") > 2 * LONG) & (F.size(F.split("line", BREAK + "+", LONG + 1)) > LONG)
    return (lines.withColumn("line", line).where("line != ''")
            .select("id", "content", "site", "pos", F.xxhash64("line").alias("h1"),
                    F.xxhash64(F.lit(1), "line").alias("h2"), long.alias("long")))


def widespread_lines(lines: DataFrame, min_sites: int, log_buckets: int = 12) -> DataFrame:
    """The occurrences of lines on ``min_sites`` sites or more, and of the long ones on two or more."""
    several = F.col("low") != F.col("high")
    repeated = saved(lines.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("site").alias("low"), F.max("site").alias("high"),
                                                   F.bool_or("long").alias("long"))
                     .select("h1", "h2", "n", several.alias("several"), (several & F.col("long")).alias("shared"))
                     .where(F.col("shared") | (F.col("n") >= min_sites) & (F.col("several") | F.lit(min_sites <= 1)))
                     .select("h1", "h2", "shared"), "repeated_lines")
    again = saved(lines.drop("long").join(repeated, ["h1", "h2"]), "repeated_occurrences")
    often = again.where("not shared")
    sketched = saved(often.groupBy("h1", "h2").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", log_buckets)).alias("sites")), "line_spread")
    margin = 1 + 4 * 1.04 / math.sqrt(2 ** log_buckets) * min_sites
    near = sketched.where(F.abs(F.col("sites") - min_sites) <= margin).select("h1", "h2")
    exact = (often.join(near, ["h1", "h2"], "left_semi").select("h1", "h2", "site").distinct()
             .groupBy("h1", "h2").count().where(F.col("count") >= min_sites))
    wide = sketched.where(F.col("sites") > min_sites + margin).select("h1", "h2").unionByName(exact.select("h1", "h2"))
    return again.where("shared").unionByName(often.join(wide, ["h1", "h2"], "left_semi").select(again.columns)).drop("shared")


def remove_boilerplate(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                       min_sites: int = 10) -> DataFrame:
    """Documents without the lines that ``min_sites`` sites or more share, or two if the line is long.

    Returns ``doc`` (a struct of all columns, with the cleaned text),
    ``n_lines`` (lines with a word) and ``n_removed``. Lines are compared
    without white space at their ends. Of each such line the occurrence with
    the smallest document id stays, so a text copied to other sites survives
    once. Null and blank texts have no lines and stay as they are; a null
    site counts as one site; repeated rows are treated alike.
    """
    lines = saved(_line_hashes(docs, doc_id, text, site), "line_hashes")
    found = saved(widespread_lines(lines, min_sites), "widespread_lines").withColumn("part", F.pmod(F.col("content"), F.lit(PARTS)))
    place = F.struct("id", "content", "pos")
    first = found.groupBy("h1", "h2").agg(F.min(place).alias("first")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    extra = (found.join(first.withColumn("part", F.col("part").cast("long")), ["h1", "h2", "part"]).where(place != F.col("first"))
             .groupBy("id", "content").agg(F.collect_set("pos").alias("gone")))
    counts = (F.size(F.filter(F.split(F.col(f"doc.{text}"), "\n"), lambda x: F.btrim(x, F.lit(BREAKS)) != "")))
    rows = docs.select(F.struct("*").alias("doc"))
    parts = F.split(F.col(f"doc.{text}"), "\n")
    stays = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone"))
    cleaned = F.array_join(F.transform(stays, lambda i: F.get(parts, i)), "\n")
    joined = rows.join(extra, same(F.col(f"doc.{doc_id}"), F.col("id"))
                       & (F.xxhash64(F.col(f"doc.{text}")) == F.col("content")), "left")
    return joined.select(
        F.col("doc").withField(text, F.when(F.col("gone").isNull(), F.col(f"doc.{text}")).otherwise(cleaned)).alias("doc"),
        F.coalesce(counts, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
