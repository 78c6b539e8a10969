"""Quality rules that clean line by line first and judge the document after.

Lines that are navigation, boilerplate, noise or unfinished are removed; a
document that loses too much of its text that way is rejected. All rules are
column expressions over the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.frames import BREAK, NOT_BREAK, let, words

#: Phrases of notices and page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "enable javascript", "javascript is disabled",
               "lorem ipsum", "privacy policy", "sign up for our newsletter", "skip to content", "terms of service",
               "terms of use")
#: Marks that separate the entries of a menu or a path.
SEPARATORS = "|»›•·>"
#: What a finished line ends in, before closing quotes and brackets.
ENDS = r"[.!?…:;。!?।؟]"
SYMBOLS = "[#*$%&|<>]"

_POSITION_BITS = 28


def line_passes(line: Column) -> Column:
    """Whether a line with words is text: finished, and neither menu, notice nor noise."""
    menu = f"(?:[{SEPARATORS}][^{SEPARATORS}]*+){{3}}"
    noise = rf"(?:(?:[#*$%&|<>~=^]{{2}}|!!)[^#*$%&|<>~=^!]*+){{3}}"
    finished = rf"{ENDS}[\"'”’»)\]]*+{BREAK}*+$"
    notice = "(?i)" + "|".join(BOILERPLATE)
    return line.rlike(finished) & ~line.rlike(menu) & ~line.rlike(noise) & ~line.rlike(notice)


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of three words found twice or more.

    Windows are sorted by part of a hash with their position in the low bits,
    so a sort of plain numbers finds the few that may repeat; those are then
    compared word by word.
    """
    def code(i: Column) -> Column:
        return F.shiftleft(F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
                           _POSITION_BITS).bitwiseOR(i.cast("long"))

    def head(x: Column) -> Column:
        return F.shiftright(x, _POSITION_BITS)

    def suspects(codes: Column) -> Column:
        return F.filter(codes, lambda x, k: (head(x) == head(F.get(codes, k - 1))) | (head(x) == head(F.get(codes, k + 1))))

    def window(code: Column) -> Column:
        i = code.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")
        return F.struct(F.array(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("words"), i.alias("at"))

    def repeats(windows: Column) -> Column:
        return F.sort_array(F.transform(F.filter(
            windows, lambda x, k: (x["words"] == F.get(windows, k - 1)["words"]) | (x["words"] == F.get(windows, k + 1)["words"])),
            lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3)))),
                           F.lit(0), lambda total, x: total + x)

    codes = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), code))
    exact = let(codes, lambda c: let(suspects(c), lambda s: F.when(F.size(s) == 0, F.lit(0)).otherwise(
        let(F.sort_array(F.transform(s, window)), lambda w: let(repeats(w), covered)))))
    return F.when(F.size(tokens) < 4, F.lit(0)).otherwise(exact).cast("long")


def assess(docs: DataFrame, *, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
           min_kept_percent: int = 50) -> DataFrame:
    """Measure and clean every document.

    Returns ``doc`` (a struct of all columns), the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (too few words, or too many in repeated windows),
    ``cleaned`` (the text of the lines that pass) and ``kept``: not
    ``base_failed``, and at least ``min_kept_percent`` of the characters in
    lines with a word stay. A null or blank text has no words and fails.
    """
    body = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(NOT_BREAK))
    measured = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        let(words(body), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(body, SYMBOLS.replace("[", "[^") + "+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join(x, "")).alias("chars"), F.filter(x, line_passes).alias("good"))).alias("l"))
    failed = (F.col("w.n_words") < min_words) | (
        100 * F.col("w.n_repeat_words") > max_repeat_percent * F.col("w.n_words"))
    enough = 100 * F.length(F.array_join("l.good", "")) >= min_kept_percent * F.col("l.chars")
    return measured.select("doc", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
                           failed.alias("base_failed"), (~failed & enough).alias("kept"),
                           F.array_join("l.good", "\n").alias("cleaned"))
