"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter sequences in order. A
document gets the language whose profile its own list is least out of place
against: each n-gram adds the difference of its two ranks, or the full
profile length if the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_EDGE = 1


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's sequences of one to three letters, with edges of words, and their counts.

    A sequence is one number: 21 bits for each code point.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    points = np.where(_letters()[points], points, _EDGE).astype(np.int64)
    a = np.concatenate(([_EDGE], points, [_EDGE]))
    one, two = a[1:-1], a[:-1] << 21 | a[1:]
    three = two[:-1] << 21 | a[2:]
    inner = one != _EDGE
    return np.unique(np.concatenate((one[inner], two[(a[:-1] != _EDGE) | (a[1:] != _EDGE)], three[inner])), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(examples: DataFrame, *, text: str = "text", lang: str = "lang", per_language: int = 5000,
                   size: int = 400) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams, most frequent first.

    Learns from a sample of about ``per_language`` documents of each language
    at most, drawn by a hash of the text. Rows without text or language
    teach nothing.
    """
    rows = examples.select(examples[lang].cast("string").alias("lang"), examples[text].alias("text")).dropna()
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                grams, counts = map(np.concatenate, zip(*map(ngrams, texts)))
                found, at = np.unique(grams, return_inverse=True)
                yield pd.DataFrame({"lang": name, "gram": found, "n": np.bincount(at, counts, len(found)).astype(np.int64)})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (rows.where(drawn).mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= size))
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang_pred`` and ``score``, 1 for a text in the profile's very order.

    ``und`` with score 0 if the text is null or has no letter, or if no
    language was learned. Ties go to the name that sorts first.
    """
    names = sorted(profiles)
    size = max(map(len, profiles.values()), default=1)
    grams = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names] or [np.zeros(1, np.int64)]))
    ranks = np.full((len(names), len(grams)), -1)
    for i, n in enumerate(names):
        ranks[i, np.searchsorted(grams, profiles[n])] = np.arange(len(profiles[n]))

    def best(value: str | None) -> tuple[str, float]:
        found, counts = ngrams(value) if value and names else ((), ())
        if not len(found):
            return UNKNOWN, 0.0
        own = _ranked(found, counts, size)
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        theirs = np.where(grams[at] == own, ranks[:, at], -1)
        moved = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
        k = int(moved.argmin())
        return names[k], float(1 - moved[k] / (size * len(own)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(x) for x in texts], columns=["lang_pred", "score"])

    return predict(text)
