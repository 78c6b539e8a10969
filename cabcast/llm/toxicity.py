"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each model reads a document's
words and the probabilities of the categories before its own. In training
those come from models that have not seen the document, as they will in use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
#: Hashed words, and how many of them a model uses: those that tell its category best.
BUCKETS, CHOSEN = 2**17, 300


class Link(NamedTuple):
    """One category's model: chosen buckets with their weights, then earlier categories, then the offset."""

    buckets: np.ndarray
    weights: np.ndarray

    def probability(self, docs: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        dense = np.zeros(BUCKETS)
        dense[self.buckets] = self.weights[:len(self.buckets)]
        score = np.array([dense[d].sum() for d in docs]) + earlier @ self.weights[len(self.buckets):-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def buckets(text: str | None) -> np.ndarray:
    """The distinct hashed words of a whole text, in lower case."""
    return np.fromiter({crc32(w.encode("utf-8", "replace")) % BUCKETS for w in set(_WORD.findall((text or "").lower()))}, int)


def _fit(docs: list[np.ndarray], earlier: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> Link:
    """Ridge logistic regression by Newton's method."""
    owner, words = np.repeat(np.arange(len(docs)), [len(d) for d in docs]), np.concatenate([*docs, np.zeros(0, int)])
    yes = np.bincount(words, y[owner], BUCKETS)
    all_ = np.bincount(words, minlength=BUCKETS)
    rate = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    telling = np.abs(yes - rate * all_) / np.sqrt(rate * (1 - rate) * all_ + 1)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:CHOSEN])
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(docs), len(chosen) + earlier.shape[1] + 1))
    used = column[words] >= 0
    x[owner[used], column[words[used]]] = 1
    x[:, len(chosen):-1], x[:, -1] = earlier, 1
    held = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    w[-1] = np.log(rate / (1 - rate))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + held, x.T @ (p - y) + held @ w)
    return Link(chosen, w)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], *, doc_id: str = "doc_id", text: str = "text",
          max_examples: int = 10_000, folds: int = 3) -> list[Link]:
    """Fit a chain on about ``max_examples`` labelled documents at most, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the
    order of the chain. Rows with a null label or text are left out. Without
    examples of both values a category's model gives its rate.
    """
    named = labels.select(labels[doc_id].alias("id"), *[labels[c].cast("double").alias(f"y{i}") for i, c in enumerate(categories)]).dropna()
    share = min(1.0, max_examples / max(1, named.count()))
    drawn = named.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).dropna()
    hashed = F.pandas_udf(lambda x: x.map(buckets), "array<int>")
    # The sample's size is bounded by max_examples, so it can go to every task.
    rows = texts.join(F.broadcast(drawn), "id").select(
        "id", *[f"y{i}" for i in range(len(categories))], hashed("text").alias("words")).toPandas().sort_values("id")
    seen, fold = [np.asarray(x, int) for x in rows["words"]], np.arange(len(rows)) % folds
    chain, earlier = [], np.zeros((len(rows), 0))
    for i in range(len(categories)):
        y = rows[f"y{i}"].to_numpy()
        if not len(y):
            return [Link(np.zeros(0, int), np.array([0.0] * k + [-30.0])) for k in range(len(categories))]
        chain.append(_fit(seen, earlier, y))
        unseen = np.zeros(len(rows))
        for k in range(folds):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(rest) and len(own):
                unseen[own] = _fit([seen[j] for j in rest], earlier[rest], y[rest]).probability([seen[j] for j in own], earlier[own])
        earlier = np.column_stack((earlier, unseen))
    return chain


def toxicity(text: Column, chain: list[Link], categories: list[str]) -> Column:
    """A struct with the probability of each category; a null text counts as the empty one."""
    @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            docs, found = [buckets(t) for t in texts], np.zeros((len(texts), 0))
            for link in chain:
                found = np.column_stack((found, link.probability(docs, found)))
            yield pd.DataFrame(found, columns=categories)

    return predict(text)
