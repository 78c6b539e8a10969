"""Aligning the tokens of two tokenizers over the same texts.

Where a single space parts two visible characters, a token of each tokenizer
ends and the next one starts with the space. The text is cut there, so it falls
into short windows, mostly words. Windows recur, so the tokens and the alignment
of each are worked out once, together with those of other new windows, and
remembered by its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.encoder import Encoder
from cabcast.llm.frames import in_parts, saved
from cabcast.llm.pieces import Memory, PieceModel

#: Linked id pairs that are broadcast to score texts, at about 40 bytes each; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
#: Windows of more characters are aligned each time, so that the memory of windows stays small.
_LONGEST_KEPT = 64
#: Where windows start, and white space that keeps a space from starting one.
_ANCHOR, _WIDE = re.compile(r"(?<=\S)(?= \S)"), re.compile(r" (?:\s|\Z)|\s ")
#: Texts aligned before their results are passed on.
_AT_ONCE = 200
_LINKS = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]


class Alignment(NamedTuple):
    """The number of tokens by each tokenizer, the groups, and the links: for each a pair of ids as one 64-bit number."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


Windows = list[tuple[bytes, bytes]]
#: Stands for a text without tokens, or one that a tokenizer spells differently.
_NO_TOKENS = Alignment(0, 0, 0, "", b"")


class Aligner:
    """Aligns texts by a byte-level tokenizer (a) and a piece model (b), which puts a space before each text."""

    def __init__(self, tokenizer: str, model: bytes, remembered: int = 250_000):
        self._a, self._b = Encoder(tokenizer, plain=True), PieceModel(model, remembered // 16)
        self._spelled = self._a.spelled(), self._b.spelled
        self._sizes = [np.array([len(x) for x in spelled]) for spelled in self._spelled]
        self._spaced = np.array([x[:1] == b" " for x in self._spelled[0]])
        self._many = max(map(len, self._spelled))
        #: Ids as text with each mark that may follow them: within a side, between sides, after a group.
        self._numbers = [f"{i}{mark}" for mark in ",|;" for i in range(self._many)]
        self._known = Memory(remembered)

    def align(self, windows: Windows) -> list[Alignment]:
        """Group the tokens of each window, and link those that share a byte.

        Windows are laid end to end. Between two ends of tokens, whichever
        tokenizer they belong to, lies one link; where both end, a group does.
        """
        ids = [np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in zip(*windows)]
        ends = [np.cumsum(sizes[x]) for sizes, x in zip(self._sizes, ids)]
        places = np.sort(np.concatenate(ends), kind="stable")
        again = places[1:] == places[:-1]
        every, both = places[np.append(~again, True)], places[1:][again]
        a, b = (x[np.searchsorted(e, every)] for x, e in zip(ids, ends))
        links = (a << 32 | b).tobytes()
        stops = [np.searchsorted(e, both, "right") for e in ends]
        n_a, n_b = (np.diff(x, prepend=0) for x in stops)
        # In the text of a group, tokens of a come before those of b.
        places = np.arange(len(ids[0])) + np.repeat(stops[1] - n_b, n_a), np.arange(len(ids[1])) + np.repeat(stops[0], n_b)
        named = np.empty(sum(map(len, ids)), np.int64)
        for i, (x, place, stop) in enumerate(zip(ids, places, stops), 1):
            named[place] = x
            named[place[stop - 1]] += i * self._many
        names = [self._numbers[i] for i in named.tolist()]
        at_name = np.cumsum([0, *(len(a) + len(b) for a, b in windows)]) // 4
        last = ends[0][np.cumsum([len(x) // 4 for x, _ in windows]) - 1]
        at_link, at_group = ([0, *np.searchsorted(x, last, "right").tolist()] for x in (every, both))
        return [Alignment(len(a) // 4, len(b) // 4, h - g, "".join(names[k:m])[:-1], links[8 * i:8 * j])
                for (a, b), (g, h), (i, j), (k, m) in zip(windows, pairwise(at_group), pairwise(at_link), pairwise(at_name.tolist()))]

    @staticmethod
    def _windows(text: str) -> list[str]:
        """A text, with a space before it, cut at its anchors."""
        whole = " " + text
        if "\0" in text or _WIDE.search(whole):
            return _ANCHOR.split(whole)
        return (" " + text.replace(" ", "\0 ")).split("\0")

    def _encoded(self, windows: list[str]) -> Windows:
        """The ids of each window by both tokenizers."""
        # Windows with no space but the first are given to the tokenizer in a row: each starts with the next space.
        plain = [x for x in windows if x.rfind(" ") == 0 and not (x[1].isspace() or x[-1].isspace())]
        (row,) = self._a.whole(["".join(plain)])
        starts = (4 * np.flatnonzero(self._spaced[np.frombuffer(row, "<u4")])).tolist()
        a = dict(zip(plain, [row[i:j] for i, j in pairwise([*starts, len(row)])], strict=True))
        rest = [x for x in windows if x not in a]
        a.update(zip(rest, self._a.whole(rest)))
        words = [x for x in plain if "\n" not in x]
        b = dict(zip(words, self._b.words([x[1:] for x in words])))
        rest = [x for x in windows if x not in b]
        b.update(zip(rest, self._b.encode([x[1:] for x in rest], together=max(1, len(rest)))))
        return [(a[x], b[x]) for x in windows]

    def _exact(self, windows: list[str], found: Windows) -> list[bool]:
        """Whether the tokens of both tokenizers spell each window."""
        texts = [x.encode() for x in windows]
        exact = [True] * len(texts)
        for spelled, sizes, ids in zip(self._spelled, self._sizes, zip(*found)):
            every = np.frombuffer(b"".join(ids), "<u4")
            whole = b"".join([spelled[i] for i in every.tolist()])
            ends = np.append(0, np.cumsum(sizes[every]))[np.cumsum([0, *(len(x) // 4 for x in ids)])].tolist()
            exact = [so_far and whole[i:j] == text for so_far, (i, j), text in zip(exact, pairwise(ends), texts)]
        return exact

    def _learn(self, windows: list[str]) -> None:
        """Remember the alignments of new windows."""
        found = self._encoded(windows)
        exact = self._exact(windows, found)
        self._known.update((x, _NO_TOKENS) for x, same in zip(windows, exact) if not same)
        if any(exact):
            self._known.update(zip([x for x, same in zip(windows, exact) if same], self.align([x for x, same in zip(found, exact) if same])))

    def __call__(self, texts: list[str]) -> Iterator[Alignment]:
        """The alignment of each text. It has no tokens if the text is empty or a tokenizer spells it differently."""
        known = self._known
        for i in range(0, len(texts), _AT_ONCE):
            split = [self._windows(x) if x else [] for x in texts[i:i + _AT_ONCE]]
            known.age()
            new = [x for x in set().union(*split) if known[x] is None]
            if new:
                self._learn(new)
            for windows in split:
                n_a, n_b, n_groups, groups, links = zip(*[known[x] for x in windows] or [_NO_TOKENS])
                yield Alignment(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)) if all(n_a) else _NO_TOKENS
            for x in new:
                if len(x) > _LONGEST_KEPT:
                    del known[x]


@lru_cache(1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """The process's aligner for two tokenizers, kept between tasks."""
    return Aligner(tokenizer, model)


def alignment(text: Column, tokenizer: str, model: bytes) -> Column:
    """How the tokens of two tokenizers line up over a text.

    ``tokenizer`` is the content of a byte-level tokenizer's .json file, which
    is given the text after a space, and ``model`` that of a piece model, which
    adds the space itself. Names of special tokens are ordinary text. Returns a struct:

    * ``n_a``, ``n_b``: the number of tokens of each
    * ``n_groups``, ``groups``: the smallest groups that end at the same byte,
      as ``a1,a2|b1;a3|b2,b3`` in ids
    * ``n_links``, ``links``: pairs of tokens that share a byte, by ids ``a``
      and ``b``, with how often the pair occurs, ``n``

    Null and empty texts, and texts that either tokenizer can't spell exactly,
    have no tokens.
    """
    @F.arrow_udf("n_a long, n_b long, n_groups long, groups string, n_links long, links array<struct<a: int, b: int, n: int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(part, in_parts(batches, _AT_ONCE))

    def part(texts: pa.Array) -> pa.Array:
        rows, pairs = [], []
        for found in aligner(tokenizer, model)([x or "" for x in texts.to_pylist()]):
            pairs.append(np.unique(np.frombuffer(found.links, np.int64), return_counts=True))
            rows.append((*found[:4], len(found.links) // 8))
        keys, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*pairs) if pairs else ([], [])))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (keys >> 32, keys & 0xFFFFFFFF, counts)],
                                           fields=list(_LINKS))
        ends = pa.array(np.cumsum([0, *(len(x) for x, _ in pairs)]), pa.int32())
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 5, _KINDS)]
        return pa.StructArray.from_arrays([*columns, pa.ListArray.from_arrays(ends, links)],
                                          ["n_a", "n_b", "n_groups", "groups", "n_links", "links"])

    return found(text)


def link_counts(links: Column, rows: DataFrame) -> DataFrame:
    """In how many rows each pair (``a``, ``b``) is linked, and whether that is the most for its ``a``."""
    counts = (rows.select(F.explode(links).alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("count")))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def score_links(rows: DataFrame, *, links: str = "links") -> DataFrame:
    """Add to each row how well its links agree with those of all rows.

    ``n_best`` is the number of its links to the counterpart that their first
    id has in most rows, ties included; ``count_sum`` adds up the number of
    rows that hold each link. Both are 0 for a row without links. ``rows`` has
    a column of links as :func:`alignment` gives them, which goes.
    """
    stored = saved(rows.withColumn("link_row", F.monotonically_increasing_id()), "alignments")
    counts = saved(link_counts(F.col(links), stored), "link_counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    kept = [x for x in rows.columns if x != links]
    each = stored.select("link_row", F.explode(links).alias("link")).select("link_row", "link.*")
    sums = (each.join(counts, ["a", "b"]).groupBy("link_row")
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return (stored.select("link_row", *kept).join(sums, "link_row", "left")
            .select(*kept, *(F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("n_best", "count_sum"))))
