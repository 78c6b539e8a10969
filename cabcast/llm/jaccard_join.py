"""Joining near-duplicate texts by the Jaccard similarity of their word n-grams.

Equal sets are collapsed first. The others are dealt into packs so that texts
as similar as asked for meet: they agree on a triple of minimum hashes, but
for one pair in ten thousand million. Within a pack a T-occurrence search
finds, for each text, those that hold the required number of its n-grams:
short inverted lists are merged and counted, long ones are only probed for
the texts that the merge leaves in the running (DivideSkip). Every link is
checked on the whole sets.

Joins are merge joins, since tables of ids that are small when stored can
take much of the driver's memory when they are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.components import components
from cabcast.llm.frames import same, saved

_random = np.random.Generator(np.random.PCG64(20210131))
_BYTE, _ODD = (_random.integers(0, 2**64, n, np.uint64) | np.uint64(1) for n in (256, 4096))
_BREAK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Triples of minimum hashes for each text: texts of similarity 0.85 share none with probability (1 - 0.85^3)^24.
BANDS, ROWS = 24, 3
#: Texts of one pack; larger groups are split into pairs of chunks of this size.
PACK = 1024
#: Places in packs that are sent to every task, at about 60 bytes each, so that only texts with candidates move.
BROADCAST_PLACES = 100_000
#: Inverted lists of at least this length may be probed instead of merged.
LONG = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, A-Z in lower case.

    A text of fewer words is one run; one without words has none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = ~_BREAK[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = _ODD[at % len(_ODD)] + (at // len(_ODD)).astype(np.uint64) * np.uint64(2)
    words = _mixed(np.add.reduceat(_BYTE[data[inside]] * powers, first) + lengths.astype(np.uint64))
    n = min(width, len(words))
    runs = sum((words[i:len(words) - n + 1 + i] * _ODD[i] for i in range(n)), np.uint64(n))
    return np.unique(_mixed(runs))


def _minimum_keys(found: np.ndarray) -> np.ndarray:
    lows = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for i in range(0, len(found), 8192):
        lows = np.minimum(lows, (found[None, i:i + 8192] * _ODD[-BANDS * ROWS:, None]).min(axis=1))
    by_band = (lows.reshape(BANDS, ROWS) * _ODD[:ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    return _mixed(by_band).view(np.int64)


def linked(sets: list[np.ndarray], chunk: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all similar sets; none whose ends are connected already.

    If ``chunk`` has two values, only pairs across them are looked at.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side, across = [sets[i] for i in order], chunk[order], len(set(chunk.tolist())) > 1
    sizes = np.array([len(s) for s in sets])
    grams, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(which, kind="stable")]
    ends = np.cumsum(np.bincount(which, minlength=len(grams)))
    starts = np.concatenate(([0], ends[:-1]))
    first = np.cumsum(sizes) - sizes
    root = np.arange(len(sets))

    for q in range(1, len(sets)):
        own = which[first[q]:first[q] + sizes[q]]
        lengths = ends[own] - starts[own]
        own = own[lengths > 1]
        needed = -(-percent * sizes[q] // 100)
        if len(own) < needed:
            continue
        own = own[np.argsort(ends[own] - starts[own])]
        n_long = min(int((ends[own] - starts[own] >= LONG).sum()), needed - 1)
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        count = np.bincount(np.concatenate([owner[starts[g]:ends[g]] for g in short]), minlength=len(sets))[:q]
        allowed = (count >= needed - n_long) & (100 * sizes[:q] >= percent * sizes[q]) & (root[:q] != root[q])
        near = np.flatnonzero(allowed & (side[:q] != side[q]) if across else allowed)
        hits = count[near]
        for k, g in enumerate(long):
            if not len(near):
                break
            held = owner[starts[g]:ends[g]]
            hits += held[np.minimum(np.searchsorted(held, near), len(held) - 1)] == near
            open_ = hits >= needed - (n_long - k - 1)
            near, hits = near[open_], hits[open_]
        for r in near[100 * hits >= percent * (sizes[q] + sizes[near] - hits)]:
            if root[r] != root[q]:
                root[root == root[q]] = root[r]
                yield int(order[q]), int(order[r])


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words) and
    ``component_id``: the smallest id reachable over links, where two
    documents link if they share at least ``percent`` of all their runs.
    Null, empty and blank texts link with nothing. Rows that repeat an id are
    returned each; a row without an id can only join the group of equal texts.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(x.as_py(), width) for x in batch.column("text")]
            sums = np.array([(len(s), _mixed(s + np.uint64(1)).sum().astype(np.uint64).view(np.int64),
                              np.bitwise_xor.reduce(s).view(np.int64)) for s in found], np.int64).reshape(-1, 3)
            keys = pa.array([_minimum_keys(s) if len(s) else None for s in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums.T.copy()), keys],
                                             ["doc_id", "n_shingles", "s1", "s2", "keys"])

    same_set = ["n_shingles", "s1", "s2"]
    sets = saved(rows.mapInArrow(summarise, f"doc_id {kind}, n_shingles long, s1 long, s2 long, keys array<long>"), "shingle_sets")
    first = saved(sets.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first")), "equal_sets")
    keyed = (sets.join(first.hint("merge"), same_set).where("doc_id = first").select("doc_id", F.explode("keys").alias("key")).distinct())
    met = keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    groups = saved(components(keyed.join(met.hint("merge"), "key").select("a", F.col("doc_id").alias("b"))), "candidate_groups")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / PACK).cast("int").alias("chunks"))
    packs = max(1, 2 * groups.count() // PACK)
    small = F.col("chunks") == 1
    dealt = (groups.join(sizes.hint("merge"), "component")
             .withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("node", "chunk", small.alias("small"),
                     F.when(small, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.xxhash64("component")).alias("pack"),
                     F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j")))

    dealt = saved(dealt, "packs")
    dealt = dealt.hint("broadcast" if dealt.count() <= BROADCAST_PLACES else "merge")

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("node")
        found = [shingles(x.as_py(), width) for x in table.column("text")]
        pairs = np.array(list(linked(found, table.column("chunk").to_numpy(), percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(pairs[:, 0])), "b": ids.take(pa.array(pairs[:, 1]))})

    links = (dealt.join(rows, dealt["node"] == rows["doc_id"]).select("small", "pack", "i", "j", "node", "chunk", "text")
             .groupBy("small", "pack", "i", "j").applyInArrow(search, f"a {kind}, b {kind}"))
    grouped = components(links)
    equal = sets.drop("keys").join(first.hint("merge"), same_set, "left")
    return (equal.join(grouped.hint("merge"), same(equal["first"], grouped["node"]), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))
