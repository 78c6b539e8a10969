"""Packing documents into training sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest. The
histogram of piece lengths, in units, is a cutting-stock problem: a linear
program over patterns (how many pieces of each length share a sequence), to
which a knapsack adds the most valuable pattern until none helps. Whole uses
of each pattern are filled from the ranked pieces, and the few pieces that
rounding leaves are placed by first fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.encoder import encoder
from cabcast.llm.frames import Slices, saved


def _best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of highest value that fits ``room``: an unbounded knapsack."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = sizes <= r
        total = np.where(fits, values + best[np.maximum(r - sizes, 0)], -1.0)
        k = int(total.argmax())
        best[r], last[r] = (total[k], k) if total[k] > best[r - 1] else (best[r - 1], -1)
    uses, r = np.zeros(len(sizes), int), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            uses[last[r]] += 1
            r -= sizes[last[r]]
    return best[room], uses


def cutting_plan(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern, so that every piece has a place.

    ``counts`` has the number of pieces by size, in units; at most ``room``
    sizes, so the work doesn't depend on the number of pieces. Returns pairs
    of uses and a pattern (pieces by size); in all they hold each size
    exactly as often as it occurs.
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n > 0))
    if not len(sizes):
        return []
    demand = np.array([counts[s] for s in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    uses = demand / np.diag(basis)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(prices, sizes, room)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        falls = change > 1e-9
        if not falls.any():
            break
        steps = np.where(falls, uses / np.where(falls, change, 1), np.inf)
        out = int(steps.argmin())
        step = max(steps[out], 0)
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        basis[:, out] = pattern
    left, plan = demand.astype(int), []
    for pattern, n in sorted(zip(basis.T.astype(int), uses), key=lambda x: -x[1]):
        whole = int(min(np.floor(n + 1e-6), (left[pattern > 0] // pattern[pattern > 0]).min()))
        if whole > 0:
            left -= whole * pattern
            plan.append((whole, {int(s): int(a) for s, a in zip(sizes, pattern) if a}))
    open_bins: list[tuple[int, dict[int, int]]] = []
    for size, n in sorted(zip(sizes.tolist(), left.tolist()), reverse=True):
        for _ in range(n):
            at = next((i for i, (free, _) in enumerate(open_bins) if free >= size), None)
            if at is None:
                open_bins.append((room, {}))
                at = len(open_bins) - 1
            free, held = open_bins[at]
            held[size] = held.get(size, 0) + 1
            open_bins[at] = (free - size, held)
    return plan + [(1, held) for _, held in open_bins]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, doc_id: str, text: str) -> DataFrame:
    """Every document's ids with ``end_id``, cut at multiples of ``length``."""
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    names = ["start", "length", "ids_crc32", "doc_tokens"]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            owner, out = [], []
            for k, ids in enumerate(encode([x or "" for x in batch.column("text").to_pylist()])):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    owner.append(k)
                    out.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            values = np.array(out, np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), *[pa.array(values[:, i]) for i in range(len(names))]],
                ["doc_id", *names])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{x} long" for x in names))


def pack(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", length: int = 4096,
         end_id: int = 2, unit: int = 16) -> DataFrame:
    """Where each piece of each document lies.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    (in the sequence, without gaps). A null or empty text is its end id
    alone. Equal rows are packed separately. Only the histogram of lengths,
    ``length / unit`` counts, comes to the driver.
    """
    spark, room = docs.sparkSession, length // unit
    pieces = saved(token_pieces(docs, tokenizer, end_id, length, doc_id, text), "token_pieces")
    sized = pieces.withColumns({"units": F.ceil(F.col("length") / unit).cast("int"), "one": F.lit(1),
                                "drawn": F.xxhash64("doc_id", "start")})
    slices = Slices("units", "drawn", "one")
    sums = saved(slices.sums(sized), "piece_slices")
    counts = {r["group"]: r["n"] for r in sums.groupBy("group").agg(F.sum("total").alias("n")).collect()}
    taken, rows, first = dict.fromkeys(counts, 0), [], 0
    for uses, pattern in cutting_plan(counts, room):
        for size, each in pattern.items():
            rows.append((size, taken[size], taken[size] + uses * each, each, first))
            taken[size] += uses * each
        first += uses
    places = spark.createDataFrame(rows, "size int, from_rank long, to_rank long, each long, first long")
    ranked = slices.before(sized, sums, ["ids_crc32"])
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "before").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranked.join(F.broadcast(places), (F.col("units") == F.col("size")) & (F.col("before") >= F.col("from_rank"))
                        & (F.col("before") < F.col("to_rank")))
            .withColumn("sequence_id", F.col("first") + F.expr("(before - from_rank) div each"))
            .withColumn("offset", F.sum("length").over(inside) - F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
