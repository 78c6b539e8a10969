"""Approximate nearest neighbours by collision counting.

Vectors are projected on random lines and each line keeps its projections
sorted. A window around the query's own projection widens step by step on
all lines at once (virtual rehashing); a vector that falls into the windows
of enough lines is verified by its exact cosine. The search of a query ends
when it has verified enough vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines, and the share of them on which a vector must collide to be verified.
LINES, SHARE = 96, 0.7
#: First half-width of the windows, in standard deviations of the projections, and its growth.
WIDTH, GROWTH = 1.1, 1.1
#: Vectors verified for each query in a block, however few it holds.
LEAST = 300
#: Vectors of a block, and queries searched in it together.
BLOCK, QUERIES = 8192, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, and one that is not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           verify: float) -> list[tuple[int, int, float]]:
    """For each query the ``k`` nearest found: its row, the vector's id and the cosine.

    ``own`` holds the queries' ids, which are not among their results.
    Widens windows until the share ``verify`` of all vectors is verified.
    """
    lines = np.random.Generator(np.random.PCG64(7)).standard_normal((vectors.shape[1], LINES))
    length, query_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    spots, centres = (vectors / length[:, None]) @ lines, (queries / query_length[:, None]) @ lines
    ranked, n = np.sort(spots, axis=0), len(ids)
    place = np.empty((LINES, n), np.uint16)
    for line, order in enumerate(np.argsort(spots, axis=0, kind="stable").T):
        place[line, order] = np.arange(n)
    needed, enough = SHARE * LINES, min(n, max(LEAST, int(verify * n)))
    verified: list[np.ndarray] = [np.arange(0)] * len(queries)
    active, half = np.arange(len(queries)), WIDTH
    moved, inside = np.empty_like(place), np.empty(place.shape, bool)
    while len(active):
        low, high = (np.stack([np.searchsorted(ranked[:, line], centres[active, line] + way * half) for line in range(LINES)])
                     for way in (-1, 1))
        for q, first, last in zip(active, low.T.astype(np.uint16), high.T.astype(np.uint16)):
            np.less(np.subtract(place, first[:, None], out=moved), (last - first)[:, None], out=inside)
            verified[q] = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= needed)
        active = np.array([q for q in active if len(verified[q]) < enough], int)
        half *= GROWTH
    out = []
    for q in range(len(queries)):
        near = verified[q][ids[verified[q]] != own[q]]
        score = (vectors[near] @ queries[q]) / (length[near] * query_length[q])
        out += [(q, int(ids[near[i]]), float(score[i])) for i in np.lexsort((ids[near], -score))[:k]]
    return out


def nearest(vectors: DataFrame, is_query: Column, *, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 5,
            verify: float = 0.08) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; equal scores are ranked by id. Every vector
    is indexed, in blocks that each meet all queries. Null and zero vectors,
    those with null or not finite components and those without an id take no
    part. Only vectors of equal length are compared. A query that occurs
    twice is searched once; its own id is never a result.
    """
    rows = vectors.where(usable(F.col(embedding)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"),
        F.size(embedding).alias("d"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = -(-n_rows // BLOCK) or 1, -(-n_queries // QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def deal(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    stored = rows.select("d", deal(blocks).alias("block"), every(parts).alias("part"), "id", "v")
    asked = (rows.where("asks").dropDuplicates(["id"])
             .select("d", every(blocks).alias("block"), deal(parts).alias("part"), "id", "v"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("v").combine_chunks()
        return flat.flatten().to_numpy().reshape(len(flat), -1)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        own = left.column("id").to_numpy()
        found = search(matrix(left), own, matrix(right), right.column("id").to_numpy(), k, verify)
        return pa.table([[own[q] for q, _, _ in found], [i for _, i, _ in found], [s for _, _, s in found]], schema=schema)

    found = asked.groupBy("d", "block", "part").cogroup(stored.groupBy("d", "block", "part")).applyInArrow(
        meet, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
