"""Exact top-k search by inner product in three phases with a uniform threshold.

Every vector is split into slices, and each block of candidates keeps one score list per slice. A
candidate's score is the sum of its slices' scores, so a candidate that reaches a total t reaches
t / slices in at least one list.

1. Each list nominates its best entries; their full scores give every query a cutoff, the k-th best
   total seen, which the true k-th best can't be below.
2. The cutoff goes out with the query, and each list collects all entries that reach its share.
3. Only for those the remaining slices are scored, which settles the exact result.

Queries and candidates meet in blocks of bounded size, so no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

SLICES = 2
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024
RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """`key` and vector, with every component x turned into floor(scale * x).

    Rows whose vector is null or empty, or holds a null or non-finite component, are left out.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite).select(
        F.col(key).alias("vec_id"),
        F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table["vector"].combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _slice_products(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Exact integer products per slice: in floating point while all sums stay below 2**53."""
    largest = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    bounds = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ candidates[:, a:b].astype(kind).T
            for a, b in zip(bounds, bounds[1:])]


def _best(query: np.ndarray, candidate: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller candidate."""
    order = np.lexsort((candidate, -score, query))
    ordered = query[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def _entries(queries: pa.Table, candidates: pa.Table, rows: np.ndarray, columns: np.ndarray,
             score: np.ndarray, k: int) -> pa.Table:
    query, found = queries["vec_id"].to_numpy()[rows], candidates["vec_id"].to_numpy()[columns]
    other = query != found
    query, found, score = query[other], found[other], score[other].astype(np.int64)
    keep = _best(query, found, score, k)
    return pa.table({"query_id": query[keep], "vec_id": found[keep], "score": score[keep]})


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates of every query: query_id, rank from 1, vec_id and score.

    Both inputs have vec_id (unique, not null) and vector (integers, all of one length), as
    `integer_vectors` returns them. A query is never its own result. Equal scores go to the smaller
    vec_id. With fewer than k candidates, all are returned; scores must fit a 64-bit integer.
    """
    spark = vectors.sparkSession
    vectors, queries = materialize(vectors, "vectors"), materialize(queries, "queries")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    blocks = max(-(-vectors.count() // CANDIDATES_PER_BLOCK), -(-tasks // query_blocks))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    keys = ["_candidates", "_queries"]
    candidates = dealt(vectors, keys[0], blocks, keys[1], query_blocks).groupBy(*keys)

    def meet(asked: DataFrame, compare) -> DataFrame:
        sides = candidates.cogroup(dealt(asked, keys[1], query_blocks, keys[0], blocks)
                                   .groupBy(*keys))
        return sides.applyInArrow(
            lambda c, q: compare(c, q) if len(c) and len(q) else
            pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")}), RESULT)

    def nominate(c: pa.Table, q: pa.Table) -> pa.Table:
        slices = _slice_products(_matrix(q), _matrix(c))
        few = min(k + 1, len(c))
        picked = np.concatenate([np.argpartition(-s, few - 1, axis=1)[:, :few] for s in slices], 1)
        cells = np.unique(np.arange(len(q))[:, None] * len(c) + picked)
        rows, columns = np.divmod(cells, len(c))
        return _entries(q, c, rows, columns, sum(s[rows, columns] for s in slices), k)

    def collect(c: pa.Table, q: pa.Table) -> pa.Table:
        asked, offered = _matrix(q), _matrix(c)
        slices = _slice_products(asked, offered)
        cutoff = q["cutoff"].to_numpy(zero_copy_only=False).astype(float)
        cutoff = np.where(np.isnan(cutoff), -np.inf, cutoff)
        enough = np.zeros(slices[0].shape, bool)
        for part in slices:
            enough |= part * float(len(slices)) >= cutoff[:, None]
        rows, columns = np.nonzero(enough)
        score = sum(part[rows, columns] for part in slices)
        reach = score >= cutoff[rows]
        return _entries(q, c, rows[reach], columns[reach], score[reach], k)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = F.row_number().over(by_score)
    cutoffs = meet(queries, nominate).withColumn("rank", ranked).where(F.col("rank") <= k).groupBy(
        "query_id").agg(F.max(F.when(F.col("rank") == k, F.col("score"))).alias("cutoff"))
    asked = materialize(
        queries.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"), "cutoffs")
    return meet(asked, collect).withColumn("rank", ranked).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
