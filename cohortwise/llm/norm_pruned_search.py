"""Exact largest inner products, looking at long vectors first and pruning by partial sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task at most, on average.
CANDIDATES, QUERIES = 16_384, 4_096
#: Candidates compared at once.
STEP = 512
#: Vectors that the rotation is worked out from; it makes pruning better and can't change a result.
ROTATION_SAMPLE = 4_096
EXACT = 2.0 ** 53


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """Id and floor(scale * x) of each vector that is complete and finite, as whole numbers in doubles."""
    x = F.col(vector_col)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (df.where(F.col(id_col).isNotNull() & x.isNotNull() & ~odd)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of equal width; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without repeated ids; of several vectors with one id the smallest stays, by its first components that differ."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort((*vectors.T[::-1], ids))
    first = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[first], vectors[first]


def rotation(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose first columns hold most of the vectors' length, from their singular value decomposition."""
    return np.linalg.svd(sample, full_matrices=True)[2].T if len(sample) else np.eye(sample.shape[1])


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k largest inner products of each query, ties to the smaller id: query rows, ids and scores.

    The first few rotated dimensions give a partial sum; the lengths of what is left
    bound the rest (Cauchy-Schwarz). Only pairs whose bound reaches a query's k-th
    best score so far are multiplied out.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    own = np.linalg.norm(queries, axis=1)
    if len(ids) and len(own) and lengths[0] * own.max() >= EXACT:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    first = max(1, turn.shape[0] // 4)
    q, v = queries @ turn[:, :first], vectors @ turn[:, :first]
    q_rest = np.sqrt(np.maximum(own ** 2 - (q ** 2).sum(1), 0))
    v_rest = np.sqrt(np.maximum(lengths ** 2 - (v ** 2).sum(1), 0))
    rows, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    floor = np.full(len(own), -np.inf)
    for at in range(0, len(ids), STEP):
        slack = 1e-6 * (1 + own * lengths[at])
        open_rows = np.flatnonzero(own * lengths[at] + slack >= floor)
        if not len(open_rows):
            break  # no later vector is longer
        part = slice(at, at + STEP)
        bound = q[open_rows] @ v[part].T + np.outer(q_rest[open_rows], v_rest[part]) + slack[open_rows, None]
        r, c = np.nonzero(bound >= floor[open_rows, None])
        if len(r) * 8 > bound.size:
            new = (queries[open_rows] @ vectors[part].T)[r, c]
        else:
            new = np.einsum("ij,ij->i", queries[open_rows[r]], vectors[part][c])
        r = open_rows[r]
        good = (new >= floor[r]) & (ids[part][c] != query_ids[r])
        rows = np.concatenate([rows, r[good]])
        found = np.concatenate([found, ids[part][c[good]]])
        scores = np.concatenate([scores, new[good].astype(np.int64)])
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, found, scores, rank = (x[rank < k] for x in (rows, found, scores, rank))
        last = rank == k - 1
        floor[rows[last]] = scores[last]
    return rows, found, scores


def top_products(df: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of df that is_query holds for, the k other rows with the largest inner products.

    Components count as floor(scale * x). Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id; shorter vectors
    are filled up with zeros. Repeated rows count once; of different vectors with one
    id, the smallest counts, by the first components that differ. Returns query_id, rank from 1, the id under its own
    name, and score, with ties to the smaller id.

    Queries and candidates are dealt into groups, and each group of queries meets each
    group of candidates in a task of its own, whose best are merged at the end.
    """
    vectors = whole_vectors(df, id_col, vector_col, scale)
    queries = whole_vectors(df.where(is_query), id_col, vector_col, scale)
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, groups = -(-queries.count() // QUERIES) or 1, -(-n // CANDIDATES) or 1
    width = width or 1
    turn = rotation(matrix(vectors.select("vector").limit(ROTATION_SAMPLE).toArrow()["vector"], width))

    def deal(rows: DataFrame, mine: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(mine, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        # groups are dealt by id, so all rows with one id meet here
        ids, asked = one_per_id(left["id"].to_numpy(), matrix(left["vector"], width))
        rows, found, scores = best(ids, asked, *one_per_id(right["id"].to_numpy(), matrix(right["vector"], width)), turn, k)
        return pa.table({"query_id": ids[rows], "found": found, "score": scores})

    met = (deal(queries, "block", blocks, "part", groups).groupBy("block", "part")
           .cogroup(deal(vectors, "part", groups, "block", blocks).groupBy("block", "part"))
           .applyInArrow(meet, "query_id long, found long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(id_col), "score"))
