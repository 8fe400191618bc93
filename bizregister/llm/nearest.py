"""Exact top-k search by inner product, with a KD-tree in every shard.

Vectors are dealt to shards of bounded size by the hash of their id. A shard
splits its vectors at the median of their widest component until few are left,
and keeps the tight bounding box of each leaf. The best score that a query can
reach in a box follows from the box's corners, so a query visits leaves from the
best bound down and stops at the first that can't beat its k-th best score.

Queries first search one shard. The k-th score found there travels with them to
all other shards, which then skip every leaf below it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizregister.llm.storage import materialise

#: Vectors in a shard, and in a leaf of its tree.
SHARD, LEAF = 20_000, 512
#: Queries that a task receives, about, and those that it searches for together.
ASKED, TOGETHER = 20_000, 512
LOWEST = -np.iinfo(np.int64).max


class Tree(NamedTuple):
    """Leaves of a KD-tree: rows[starts[i]:starts[i + 1]] lie in the box from low[i] to high[i]."""

    rows: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build(vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """Split at medians until each part has at most ``leaf`` rows."""
    todo, done = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            done.append(rows)
            continue
        widest = np.ptp(vectors[rows], axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(vectors[rows, widest], half)
        todo += [rows[order[half:]], rows[order[:half]]]
    done = [rows for rows in done if len(rows)]
    boxes = [(vectors[rows].min(axis=0), vectors[rows].max(axis=0)) for rows in done]
    return Tree(np.concatenate(done) if done else np.zeros(0, np.int64), np.append(0, np.cumsum([len(r) for r in done])).astype(int),
                *(np.array([b[i] for b in boxes]).reshape(len(done), vectors.shape[1]) for i in (0, 1)))


def search(tree: Tree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
           least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows for each query, its own id aside: query row, id and score.

    ``least`` is a score that each query already has k times; only rows that
    reach it are returned. Ties go to the smaller id.
    """
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best_scores = np.full((len(queries), k), LOWEST)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    least, active = least.copy(), np.arange(len(queries))
    for step in range(len(tree.starts) - 1):
        leaf = visits[active, step]
        going = bounds[active, leaf] >= least[active]  # a bound equal to the k-th score may hold a smaller id
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        order = np.argsort(leaf, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            at, here = active[group], leaf[group[0]]
            rows = tree.rows[tree.starts[here]:tree.starts[here + 1]]
            scores = queries[at] @ vectors[rows].T
            hopeful = (scores >= least[at, None]).any(axis=1)  # after a few leaves, most queries find nothing better
            at, scores = at[hopeful], scores[hopeful].astype(np.int64)
            found = np.broadcast_to(ids[rows], scores.shape)
            scores = np.where((found == own[at, None]) | (scores < least[at, None]), LOWEST, scores)
            scores = np.hstack([best_scores[at], scores])
            found = np.where(scores == LOWEST, np.iinfo(np.int64).max, np.hstack([best_ids[at], found]))
            top = np.lexsort((found, -scores), axis=1)[:, :k]
            best_scores[at], best_ids[at] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
            least[at] = np.maximum(least[at], best_scores[at, -1])
    row, place = np.nonzero(best_scores > LOWEST)
    return row, best_ids[row, place], best_scores[row, place]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equal-length integer vectors as a matrix; floats as long as products stay exact in them."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)
    exact = matrix.size == 0 or float(np.abs(matrix).max()) ** 2 * matrix.shape[1] < 2**53
    return matrix.astype(np.float64) if exact else matrix


def _search_shard(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if vectors.num_rows and queries.num_rows:
            ids, matrix = vectors["id"].to_numpy(), _matrix(vectors["vector"])
            tree = build(matrix)
            for i in range(0, queries.num_rows, TOGETHER):
                part = queries.slice(i, TOGETHER)
                own = part["query"].to_numpy()
                row, found, score = search(tree, matrix, ids, _matrix(part["wanted"]), own, part["least"].to_numpy(), k)
                out.append((own[row], found, score))
        return pa.table(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*out)))))
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          shard: int = SHARD, asked: int = ASKED) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    ``vector_col`` holds arrays of integers (as any numeric type) of one length;
    ids are integers. Every row is a candidate for every query but itself.
    Vectors that are null or hold a null or non-finite component, and rows
    without an id, take no part; of rows that repeat an id, the largest vector
    counts. Returns ``query_id``, ``rank`` (from 1), the neighbour's id and
    ``score``; ties go to the smaller id.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & whole)
            .groupBy("id").agg(F.max("vector").cast("array<long>").alias("vector"), F.max("asks").alias("asks")))
    rows = materialise(rows, "vectors")
    shards = 1 + rows.count() // shard
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    queries = rows.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("wanted"), F.col("shard").alias("home"))

    def searched(asking: DataFrame, blocks: int) -> DataFrame:
        """Each task gets one shard and one block of the queries."""
        held = rows.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")
        asking = asking.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
        return (held.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
                .applyInArrow(_search_shard(k), "query long, id long, score long"))

    first = materialise(searched(queries.select(F.col("home").alias("shard"), "query", "wanted", F.lit(LOWEST).alias("least")), 1), "first")
    least = first.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = (queries.join(least, "query", "left")
              .select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "home", "query", "wanted",
                      F.coalesce("least", F.lit(LOWEST)).alias("least"))
              .where("shard != home").drop("home"))
    found = first if shards == 1 else first.union(searched(others, 1 + queries.count() // asked))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
