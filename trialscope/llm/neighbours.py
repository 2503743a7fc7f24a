"""Nearest neighbours by a forest of hash prefixes.

Rows are dealt into shards, and each shard holds a forest over its own rows: for
every tree a sorted array of long hash strings. A query descends each tree to its
longest matching prefix; then the prefixes are shortened in all trees at once,
until together they hold enough candidates. These are scored on the vectors, and
the best of all shards are the result. Sharding by row keeps hot groups of equal
or similar vectors spread out and gives every query the same share of each shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.vectors import comparable, matrix
from trialscope.sources.tables import load

NEIGHBOURS = 20
QUERY_STEP = 20
TREES = 20
BITS = 16
# Entries that the prefixes of all trees must hold together, as a share of the rows. Vectors without any structure,
# whose neighbours are hardly nearer than the rest, need this much for a recall over 0.9; clustered ones far less.
CANDIDATE_SHARE = 1.25
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096


def _strings(x: np.ndarray, trees: int) -> np.ndarray:
    """For each vector and tree a string of ``BITS`` bits: the sides of random planes, as one number."""
    planes = np.random.default_rng([trees, x.shape[1]]).normal(size=(x.shape[1], trees * BITS))
    sides = (x @ planes > 0).reshape(len(x), trees, BITS)
    return sides @ (1 << np.arange(BITS - 1, -1, -1))


def search_shard(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, neighbours: int,
                 trees: int, candidate_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best candidates of one shard as ``query, id, score``, by inner product."""
    # One more component makes all rows equally long, so that the largest product has the smallest angle.
    squares = np.einsum("ij,ij->i", rows, rows)
    level = np.concatenate((rows, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]), 1)
    strings = _strings(level, trees)
    asked = _strings(np.pad(queries, ((0, 0), (0, 1))), trees)
    order = np.argsort(strings, axis=0, kind="stable")
    arrays = np.take_along_axis(strings, order, 0)
    low, high = np.zeros((2, len(queries), trees), np.int64)
    open_queries = np.arange(len(queries))
    for cut in range(BITS + 1):  # bits left out at the end, in all trees at once
        prefix = asked[open_queries] >> cut << cut
        for tree in range(trees):
            low[open_queries, tree] = np.searchsorted(arrays[:, tree], prefix[:, tree], "left")
            high[open_queries, tree] = np.searchsorted(arrays[:, tree], prefix[:, tree] + (1 << cut), "left")
        held = (high - low)[open_queries].sum(1)
        open_queries = open_queries[held < max(neighbours + 1, candidate_share * len(rows))]
    single, found = rows.astype(np.float32), []
    for q, query in enumerate(queries):
        chosen = np.zeros(len(rows), bool)
        for tree in range(trees):
            chosen[order[low[q, tree]:high[q, tree], tree]] = True
        near = np.flatnonzero(chosen & (ids != query_ids[q]))
        rough = single[near] @ query.astype(np.float32)
        if len(near) > neighbours:  # all that rounding could bring among the best
            edge = np.partition(rough, -neighbours)[-neighbours]
            near = near[rough >= edge - 1e-4 * (abs(edge) + math.sqrt(squares.max() * (query @ query)))]
        score = np.einsum("ij,j->i", rows[near], query)
        best = np.lexsort((ids[near], -score))[:neighbours]
        found.append((np.full(len(best), query_ids[q]), ids[near][best], score[best]))
    query, near_id, score = (np.concatenate(part) for part in zip(*found, strict=True))
    return query, near_id, score


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, trees: int = TREES,
                       candidate_share: float = CANDIDATE_SHARE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The rows of ``vectors`` with the largest inner product with each query.

    Both have ``vec_id`` (an integer) and ``embedding``. Returns ``query_id, rank, vec_id, score``, ranks
    from 1, ties to the smaller ``vec_id``. A query never finds rows of its own
    ``vec_id``. Rows without ``vec_id``, and null, zero or non-finite vectors, take
    no part; vectors of different sizes never meet.
    """
    def usable(table: DataFrame) -> DataFrame:
        return (table.filter(F.col("vec_id").isNotNull() & comparable(F.col("embedding")))
                .select(F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("size")))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    met = (vectors.select("*", place(shards).alias("shard"), numbers(blocks).alias("block"), F.lit(False).alias("asks"))
           .union(queries.select("*", numbers(shards).alias("shard"), place(blocks).alias("block"), F.lit(True).alias("asks"))))

    def search(table: pa.Table) -> pa.Table:
        asks, size = table.column("asks").to_numpy(), table.column("size")[0].as_py()
        ids, x = table.column("vec_id").to_numpy(), matrix(table.column("embedding").combine_chunks(), size)
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        found = search_shard(x[~asks], ids[~asks], x[asks], ids[asks], neighbours, trees, candidate_share) if 0 < asks.sum() < len(asks) else empty
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = met.groupBy("size", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all others."""
    vectors = load(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
