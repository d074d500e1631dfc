"""Nearest neighbours by inner product through randomly rotated one-bit codes.

A vector is reduced to the signs of its randomly rotated coordinates and two
correction scalars. The codes give an estimate of each inner product and a
bound on its error; exact products are computed only for vectors whose upper
bound reaches the k-th best lower bound.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import lists, read_table

NEIGHBOURS = 20
QUERY_SHARE = 20
BLOCK_QUERIES = 4096
BLOCK_VECTORS = 8192
ERROR_WIDTH = 3.0  # standard deviations of the estimate that the bounds cover
SEED = 20


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


class SignCodes:
    """Packed sign bits of rotated vectors, with their lengths and alignments."""

    def __init__(self, vectors: np.ndarray):
        self.size = vectors.shape[1]
        rotated = vectors @ rotation(self.size)
        self.bits = np.packbits(rotated > 0, axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)
        # Inner product of the unit vector with its own code.
        self.alignment = np.abs(rotated).sum(axis=1) / (math.sqrt(self.size) * self.norm)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every vector's inner product with each query (a row each)."""
        signs = np.unpackbits(self.bits, axis=1, count=self.size).astype("float32") * 2 - 1
        scale = (self.norm / (self.alignment * math.sqrt(self.size))).astype("float32")
        estimate = (query @ rotation(self.size)).astype("float32") @ signs.T * scale
        spread = self.norm * np.sqrt(np.maximum(1 / self.alignment ** 2 - 1, 0) / max(1, self.size - 1))
        error = np.linalg.norm(query, axis=1)[:, None] * (ERROR_WIDTH * spread + 1e-6 * self.norm)
        return estimate - error, estimate + error


def best_in_block(query_ids, queries, ids, vectors, k: int) -> list[tuple]:
    """Each query's ``k`` best vectors of a block, itself left out: (query, vector, product)."""
    codes, found = SignCodes(vectors), []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        low, high = codes.bounds(queries[part])
        own = query_ids[part, None] == ids
        low[own] = high[own] = -np.inf
        last = max(0, low.shape[1] - k)
        least = np.partition(low, last, axis=1)[:, last]
        for query_id, query, upper, bound, mine in zip(query_ids[part], queries[part], high, least, own):
            near = np.flatnonzero((upper >= bound) & ~mine)
            exact = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            found += zip([query_id] * len(order), ids[near[order]], exact[order])
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not zeros alone."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_by_codes(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries and vectors are dealt into blocks of bounded size, and each pair of
    blocks is searched in a task of its own. Ties go to the smaller id. Vectors
    that are NULL, zero or not finite take no part, nor do NULL ids; vectors of
    another length than most never meet a query of that length.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("size"), is_query.alias("is_query"))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    n_vectors = max(1, math.ceil(counts["all"] / BLOCK_VECTORS))
    n_queries = max(1, math.ceil(counts["queries"] / BLOCK_QUERIES))

    def block(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    key = ["size", "vector_block", "query_block"]
    held = (rows.withColumn("vector_block", block(n_vectors, 1)).withColumn("query_block", every(n_queries))
            .select(*key, "id", "vector"))
    asked = (rows.where("is_query").withColumn("query_block", block(n_queries, 2))
             .withColumn("vector_block", every(n_vectors)).select(*key, "id", "vector"))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and block.num_rows:
            sides = [(side["id"].to_numpy(), np.stack(list(lists(side["vector"].combine_chunks()))))
                     for side in (queries, block)]
            found = best_in_block(*sides[0], *sides[1], k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(np.array(values, kind)) for name, values, kind
                         in zip(("query_id", "vec_id", "score"), columns, ("int64", "int64", "float64"))})

    near = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_codes(vectors, F.col("vec_id") % QUERY_SHARE == 0)
