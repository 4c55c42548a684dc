"""Exact top-k search by inner product with vector-approximation files.

Every dimension is cut into 16 cells between its smallest and largest value. A block of
vectors is scanned as cell numbers only, which bounds each score from above.
Exact vectors are then read in order of falling bound, until the k-th best score found
beats the bound of all that are left. Rows and queries meet in blocks, and the best k of each
block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch, same_length

CELLS = 16
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 1024
READ_AHEAD = 64


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell number of each component, the lower edge per dimension and the cell width per dimension."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum((high - low) / CELLS, 1e-9)
    return np.minimum((vectors - low) / width, CELLS - 1).astype(np.uint8), low, width


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best k rows for each query: query id, row id, score; ties go to smaller ids, a query never finds itself.

    Components are whole numbers held as floats, so exact scores have no rounding.
    """
    cells, low, width = approximate(vectors)
    # a component lies between low + cell * width and one width above it
    weighted = queries * width
    bound = weighted @ cells.astype(np.float64).T
    bound += (queries @ low + np.maximum(weighted, 0).sum(axis=1) + 1e-3)[:, None]
    bound[query_ids[:, None] == ids[None, :]] = -np.inf
    found = []
    for row, query in enumerate(queries):
        limit, size, best = bound[row], min(READ_AHEAD, len(ids)), None
        while True:
            near = np.argpartition(-limit, size - 1)[:size] if size < len(ids) else np.arange(len(ids))
            near = near[limit[near] > -np.inf]
            score = vectors[near] @ query
            order = np.lexsort((ids[near], -score))[:k]
            best = near[order], score[order]
            if size == len(ids) or (len(order) == k and np.partition(-limit, size)[size] > -score[order[-1]]):
                break
            size = min(len(ids), size * 4)
        found.append((np.full(len(best[0]), query_ids[row]), ids[best[0]], best[1].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found))


def whole_vectors(rows: DataFrame, vector: Column, scale: int) -> DataFrame:
    """vec_id and each component as floor(scale * x); left out are vectors that are null, empty, of another length than most, or hold a null or non-finite value."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return same_length(rows.filter(fine & (F.size(numbers) > 0))
                       .select("vec_id", F.transform(numbers, lambda x: F.floor(x * scale).cast("double")).alias("v")), "v")


def search(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows with the largest inner product for each query.

    Both tables have vec_id and v, an array of whole numbers held as doubles, of one length. A row with the
    query's own id is skipped. Fewer than k others give fewer results, and an empty table gives none.
    """
    scratch = Scratch(rows.sparkSession, "topk")
    rows, queries = scratch.keep(rows, "rows"), scratch.keep(queries, "queries")
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    spread = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    both = (rows.select(spread(row_blocks).alias("r"), every(query_blocks).alias("q"), F.lit(False).alias("asks"), "vec_id", "v")
            .unionByName(queries.select(every(row_blocks).alias("r"), spread(query_blocks).alias("q"), F.lit(True).alias("asks"), "vec_id", "v")))

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        asks = pair["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        vectors, ids = np.stack(pair["v"].to_numpy()), pair["vec_id"].to_numpy(np.int64)
        found = search_block(ids[~asks], vectors[~asks], ids[asks], vectors[asks], k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    near = both.groupBy("r", "q").applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
