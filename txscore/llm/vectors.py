"""Vectors in Spark arrays: which take part in a search, and how blocks of them become matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tasks that one search is cut into at most.
MOST_TASKS = 20_000


def is_finite(vector: Column) -> Column:
    """True if a vector is present and all its components are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix of doubles; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def search_in_blocks(queries: DataFrame, blocks: DataFrame, n_query_blocks: int, n_blocks: int,
                     search: Callable[[pa.Table, pa.Table], pa.Table], k: int) -> DataFrame:
    """Search every block for every query block and keep each query's ``k`` best results.

    ``queries`` carries its block in ``query_block`` and ``blocks`` in ``block``; both counts are such
    that one block of each fits a task.  ``search`` returns query_id, vec_id and score.  Ties go to the
    smaller vec_id.  Beyond ``MOST_TASKS`` pairs of blocks, a task searches several, one after another.
    """
    pairs = min(MOST_TASKS, max(1, n_query_blocks * n_blocks))
    keys = ["query_block", "block"]
    left = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_blocks - 1)))))
    right = blocks.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_query_blocks - 1)))))
    found = (left.repartition(pairs, *keys).groupBy(*keys)
             .cogroup(right.repartition(pairs, *keys).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def results(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()),
                     "score": pa.array(scores, pa.float64())})
