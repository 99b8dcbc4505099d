"""Exact top-k search by inner product, with norm order and residual bounds.

Vectors are rotated onto the corpus's principal axes, so a few leading
coordinates carry most of every product.  Blocks of vectors are read in order of
descending length.  The product over the leading coordinates plus the product of
the remaining lengths bounds the whole product (Cauchy-Schwarz); a vector whose
bound lies below a query's k-th best product so far is skipped, and once the
lengths alone rule out all further vectors the block is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.llm import vectors

# Vectors and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
# Queries and vectors of one matrix product, and the leading coordinates that bound it.
TILE_QUERIES, TILE_VECTORS, LEADING = 256, 1024, 16


def principal_axes(rows: DataFrame, width: int) -> np.ndarray:
    """Orthogonal matrix whose columns are the principal axes of the ``vector`` column, strongest first.

    Sums of outer products leave each partition as ``width`` squared numbers and are added by Spark.
    """
    def outer(batches):
        total = np.zeros((width, width))
        for batch in batches:
            block = vectors.as_matrix(pa.chunked_array([batch.column(0)]), width)
            total += block.T @ block
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(width * width)), "value": pa.array(total.ravel())})

    sums = rows.select("vector").mapInArrow(outer, "at long, value double").groupBy("at").agg(F.sum("value"))
    moment = np.zeros(width * width)
    for at, value in sums.collect():
        moment[at] = value
    return np.linalg.eigh(moment.reshape(width, width))[1][:, ::-1]


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray,
                  axes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` largest inner products in a block, ties to smaller ids: (query ids, ids, products)."""
    length = np.sqrt((block * block).sum(1))
    order = np.argsort(-length, kind="stable")
    ids, block, length = ids[order], block[order], length[order]
    head = axes[:, :LEADING]

    def split(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lead = rows @ head
        return lead, np.sqrt(np.maximum(lengths ** 2 - (lead * lead).sum(1), 0))

    lead, rest = split(block, length)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for first in range(0, len(queries), TILE_QUERIES):
        tile, tile_ids = queries[first:first + TILE_QUERIES], query_ids[first:first + TILE_QUERIES]
        tile_length = np.sqrt((tile * tile).sum(1))
        tile_lead, tile_rest = split(tile, tile_length)
        worst = np.full(len(tile), -np.inf)      # each query's k-th best product so far
        row, score, vec = np.empty(0, int), np.empty(0), np.empty(0, np.int64)
        for at in range(0, len(block), TILE_VECTORS):
            part = slice(at, at + TILE_VECTORS)
            slack = 1e-9 * (1 + tile_length * length[at])   # rounding of the bounds
            live = np.flatnonzero(tile_length * length[at] + slack >= worst)
            if not len(live):
                break
            bound = tile_lead[live] @ lead[part].T + np.outer(tile_rest[live], rest[part])
            open_ = bound + slack[live, None] >= worst[live, None]
            live, cols = live[open_.any(1)], at + np.flatnonzero(open_.any(0))
            if not len(live):
                continue
            product = tile[live] @ block[cols].T
            product[tile_ids[live, None] == ids[cols]] = -np.inf
            cut = worst[live]
            if len(cols) > k:
                cut = np.maximum(cut, np.partition(product, -k, axis=1)[:, -k])
            r, c = np.nonzero((product >= cut[:, None]) & (product > -np.inf))
            row = np.concatenate([row, live[r]])
            score = np.concatenate([score, product[r, c]])
            vec = np.concatenate([vec, ids[cols[c]]])
            by = np.lexsort((vec, -score, row))
            row, score, vec = row[by], score[by], vec[by]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            worst[row[rank == k - 1]] = score[rank == k - 1]
            row, score, vec = row[rank < k], score[rank < k], vec[rank < k]
        out.append((tile_ids[row], vec, score))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_products(rows: DataFrame, is_query: Column, k: int, *, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` largest inner products with all other rows: query_id, rank, vec_id, score.

    ``is_query`` marks the rows that are queries; every row but those with the query's own id is a
    candidate.  Ties go to the smaller id; a query with fewer candidates returns them all.  Rows whose
    vector is null or holds null or non-finite components take no part; shorter vectors count as ending
    in zeros.  Products are exact while they stay below 2^53 and components are whole numbers.
    """
    usable = rows.where(vectors.is_finite(F.col(vector_col))).select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    count, n_queries, width = usable.agg(
        F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_blocks, n_query_blocks = -(-count // BLOCK_VECTORS), -(-n_queries // BLOCK_QUERIES)
    axes = principal_axes(usable, width)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return vectors.results(*[np.empty(0)] * 3)
        return vectors.results(*best_products(
            queries["vec_id"].to_numpy(), vectors.as_matrix(queries["vector"], width),
            block["vec_id"].to_numpy(), vectors.as_matrix(block["vector"], width), axes, k))

    spread = F.xxhash64("vec_id", "vector")
    return vectors.search_in_blocks(
        usable.where("is_query").select("vec_id", "vector", F.pmod(spread, F.lit(max(1, n_query_blocks)))
                                        .cast("int").alias("query_block")),
        usable.select("vec_id", "vector", F.pmod(spread, F.lit(max(1, n_blocks))).cast("int").alias("block")),
        n_query_blocks, n_blocks, search, k).select("query_id", "rank", "vec_id", "score")
