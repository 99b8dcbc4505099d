"""Approximate nearest neighbours: one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard becomes one row of an
index table: its vectors, and per level a flat array of neighbour positions.
Levels thin out upwards, every node's links go to near vectors that are not near
each other, and a search descends from the sparse top to the full bottom level.
Every query searches every shard; the results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.llm import vectors
from txscore.sources.state import ensure_checkpoint_dir

SHARD_VECTORS, BLOCK_QUERIES = 8192, 1024
# Links per node: half chosen by the node, half left for links that others chose to it.
LINKS = 32
# Near vectors considered for a node's links, and how much thinner each level is than the one below.
CONSIDERED, THINNING = 64, 16
# Results a search keeps while walking a level, and nodes it expands at a time.
BEAM, EXPANDED = 96, 4

INDEX_SCHEMA = "block int, ids binary, starts binary, vectors binary, sizes binary, links binary"


def near_links(unit: np.ndarray) -> np.ndarray:
    """Neighbour positions of every node, -1 where a node has fewer than ``LINKS``."""
    n = len(unit)
    width = min(CONSIDERED, n - 1)
    if width < 1:
        return np.full((n, LINKS), -1, np.int32)
    source, target, nearness = [], [], []
    for at in range(0, n, 512):
        part = unit[at:at + 512]
        near = part @ unit.T
        near[np.arange(len(part)), at + np.arange(len(part))] = -np.inf
        best = np.argpartition(-near, width - 1, axis=1)[:, :width]
        value = np.take_along_axis(near, best, 1)
        by = np.argsort(-value, axis=1, kind="stable")
        best, value = np.take_along_axis(best, by, 1), np.take_along_axis(value, by, 1)
        among = unit[best] @ unit[best].transpose(0, 2, 1)
        chosen = np.zeros(best.shape, bool)
        for j in range(width):   # nearest first; one nearer to a chosen neighbour than to the node is reached through it
            hidden = (chosen[:, :j] & (among[:, j, :j] > value[:, j, None])).any(1)
            chosen[:, j] = ~hidden & (chosen[:, :j].sum(1) < LINKS // 2)
        row, col = np.nonzero(chosen)
        source.append(at + row)
        target.append(best[row, col])
        nearness.append(value[row, col])
    a, b, near = np.concatenate(source), np.concatenate(target), np.concatenate(nearness)
    own = np.concatenate([np.ones(len(a), bool), np.zeros(len(a), bool)])
    a, b, near = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([near, near])
    _, once = np.unique(a * n + b, return_index=True)     # the first of equal links, so a node's own choice
    a, b, near, own = a[once], b[once], near[once], own[once]
    by = np.lexsort((-near, ~own, a))
    a, b = a[by], b[by]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, LINKS), -1, np.int32)
    links[a[rank < LINKS], rank[rank < LINKS]] = b[rank < LINKS]
    return links


def build_shard(shard: pa.Table, width: int) -> pa.Table:
    """Index row of one shard.  Equal vectors share a node, so copies never crowd out other links."""
    ids, matrix = shard["vec_id"].to_numpy(), vectors.as_matrix(shard["vector"], width)
    nodes, node_of = np.unique(matrix, axis=0, return_inverse=True)
    # Nodes in a fixed random order: the first n/16 also form level 1, the first n/256 level 2, and so on.
    order = np.random.default_rng(7).permutation(len(nodes))
    nodes, node_of = nodes[order], np.argsort(order)[node_of.ravel()]
    by = np.lexsort((ids, node_of))
    starts = np.searchsorted(node_of[by], np.arange(len(nodes) + 1))
    sizes = [len(nodes)]
    while sizes[-1] > THINNING:
        sizes.append(math.ceil(sizes[-1] / THINNING))
    unit = (nodes / np.sqrt((nodes * nodes).sum(1))[:, None]).astype(np.float32)
    links = np.concatenate([near_links(unit[:size]) for size in sizes])
    return pa.table({"block": shard["block"][:1], **{k: pa.array([v.tobytes()], pa.binary()) for k, v in (
        ("ids", ids[by].astype(np.int64)), ("starts", starts.astype(np.int64)), ("vectors", nodes),
        ("sizes", np.array(sizes, np.int64)), ("links", links))}})


def walk(queries: np.ndarray, unit: np.ndarray, links: np.ndarray, beam: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` nearest nodes that a best-first walk from ``beam`` finds, -1 if fewer."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)      # the last column stands for "no neighbour"
    stamp = np.zeros(seen.shape, np.int16)
    seen[rows, beam] = seen[:, -1] = True
    near = np.where(beam >= 0, np.einsum("qd,qbd->qb", queries, unit[beam]), -np.inf)
    done = beam < 0
    while not done.all():
        pick = np.argsort(np.where(done, np.inf, -near), axis=1, kind="stable")[:, :EXPANDED]
        from_ = np.where(np.take_along_axis(done, pick, 1), -1, np.take_along_axis(beam, pick, 1))
        np.put_along_axis(done, pick, True, 1)
        to = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(queries), -1)
        column = np.arange(to.shape[1], dtype=np.int16)
        stamp[rows, to] = column
        to = np.where(seen[rows, to] | (stamp[rows, to] != column), -1, to)   # each new node once
        seen[rows, to] = True
        reached = np.where(to >= 0, np.einsum("qd,qbd->qb", queries, unit[to]), -np.inf)
        beam, near = np.concatenate([beam, to], 1), np.concatenate([near, reached], 1)
        done = np.concatenate([done, to < 0], 1)
        if beam.shape[1] > keep:
            top = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
            beam, near, done = (np.take_along_axis(x, top, 1) for x in (beam, near, done))
    return beam


def search_shard(query_ids: np.ndarray, queries: np.ndarray, index: dict, width: int,
                 k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, ids, cosines) of the nearest vectors found in one shard, up to ``k`` + 1 ids per node."""
    ids, starts, sizes = (np.frombuffer(index[name], np.int64) for name in ("ids", "starts", "sizes"))
    nodes = np.frombuffer(index["vectors"], np.float64).reshape(-1, width)
    links = np.frombuffer(index["links"], np.int32).reshape(-1, LINKS)
    length = np.sqrt((nodes * nodes).sum(1))
    unit = (nodes / length[:, None]).astype(np.float32)
    query_length = np.sqrt((queries * queries).sum(1))
    looking = (queries / query_length[:, None]).astype(np.float32)
    beam = np.zeros((len(queries), 1), np.int64)
    ends = np.cumsum(sizes)
    for level in reversed(range(len(sizes))):
        graph = links[ends[level] - sizes[level]:ends[level]]
        beam = walk(looking, unit, graph, beam, BEAM if level == 0 else EXPANDED)
    row, col = np.nonzero(beam >= 0)
    node = beam[row, col]
    cosine = np.einsum("nd,nd->n", queries[row], nodes[node]) / (query_length[row] * length[node])
    for copy in range(k + 1):
        here = starts[node] + copy < starts[node + 1]
        row, node, cosine = row[here], node[here], cosine[here]
        vec = ids[starts[node] + copy]
        other = vec != query_ids[row]
        yield query_ids[row[other]], vec[other], cosine[other]


def nearest_by_cosine(rows: DataFrame, is_query: Column, k: int, *, id_col: str = "vec_id",
                      vector_col: str = "vector") -> DataFrame:
    """The ``k`` nearest rows found for each query by cosine: query_id, rank, vec_id, score.

    ``is_query`` marks the rows that are queries; every row but those with the query's own id is a
    candidate, and all rows are indexed.  ``score`` is the cosine in double precision; ties go to the
    smaller id.  A query with fewer candidates returns them all.  Rows whose vector is null, zero or
    holds null or non-finite components take no part; shorter vectors count as ending in zeros.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    usable = rows.where(vectors.is_finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    count, n_queries, width = usable.agg(
        F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_shards, n_query_blocks = max(1, -(-count // SHARD_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    spread = F.xxhash64("vec_id", "vector")
    index = (usable.select("vec_id", "vector", F.pmod(spread, F.lit(n_shards)).cast("int").alias("block"))
             .repartition(n_shards, "block").groupBy("block")
             .applyInArrow(lambda shard: build_shard(shard, width), INDEX_SCHEMA).checkpoint())

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = [(np.empty(0),) * 3]
        if len(queries) and len(shard):
            found = list(search_shard(queries["vec_id"].to_numpy(), vectors.as_matrix(queries["vector"], width),
                                      {c: shard[c][0].as_py() for c in shard.column_names}, width, k))
        return vectors.results(*[np.concatenate(x) for x in zip(*found, strict=True)])

    queries = usable.where("is_query").select(
        "vec_id", "vector", F.pmod(spread, F.lit(n_query_blocks)).cast("int").alias("query_block"))
    return vectors.search_in_blocks(queries, index, n_query_blocks, n_shards, search, k).select(
        "query_id", "rank", "vec_id", "score")
