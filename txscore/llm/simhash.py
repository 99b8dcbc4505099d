"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

A text's fingerprint takes the majority, bit by bit, over the hashes of its word
shingles.  Distinct fingerprints are sorted into cells by how many bits are set
in each half; two fingerprints within the radius lie in cells whose counts differ
by no more, so all other pairs of cells are skipped.  Cells are cut into tiles of
bounded size, pairs of tiles are compared with exclusive-or and bit counts, and
each pair hands on links that connect its matches rather than all matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.components import connected_components
from txscore.sources.state import ensure_checkpoint_dir

SEED = 42
HALF_BITS = 33                    # values of the number of set bits in half a fingerprint
TILE = 16384                      # fingerprints of a tile
COMPARED = 1 << 22                # fingerprint pairs held in memory at a time
TASK_PAIRS = 1 << 29              # fingerprint pairs compared by one task, about


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the XXH64 hashes (seed 42) of a text's word shingles; 0 for a text without words.

    A-Z compare as a-z and words end at ASCII white space.  Repeated shingles count repeatedly; a text
    of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])],
                      "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.int64)
    majority = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of positions ``a[i]`` and ``b[i]``; every position's root is the smallest of its set."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return root
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles within ``radius`` bits: positions in left, then right."""
    root = np.arange(len(left) + len(right))
    step = max(1, COMPARED // max(1, len(right)))
    for at in range(0, len(left), step):
        near = np.bitwise_count(left[at:at + step, None] ^ right) <= radius
        row, col = np.nonzero(near)
        root = join_roots(root, at + row, len(left) + col)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that connect all within ``radius`` bits.

    ``prints`` has one row per fingerprint: fp and id.
    """
    low, high = F.bit_count(F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_count(F.shiftrightunsigned("fp", 32))
    celled = prints.select("fp", "id", (high * HALF_BITS + low).cast("int").alias("cell"))
    sizes = dict(celled.groupBy("cell").count().collect())    # at most 33 x 33 cells
    tiles = {cell: -(-n // TILE) for cell, n in sizes.items()}

    def near(cell: int, other: int) -> bool:
        (a, b), (c, d) = divmod(cell, HALF_BITS), divmod(other, HALF_BITS)
        return abs(a - c) + abs(b - d) <= radius

    pairs = [(a, b) for a in sizes for b in sizes if a <= b and near(a, b)]
    compared = sum(sizes[a] * sizes[b] for a, b in pairs)
    by_cell = F.lit([tiles.get(c, 1) for c in range(HALF_BITS ** 2)])
    packed = (celled.withColumn("tile", F.pmod(F.xxhash64("fp"), F.get(by_cell, F.col("cell"))).cast("int"))
              .groupBy("cell", "tile").agg(F.collect_list("fp").alias("fps"), F.collect_list("id").alias("ids")))

    def facing(one: int, other: int) -> DataFrame:
        """Tiles of the cells at place ``one`` of each pair, once per tile of the cell at the other place."""
        partners: list[list[int]] = [[] for _ in range(HALF_BITS ** 2)]
        for pair in pairs:
            partners[pair[one]].append(pair[other])
        spread = (packed.withColumn("partner", F.explode(F.get(F.lit(partners).cast("array<array<int>>"),
                                                               F.col("cell"))))
                  .withColumn("partner_tile", F.explode(F.sequence(F.lit(0), F.get(by_cell, F.col("partner")) - 1))))
        keys = ["cell", "tile", "partner", "partner_tile"]
        names = keys if one == 0 else keys[2:] + keys[:2]
        spread = spread.select(*[F.col(k).alias(n) for k, n in zip(names, ("a", "i", "b", "j"), strict=True)],
                               "fps", "ids")
        return spread.where("a < b OR i <= j")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                fps, ids, other_fps, other_ids = (column[row].values.to_numpy() for column in batch.columns)
                one, other = tile_links(fps.view(np.uint64), other_fps.view(np.uint64), radius)
                ids = np.concatenate([ids, other_ids])
                yield pa.RecordBatch.from_pydict({"a": pa.array(ids[one], pa.int64()),
                                                  "b": pa.array(ids[other], pa.int64())})

    # So many partitions that one compares a bounded number of fingerprints and holds few full tiles.
    tasks = 1 + compared // TASK_PAIRS + len(pairs) // 256
    keys = ["a", "i", "b", "j"]
    facing_tiles = facing(0, 1).repartition(tasks, *keys).join(
        facing(1, 0).withColumnsRenamed({"fps": "other_fps", "ids": "other_ids"}).repartition(tasks, *keys), keys)
    return (facing_tiles.select("fps", "ids", "other_fps", "other_ids").mapInArrow(compare, "a long, b long")
            .where("a <> b"))


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of texts whose fingerprints are connected by steps of at most ``radius`` bits.

    Returns one row per input row: ``id_col``, ``fp`` (the fingerprint as a signed 64-bit number) and
    ``component_id`` (the smallest id of the group).  Null and empty texts have fingerprint 0 and link like
    others.  Rows without an id get the group of their text, null if only such rows hold it.

    Equal fingerprints are collapsed before anything is compared, so groups of exact copies cost no more
    than one text.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("long")
    def fp(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    marked = docs.select(F.col(id_col), fp(F.col(text_col)).alias("fp")).checkpoint()
    prints = marked.where(F.col(id_col).isNotNull()).groupBy("fp").agg(F.min(id_col).cast("long").alias("id"))
    groups = connected_components(near_links(prints, radius))
    grouped = prints.join(groups, prints.id == groups.node, "left").select(
        "fp", F.coalesce("root", "id").alias("component_id"))
    return marked.join(grouped, "fp", "left").select(id_col, "fp", "component_id")
