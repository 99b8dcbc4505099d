"""Packing documents into fixed-length training sequences with a controlled mixture.

Documents are tokenized once and dealt at random into lanes, one per task.  In a
lane every source is a queue and sequences are filled by deficit round-robin:
each sequence credits every queue with its target share of tokens, queues are
served up to their credit, and what a queue got too little or too much carries
over to the next sequence.  The smallest sources share a queue in which each is
spread evenly, as their shares only suffice for a piece every few sequences.  Lanes start with the credit that the lanes before
them leave, so the mixture also holds across tasks.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txscore.llm.mixing import source_queue
from txscore.sources.state import written

# Word splitting of the byte-level tokenizers, as their JSON files mean by "ByteLevel" with "use_regex".
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Runs of white space (as SPLIT's \s means it) that are encoded on their own, as SPLIT would exhaust its stack on them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
LANE_TOKENS = 4_000_000
# Lanes whose tokens are summed up together.
LANES_TOGETHER = 1024
# The largest sources have queues of their own; all others take turns in a shared one.
MOST_QUEUES = 32
# A queue is served once it may place this many tokens, so small sources don't crumble into single tokens.
LEAST_PIECE = 64


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a ``tokenizers`` JSON file.

    Merges apply in the order of the ids they make, which is how such vocabularies are numbered.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("\xa1"), ord("\xac") + 1), *range(ord("\xae"), 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    if any(token[flag] for token in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_text(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    Added tokens are found first, and what stands between them is encoded by itself.  Of white space before a
    word, all but the last character is a piece of its own, so long runs are cut there.
    """
    added = "|".join(map(re.escape, sorted(bpe.special_tokens_set, key=len, reverse=True)))
    ids = []
    for i, between in enumerate(re.split(f"({added})", text) if added else [text]):
        if i % 2:
            ids.append(np.array([bpe.encode_single_token(between)], np.uint32))
            continue
        at = 0
        for run in LONG_SPACE.finditer(between):
            if run.end() < len(between):
                ids += [bpe.encode_to_numpy(part, disallowed_special=())
                        for part in (between[at:run.start()], between[run.start():run.end() - 1])]
                at = run.end() - 1
        ids.append(bpe.encode_to_numpy(between[at:], disallowed_special=()))
    return np.concatenate(ids)


def take_turns(sources: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces (document, start, length) of a queue's documents, in an order that spreads every source evenly.

    ``sources`` holds a number per document.  Each source's documents, laid end to end, are cut every
    ``LEAST_PIECE`` tokens, and the cuts of all sources are merged by how far along their source they are.
    """
    docs = np.argsort(sources, kind="stable")
    source, size = sources[docs], sizes[docs]
    first = np.flatnonzero(np.append(True, source[1:] != source[:-1]))
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(docs))))
    before = np.cumsum(size) - size
    before -= before[first][owner]                   # tokens of the source before each document
    turns = -(-np.add.reduceat(size, first) // LEAST_PIECE)
    count = (before + size - 1) // LEAST_PIECE - before // LEAST_PIECE + 1
    at = np.repeat(np.arange(len(docs)), count)
    turn = before[at] // LEAST_PIECE + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    start = np.maximum(before[at], turn * LEAST_PIECE)
    end = np.minimum(before[at] + size[at], (turn + 1) * LEAST_PIECE)
    # Sources start at different points of their first turn, so those with few turns don't all meet.
    phase = np.random.default_rng(len(docs)).random(len(first))
    order = np.lexsort((owner[at], (turn + phase[owner[at]]) / turns[owner[at]]))
    return docs[at][order], (start - before[at])[order], (end - start)[order]


def fill_sequences(queues: dict[int, list[tuple[int, int]]], credit: dict[int, float], shares: dict[int, float],
                   length: int) -> list[tuple[int, int, int, int, int]]:
    """Deficit round-robin over one lane: pieces (document, start, length, sequence, offset).

    ``queues`` lists (document, tokens) per source, all with at least one token; it is consumed.  All
    sequences are full but for the rest at the end, which is cut into powers of two.
    """
    left = {q: sum(n for _, n in docs) for q, docs in queues.items()}
    heads = {q: [0, 0] for q in queues}              # document at the front, and its tokens already placed
    total, sequence, pieces = sum(left.values()), 0, []
    rest = total % length
    sizes = [length] * (total // length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    credit = {q: credit.get(q, 0.0) for q in queues}
    active = sorted(queues)
    for size in sizes:
        room, offset = size, 0
        weight = sum(shares[q] for q in active)
        for q in active:
            credit[q] += size * shares[q] / weight
        while room:
            served = [(q, min(int(credit[q]), left[q])) for q in active if credit[q] >= min(LEAST_PIECE, left[q], room)]
            if not served:                           # rounding: the queue with most credit runs ahead
                served = [(max(active, key=credit.__getitem__), room)]
            for q, amount in served:
                take = amount = min(max(1, amount), left[q], room)
                while take:
                    docs, head = queues[q], heads[q]
                    doc, n = docs[head[0]]
                    part = min(take, n - head[1])
                    pieces.append((doc, head[1], part, sequence, offset))
                    offset, take = offset + part, take - part
                    heads[q] = [head[0] + 1, 0] if head[1] + part == n else [head[0], head[1] + part]
                left[q], credit[q], room = left[q] - amount, credit[q] - amount, room - amount
                if not room:
                    break
            active = [q for q in active if left[q]]
        sequence += 1
    return pieces


def pack(docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Cut all documents into pieces and lay them out in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read; ``end_id`` follows
    each document.  Every sequence mirrors the token shares of the corpus's sources as closely as the
    documents left allow.

    Returns per piece: ``id_col``, start (the document's tokens before it), length, ids_crc32 (of its ids
    as little-endian 32-bit numbers), doc_tokens, sequence_id, offset and ids, its tokens: a sequence's
    ids, by offset, are what a model reads.  Null and empty texts are a lone ``end_id``.  Repeated rows are packed each; an empty table gives no pieces.  No sequence needs padding:
    the few shorter ones, at the end of each lane, are powers of two.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load_tokenizer(tokenizer)
        width = np.uint16 if max(bpe.max_token_value, end_id) < 1 << 16 else np.uint32
        return pa.array((np.append(encode_text(bpe, t.as_py() or ""), end_id)
                         .astype(width).tobytes() for t in texts), pa.binary())

    id_type = docs.schema[id_col].dataType
    tokens = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc"),
        F.col(source_col).cast("string").alias("source"), encode(F.col(text_col)).alias("ids")), "tokens")
    narrow = written(tokens.select("row", "source", F.octet_length("ids").cast("long").alias("n")), "token-counts")
    sources = narrow.groupBy("source").agg(F.sum("n").alias("n"))
    named = [r.source for r in sources.where("source IS NOT NULL").orderBy(F.desc("n"), "source")
             .limit(MOST_QUEUES - 1).collect()]
    queue = source_queue(F.col("source"), named).alias("queue")
    sizes = dict(sources.groupBy(queue).agg(F.sum("n")).collect()) or {0: 0}
    total = sum(sizes.values())
    shares = {q: n / max(1, total) for q, n in sizes.items()}
    lanes = max(1, round(total / 2 / LANE_TOKENS))
    lane = F.pmod(F.xxhash64("row"), F.lit(lanes)).cast("int").alias("lane")

    # Credit that the lanes before one leave to each queue: its share of their tokens, less what it had.
    every = narrow.groupBy(lane).agg(*[F.sum(F.when(queue == q, F.col("n")).otherwise(0)).alias(f"n{q}") for q in sizes])
    # Lanes are summed up in groups first, so that no task orders more than a group or the groups' totals.
    every = every.withColumn("group", F.floor(F.col("lane") / LANES_TOGETHER))

    def ahead(rows: DataFrame, order: WindowSpec, prefix: str) -> DataFrame:
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({f"{prefix}{q}": F.coalesce(F.sum(f"n{q}").over(before), F.lit(0)) for q in sizes})

    groups = ahead(every.groupBy("group").agg(*[F.sum(f"n{q}").alias(f"n{q}") for q in sizes]),
                   Window.partitionBy(F.lit(0)).orderBy("group"), "groups").drop(*[f"n{q}" for q in sizes])
    carried = ahead(every, Window.partitionBy("group").orderBy("lane"), "lanes").join(groups, "group").select(
        "lane", F.array(*[F.col(f"lanes{q}") + F.col(f"groups{q}") for q in sizes]).alias("had"))

    def pack_lane(key: tuple, rows: pa.Table, credits: pa.Table) -> pa.Table:
        width = np.uint16 if load_tokenizer(tokenizer).max_token_value < 1 << 16 and end_id < 1 << 16 else np.uint32
        size = np.dtype(width).itemsize
        rows = rows.sort_by("row")
        ids = [np.frombuffer(b.as_buffer(), width) for b in rows["ids"]]
        tokens_of, queue_of = np.array([len(x) for x in ids], np.int64), rows["queue"].to_numpy()
        own, shared = np.flatnonzero(queue_of), np.flatnonzero(queue_of == 0)
        part_of, part_start, part_size = own, np.zeros(len(own), np.int64), tokens_of[own]
        if len(shared):
            names = rows["source"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            doc, start, n = take_turns(names[shared], tokens_of[shared])
            part_of, part_start, part_size = (np.concatenate(x) for x in (
                (part_of, shared[doc]), (part_start, start), (part_size, n)))
        queues: dict[int, list[tuple[int, int]]] = {}
        for at, (q, n) in enumerate(zip(queue_of[part_of].tolist(), part_size.tolist(), strict=True)):
            queues.setdefault(q, []).append((at, n))
        had = np.array(credits["had"][0].as_py(), float) / size
        credit = {q: shares[q] * had.sum() - n for q, n in zip(sizes, had, strict=True)}
        part, start, n, sequence, offset = np.array(fill_sequences(queues, credit, shares, length), np.int64).T
        doc, start = part_of[part], part_start[part] + start
        # Parts of a document that follow each other in a sequence are one piece.
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (sequence[1:] != sequence[:-1])
                                         | (start[1:] != start[:-1] + n[:-1])))
        n = np.add.reduceat(n, first)
        doc, start, sequence, offset = doc[first], start[first], sequence[first], offset[first]
        placed = np.concatenate([ids[d][a:a + k] for d, a, k in zip(doc, start, n, strict=True)]).astype("<u4")
        ends = np.append(0, np.cumsum(n))
        crc = [zlib.crc32(placed[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({
            "doc": rows["doc"].take(pa.array(doc)), "start": start, "length": n, "ids_crc32": pa.array(crc, pa.int64()),
            "doc_tokens": tokens_of[doc],
            "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset,
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(placed.view(np.int32)))})

    packed = (tokens.select(lane, queue, F.when(queue == 0, F.col("source")).alias("source"), "row", "doc", "ids").repartition(lanes, "lane").groupBy("lane")
              .cogroup(carried.repartition(lanes, "lane").groupBy("lane"))
              .applyInArrow(pack_lane, f"doc {id_type.simpleString()}, start long, length long, ids_crc32 long, "
                                       "doc_tokens long, sequence_id long, offset long, ids array<int>"))
    return packed.withColumnRenamed("doc", id_col)
