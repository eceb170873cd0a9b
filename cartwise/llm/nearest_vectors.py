"""Exact search for the vectors with the highest inner products, by KD-trees over shards.

Items are dealt over shards of bounded size and queries over blocks; each task
builds the tree of one shard and searches it for one block.  Tree nodes hold a
tight bounding box, whose corner towards the query bounds every score inside.
The search visits nodes by falling bound and ends when none can reach the
query's k-th best score.  That score starts from a small sample of items that
every task knows, so most nodes far from the query are never opened.

Scores are whole numbers: components become floor(scale * x).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8192, 4096, 128
#: Items whose scores give every query its first bound.
PROBE_ROWS = 1024
#: Vectors with larger components could overflow 64-bit sums; they are few and scored with unbounded integers.
LARGEST = 1 << 24


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy().reshape(len(values), -1)


class Tree:
    """A KD-tree with median splits: node ``i`` has children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        depth = max(0, math.ceil(math.log2(len(vectors) / LEAF_ROWS)))
        self.spans = [(0, len(vectors))]
        for node in range((1 << depth) - 1):
            low, high = self.spans[node]
            part = vectors[self.order[low:high]]
            middle = (high - low) // 2
            axis = int(np.ptp(part, axis=0).argmax())
            self.order[low:high] = self.order[low:high][np.argpartition(part[:, axis], middle)]
            self.spans += [(low, low + middle), (low + middle, high)]
        self.lows = np.array([vectors[self.order[a:b]].min(axis=0) for a, b in self.spans])
        self.highs = np.array([vectors[self.order[a:b]].max(axis=0) for a, b in self.spans])
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest score possible inside each node's box, per query."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def search(tree: Tree, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray, floor: float, k: int):
    """Best-first traversal for one query; returns ids and scores of at most ``k`` items."""
    found_ids, found = np.empty(0, np.int64), np.empty(0)
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        if -bound < floor:
            break
        if 2 * node + 1 < len(tree.spans):
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(waiting, (-bounds[child], child))
            continue
        low, high = tree.spans[node]
        scores = tree.vectors[low:high] @ query
        near = np.flatnonzero((scores >= floor) & (ids[low:high] != own))
        if len(near):
            found_ids, found = np.append(found_ids, ids[low:high][near]), np.append(found, scores[near])
            chosen = best(found, found_ids, k)
            found_ids, found = found_ids[chosen], found[chosen]
            if len(found) == k:
                floor = max(floor, found[-1])
    return found_ids, found


def is_large(vectors: np.ndarray) -> np.ndarray:
    return ((vectors >= LARGEST) | (vectors <= -LARGEST)).any(axis=1)


def search_large(queries: pa.Table, items: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The best pairs in which either vector is large; scores beyond 64 bits are cut off there."""
    vectors, wanted = matrix(items["vector"]), matrix(queries["vector"])
    ids, large, least = items["vec_id"].to_numpy(), is_large(vectors), np.iinfo(np.int64)
    for own, query, alone in zip(queries["query_id"].to_pylist(), wanted, is_large(wanted)):
        others = np.flatnonzero((large | alone) & (ids != own))
        if len(others):
            exact = vectors[others].astype(object) @ query.astype(object)
            scores = np.array([min(max(score, least.min), least.max) for score in exact], np.int64)
            order = np.lexsort((ids[others], ~scores))[:k]
            yield own, ids[others][order], scores[order]


def search_shard(queries: pa.Table, items: pa.Table, k: int, probe_ids: np.ndarray, probe: np.ndarray) -> pa.Table:
    result = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(items):
        for own, found_ids, scores in search_large(queries, items, k):
            result["query_id"].append(np.full(len(scores), own, np.int64))
            result["vec_id"].append(found_ids)
            result["score"].append(scores)
        queries, items = (side.filter(pa.array(~is_large(matrix(side["vector"])))) for side in (queries, items))
    if len(queries) and len(items):
        vectors, wanted = matrix(items["vector"]), matrix(queries["vector"])
        # Doubles hold whole scores exactly up to 2**53; beyond that, integers do.
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64
        vectors, wanted = vectors.astype(kind), wanted.astype(kind)
        tree = Tree(vectors)
        ids = items["vec_id"].to_numpy()[tree.order]
        bounds = tree.bounds(wanted)
        known = wanted @ probe.T.astype(kind) if probe.shape[1] == wanted.shape[1] else np.empty((len(wanted), 0))
        for row, own in enumerate(queries["query_id"].to_pylist()):
            others = known[row][probe_ids != own] if known.shape[1] else known[row]
            floor = np.partition(others, len(others) - k)[len(others) - k] if len(others) >= k else -np.inf
            found_ids, scores = search(tree, ids, wanted[row], own, bounds[row], floor, k)
            result["query_id"].append(np.full(len(scores), own, np.int64))
            result["vec_id"].append(found_ids)
            result["score"].append(scores.astype(np.int64))
    columns = {name: np.concatenate(parts) if parts else np.empty(0, np.int64) for name, parts in result.items()}
    return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and whole-number ``vector``; rows that hold anything but finite numbers are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
        .select(F.col("vec_id").cast("long"), whole.alias("vector"))
        .withColumn("size", F.size("vector"))
    )


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner products, ties to smaller ids.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows where
    fewer vectors exist.  A vector is never compared with one of its own id or
    of another length.  Null and empty vectors, and those with a null or
    non-finite component, take no part.  Components and scores beyond 64 bits
    count as the largest or smallest 64-bit number.
    Rows repeated in ``vectors`` count once.  Other columns are ignored.
    """
    items, wanted = quantised(vectors, scale).distinct(), quantised(queries, scale).distinct()
    shards = math.ceil(items.count() / SHARD_ROWS) or 1
    blocks = math.ceil(wanted.count() / BLOCK_ROWS) or 1
    sample = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBE_ROWS).select("vec_id", "vector").toArrow()
    sizes = {len(vector) for vector in sample["vector"].to_pylist()}
    if len(sizes) == 1:
        sample = sample.filter(pa.array(~is_large(matrix(sample["vector"]))))
    probe = matrix(sample["vector"]) if len(sizes) == 1 and len(sample) else np.empty((0, 0))
    probe_ids = sample["vec_id"].to_numpy()

    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = wanted.select(F.col("vec_id").alias("query_id"), "vector", "size", spread(blocks).alias("block"), every(shards).alias("shard"))
    right = items.select("vec_id", "vector", "size", spread(shards).alias("shard"), every(blocks).alias("block"))
    keys = ["block", "shard", "size"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(
        partial(search_shard, k=k, probe_ids=probe_ids, probe=probe), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
