"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Every text becomes its set of word shingles, a band key per group of minima
   and the lowest bits of all minima, packed into longs.
2. Texts with equal sets collapse into one node.
3. Nodes that share a band key are candidates.  A first round pairs each node
   with the smallest node of its buckets; a second pairs only nodes of one
   bucket that the first left in different components.  So a large group of
   near copies costs a link or two per member, and no link between different
   groups is lost.
4. The packed bits give a collision-corrected estimate that discards hopeless
   pairs, and a parity map of each set bounds how much two sets can share.  The
   rest are compared on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.words import ASCII_LOWER, binary_column, list_column, mix, split_words, text_chunks
from cartwise.session import materialize

BANDS, ROWS = 40, 6
BITS = 2
LANES = 64 // BITS
#: Pairs estimated this far below the threshold are discarded: five standard errors of the estimate.
ESTIMATE_MARGIN = 0.2
#: Bits of the parity map.  Two maps differ in no more places than their sets do.
PARITY_BITS = 1024

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_id binary, bands array<long>, low_bits array<long>, parity array<long>"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words; a shorter text is one run."""
    for first, end, data, offsets in text_chunks(column):
        words = split_words(ASCII_LOWER[data], offsets)
        starts, hashes = words.runs(width)
        cuts = np.searchsorted(starts, words.bounds)
        for i in range(end - first):
            low, high = words.bounds[i], words.bounds[i + 1]
            if high - low >= width or high == low:
                yield np.unique(hashes[cuts[i] : cuts[i + 1]])
            else:
                whole = words.hashes[low:high] * np.arange(3, 2 * (high - low) + 3, 2, dtype=np.uint64)
                yield mix(whole.sum(keepdims=True, dtype=np.uint64) + np.uint64(high - low))


def minima(hashes: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of many 32-bit permutations."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for part in range(0, len(values), 1024):
        np.minimum(least, (factors * values[part : part + 1024] + shifts).min(axis=1), out=least)
    return least


def parity_map(hashes: np.ndarray) -> np.ndarray:
    """One bit per cell of a small table: whether an odd number of the set's hashes fall there."""
    held = np.bincount((hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").view(np.int64)


def sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(8)
    count = BANDS * ROWS
    factors = random.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, (count, 1), np.uint32)
    weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    band_salt = mix(np.arange(101, 101 + BANDS, dtype=np.uint64))
    packing = np.uint64(BITS) * (np.arange(count, dtype=np.uint64) % np.uint64(LANES))
    words = range(0, count, LANES)
    for batch in batches:
        sizes, ids, bands, packed, parities = [], [], [], [], []
        for hashes in shingle_sets(batch.column("text"), width):
            sizes.append(len(hashes))
            if not len(hashes):
                ids.append(None)
                continue
            ids.append(np.array([hashes.sum(), mix(hashes ^ np.uint64(0xABCDEF)).sum()], np.uint64).tobytes())
            least = minima(hashes, factors, shifts).astype(np.uint64)
            bands.append(mix((mix(least.reshape(BANDS, ROWS) + weights) * weights).sum(axis=1) + band_salt))
            packed.append(np.add.reduceat((mix(least) & np.uint64((1 << BITS) - 1)) << packing, words))
            parities.append(parity_map(hashes))
        filled = np.array([i is not None for i in ids], dtype=np.int64)
        flat = lambda parts: np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                binary_column(ids),
                list_column(flat(bands), filled * BANDS, pa.int64()),
                list_column(flat(packed), filled * len(words), pa.int64()),
                list_column(flat(parities), filled * (PARITY_BITS // 64), pa.int64()),
            ],
            names=["doc_id", "n_shingles", "set_id", "bands", "low_bits", "parity"],
        )


def packed_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, _, _ in text_chunks(batch.column("text")):
            rows = batch.slice(first, end - first)
            sets = [hashes.tobytes() for hashes in shingle_sets(rows.column("text"), width)]
            yield pa.RecordBatch.from_arrays([rows.column("node"), binary_column(sets)], names=["node", "shingles"])


def similar(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose whole sets satisfy 100 * intersection >= threshold * union."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_set"), batch.column("right_set")):
            a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
            shared = 0
            if 100 * min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= threshold * (len(a) + len(b) - shared))
        yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))


def estimate(left: Column, right: Column) -> Column:
    """Similarity from the share of equal low bits, corrected for minima that agree by chance."""
    lanes = F.lit(sum(1 << (BITS * lane) for lane in range(LANES)))
    unequal = F.lit(0)
    for i in range(-(-BANDS * ROWS // LANES)):
        differing = left[i].bitwiseXOR(right[i])
        unequal += F.bit_count(differing.bitwiseOR(F.shiftright(differing, 1)).bitwiseAND(lanes))
    chance = 2.0**-BITS
    return (1 - unequal / F.lit(float(BANDS * ROWS)) - chance) / (1 - chance)


def can_be_similar(left: str, right: str, threshold: int) -> Column:
    """False for pairs of nodes whose sketches rule out the threshold.

    Similar sets differ in a limited number of shingles, and so do their parity
    maps.  Where many shingles share a cell, maps differ in fewer places; the
    limit is then what is expected at the threshold and six standard errors.
    """
    side = lambda name: (F.col(f"{name}_sketch.{field}") for field in ("n_shingles", "low_bits", "parity"))
    (left_size, left_bits, left_parity), (right_size, right_bits, right_parity) = side(left), side(right)
    differing = F.lit(0)
    for i in range(PARITY_BITS // 64):
        differing += F.bit_count(left_parity[i].bitwiseXOR(right_parity[i]))
    most = (left_size + right_size) * F.lit((100 - threshold) / (100 + threshold))
    expected = PARITY_BITS / 2 * (1 - F.exp(-2 * most / PARITY_BITS))
    return (
        (100 * F.least(left_size, right_size) >= threshold * F.greatest(left_size, right_size))
        & (differing <= F.least(most + 1e-6, expected + 3 * PARITY_BITS**0.5))
        & (estimate(left_bits, right_bits) >= threshold / 100 - ESTIMATE_MARGIN)
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of ``threshold`` percent or more.

    Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest
    ``doc_id`` reachable over links, itself included) and ``kept`` (true for the
    document that gives its group its id), one row per input row.

    A null, empty or blank text has an empty set and is linked with nothing.  A
    text of fewer than ``width`` words is one shingle.  Rows that repeat a
    ``doc_id`` count as one document.  A row without ``doc_id`` is linked with
    nothing, keeps a null ``component_id`` and is kept.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    sketches = materialize(texts.mapInArrow(partial(sketch, width=width), SKETCH_SCHEMA), "sketches")
    linkable = sketches.where("doc_id is not null and set_id is not null")
    held = F.struct("bands", F.struct("n_shingles", "low_bits", "parity").alias("sketch"))
    nodes = linkable.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first(held).alias("held"))
    nodes = materialize(nodes.select("set_id", "node", "held.*"), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    crowded = materialize(members.join(leaders.drop("n"), "bucket"), "crowded")
    sketched = nodes.select("node", "sketch")

    first = crowded.where("node != leader").select(F.col("node").alias("left"), F.col("leader").alias("right")).distinct()
    needed = crowded.select("node").distinct()
    sources = texts.join(needed, texts.doc_id == needed.node).select("node", "text")
    sets = materialize(sources.mapInArrow(partial(packed_sets, width=width), "node long, shingles binary"), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(sets.toDF("left", "left_set"), "left")
            .join(sets.toDF("right", "right_set"), "right")
            .mapInArrow(partial(similar, threshold=threshold), "left long, right long")
        )

    likely = (
        first.join(sketched.toDF("left", "left_sketch"), "left")
        .join(sketched.toDF("right", "right_sketch"), "right")
        .where(can_be_similar("left", "right", threshold))
    )
    groups = materialize(connected_components(confirmed(likely.select("left", "right")), "left", "right"), "groups")

    placed = crowded.join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    shares = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = mixed.where("parts > 1").select("bucket", "main")
    open_buckets = materialize(placed.join(mixed, "bucket").join(sketched, "node"), "open-buckets")
    side = lambda name: [F.col(old).alias(f"{name}{new}") for old, new in (("node", ""), ("component", "_component"), ("sketch", "_sketch"))]
    outsiders = open_buckets.where("component != main").select("bucket", *side("left"))
    others = open_buckets.select("bucket", *side("right"), F.expr("component = main").alias("in_main"))
    second = (
        outsiders.join(others, "bucket")
        .where(F.expr("left_component != right_component and (in_main or left < right)") & can_be_similar("left", "right", threshold))
        .select("left", "right")
        .distinct()
        .join(first, ["left", "right"], "left_anti")
        .join(first.toDF("right", "left"), ["left", "right"], "left_anti")
    )
    # The later links join whole components, so only those are merged.
    between = (
        confirmed(second)
        .join(groups.toDF("left", "left_component"), "left", "left")
        .join(groups.toDF("right", "right_component"), "right", "left")
        .select(F.coalesce("left_component", "left").alias("left"), F.coalesce("right_component", "right").alias("right"))
    )
    merged = connected_components(between, "left", "right").toDF("component", "merged")
    components = (
        nodes.select("set_id", "node")
        .join(groups, "node", "left")
        .select("set_id", F.coalesce("component", "node").alias("component"))
        .join(merged, "component", "left")
        .select("set_id", F.coalesce("merged", "component").alias("component_id"))
    )
    identified = sketches.select("doc_id", "n_shingles", "set_id")
    return (
        identified.join(components, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
