"""Remove passages of many words that occur more than once in a corpus.

The suffixes of all texts, cut off at the passage length, form a suffix tree
whose deepest inner nodes are the repeated passages.  The tree is never built
in one place.  Each suffix goes to a group chosen by its contents: the rarest
looking short run of words inside it.  Neighbouring suffixes mostly share that
run, so they travel together and cost little.  Suffixes are counted first, and
groups that would not fit in memory, such as those around a line that many texts
share, are split by the hash of the whole passage.  A group gets the keys of those
texts only that have suffixes in it, so what is sent does not depend on the number
of groups.  Inside a group, suffixes with equal edges (64-bit hashes of the whole
passage) are the leaves of one deep node.

Suffixes repeated within one block of documents settle each other on the spot
and are sent once, so a passage found in a third of all documents still makes
small groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import RangeHash, binary_column, mix, split_words, text_chunks

SEED_WORDS = 4
#: Texts whose suffixes are prepared together, and about how many bytes of text feed one group.
BLOCK_BYTES = 8 << 20
GROUP_BYTES = 20 << 20
#: Groups with more suffixes than this are split.
GROUP_SUFFIXES = 4_000_000

BLOCK_SCHEMA = "bucket long, keys binary, ends binary, hashes binary, shared binary, places binary, settled binary"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values


def gaps(places: np.ndarray) -> bytes:
    """Ascending places as differences, which are mostly 1 and compress well."""
    return np.diff(places, prepend=0).astype(np.uint32).tobytes()


def places_of(buffer: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(buffer, np.uint32), dtype=np.int64)


def suffixes(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: rows covered, suffixes of each text, their hashes and the hashes that place them in groups."""
    seed = min(SEED_WORDS, length)
    for first, end, data, offsets in text_chunks(column):
        words = split_words(data, offsets)
        starts, hashes = words.runs(length)
        if len(starts):
            every = np.arange(len(words.starts) - seed + 1)
            lowest = sliding_minimum(RangeHash(words.hashes)(every, every + seed), length - seed + 1)
            yield first, end, np.diff(np.searchsorted(starts, words.bounds)), hashes, lowest[starts]
        else:
            yield first, end, np.zeros(end - first, np.int64), hashes, hashes


def buckets_of(seeds: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(seeds) % np.uint64(buckets)).astype(np.int64)


def suffix_counts(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """How many suffixes fall into each bucket."""
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for *_, seeds in suffixes(batch.column("text"), length):
            counts += np.bincount(buckets_of(seeds, buckets), minlength=buckets)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "suffixes"])


def groups_of(bucket: np.ndarray, choice: np.ndarray, buckets: int, crowded: dict[int, int]) -> np.ndarray:
    """Group of each suffix; ``crowded`` says into how many groups a large bucket is split, and ``choice`` picks one."""
    if not crowded:
        return bucket
    numbers = np.array(sorted(crowded))
    pieces = np.array([crowded[number] for number in numbers.tolist()], np.uint64)
    at = np.minimum(np.searchsorted(numbers, bucket), len(numbers) - 1)
    piece = np.where(numbers[at] == bucket, choice % pieces[at], np.uint64(0))
    return bucket + piece.astype(np.int64) * buckets


def suffix_blocks(batches: Iterator[pa.RecordBatch], length: int, buckets: int, crowded: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Suffixes of each block of texts by group, with the texts that have suffixes there.

    Places count from the first suffix of the first of these texts, as if no other text lay between them.
    """
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for first, end, _, _ in text_chunks(batch.column("text"), BLOCK_BYTES):
            parts = list(suffixes(batch.column("text").slice(first, end - first), length))
            counts, hashes, seeds = (np.concatenate([part[i] for part in parts]) for i in (2, 3, 4))
            if not len(hashes):
                continue
            text_of = np.repeat(np.arange(len(counts)), counts)
            text_starts = np.cumsum(counts) - counts
            order = np.argsort(hashes)
            ranked = hashes[order]
            same = ranked[1:] == ranked[:-1]
            repeat, shared = np.zeros(len(order), bool), np.zeros(len(order), bool)
            repeat[order[1:]] = same
            shared[order[:-1]] = same
            # Equal suffixes meet in one group; settled ones need not meet and go where their block's key sends them.
            choice = np.where(repeat, mix(keys[first : first + 1].astype(np.uint64)), mix(hashes))
            group = groups_of(buckets_of(seeds, buckets), choice, buckets, crowded)
            by_group = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[by_group], prepend=-1, append=-1))
            rows = []
            for low, high in pairwise(cuts.tolist()):
                suffix = by_group[low:high]
                text = text_of[suffix]
                opens = np.diff(text, prepend=-1) != 0
                held = text[opens]
                ends = np.cumsum(counts[held])
                moved = text_starts[held] - (ends - counts[held])
                places = suffix - moved[np.cumsum(opens) - 1]
                settled = repeat[suffix]
                sent = suffix[~settled]
                rows.append((
                    int(group[suffix[0]]), keys[first:end][held].tobytes(), ends.astype(np.uint32).tobytes(), hashes[sent].tobytes(),
                    shared[sent].tobytes(), gaps(places[~settled]), gaps(places[settled]),
                ))
            columns = [pa.array([row[0] for row in rows], pa.int64())]
            columns += [binary_column([row[i] for row in rows]) for i in range(1, len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def deep_nodes(group: pa.Table) -> pa.Table:
    """Places of the suffixes of one group that share a node with another suffix, per text."""
    blocks = group.to_pylist()
    hashes = np.concatenate([np.frombuffer(block["hashes"], np.uint64) for block in blocks])
    repeated = np.concatenate([np.frombuffer(block["shared"], bool) for block in blocks])
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    keys, starts, at = [], [], 0
    for block in blocks:
        sent = places_of(block["places"])
        found = np.sort(np.concatenate([sent[repeated[at : at + len(sent)]], places_of(block["settled"])]))
        at += len(sent)
        ends = np.frombuffer(block["ends"], np.uint32).astype(np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        cuts = np.searchsorted(found, np.concatenate([[0], ends]))
        block_keys = np.frombuffer(block["keys"], np.int64)
        for i in np.flatnonzero(np.diff(cuts)):
            keys.append(block_keys[i])
            starts.append(gaps(found[cuts[i] : cuts[i + 1]] - begins[i]))
    return pa.table({"key": pa.array(keys, pa.int64()), "starts": binary_column(starts)})


def without_passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, found in zip(batch.column("text"), batch.column("starts")):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            totals.append(len(words))
            if found.is_valid and len(found):
                edges = np.zeros(len(words) + 1, np.int64)
                for part in found:
                    starts = places_of(part.as_buffer())
                    edges[starts] += 1
                    edges[starts + length] -= 1
                free = np.cumsum(edges[:-1]) == 0
                words = list(compress(words, free.tolist()))
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), binary_column(kept).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def suffix_groups(texts: DataFrame, length: int) -> DataFrame:
    """Suffixes of all texts in blocks; those with one ``bucket`` form a group of bounded size."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / GROUP_BYTES) + 1
    counts = texts.select("text").mapInArrow(partial(suffix_counts, length=length, buckets=buckets), "bucket long, suffixes long")
    large = counts.groupBy("bucket").agg(F.sum("suffixes").alias("suffixes")).where(F.col("suffixes") > GROUP_SUFFIXES)
    crowded = {bucket: math.ceil(total / GROUP_SUFFIXES) for bucket, total in large.collect()}
    return texts.mapInArrow(partial(suffix_blocks, length=length, buckets=buckets, crowded=crowded), BLOCK_SCHEMA)


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that starts anywhere else as well.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    left, joined by single spaces), one row per input row.  Runs are compared
    unchanged, within one text too, and judged on the input, so all copies of
    a passage go.  Null, empty and blank texts have no words and an empty
    ``kept_text``.  Repeated rows are copies of each other.  Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key"))
    found = (
        suffix_groups(texts, length)
        .groupBy("bucket")
        .applyInArrow(deep_nodes, "key long, starts binary")
        .groupBy("key")
        .agg(F.collect_list("starts").alias("starts"))
    )
    return texts.join(found, "key", "left").mapInArrow(
        partial(without_passages, length=length), "doc_id long, n_words long, n_removed long, kept_text string"
    )
