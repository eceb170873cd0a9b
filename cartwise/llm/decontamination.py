"""Find passages of benchmark items in documents, allowing for edited words.

1. An item of ``n`` words with at most ``k`` words edited keeps some run of
   ``ceil((n - k) / (k + 1))`` words intact.  Where a text holds such a run, it
   is laid against the item and gives a window of the item's size; any text
   without one is provably clean.
2. Each word of the item that is missing around the window costs an edit, so
   windows that lack more than ``k`` of them are dropped.
3. What is left is verified by the exact word edit distance to the best
   matching stretch of the text.

No step leaves out a passage within the allowed edits, however long the item.

Items are read in blocks of bounded size, so neither their number nor the
size of what each task receives depends on the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import RangeHash, split_words, text_chunks

SEED_WORDS = 3
ITEM_BLOCK_BYTES = 16 << 20

LEAK_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, edits long"


def best_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into some stretch of ``text``, with its first word and end."""
    width = len(text) + 1
    cost, begin, steps = np.zeros(width, np.int64), np.arange(width), np.arange(width)
    for n, word in enumerate(item, 1):
        above, diagonal = cost + 1, np.concatenate([[n], cost[:-1] + (text != word)])
        from_diagonal = np.concatenate([[0], begin[:-1]])
        best = np.minimum(above, diagonal)
        origin = np.where(diagonal <= above, from_diagonal, begin)
        reach = np.minimum.accumulate((best - steps) * width + steps)
        source = reach % width
        cost, begin = best[source] + steps - source, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class Items:
    """Benchmark items as word hashes, with an index of their short runs."""

    def __init__(self, ids: list[int], texts: list[str | None], similarity: float):
        self.ids, self.words, self.edits = ids, [], []
        runs = []
        for _, _, data, offsets in text_chunks(pa.array(texts, pa.string())):
            words = split_words(data, offsets)
            self.words += [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        for number, words in enumerate(self.words):
            edits = int((1 - similarity) * len(words) + 1e-9)
            self.edits.append(edits)
            seed = min(SEED_WORDS, -(-(len(words) - edits) // (edits + 1)))
            if seed:
                starts = np.arange(len(words) - seed + 1)
                hashes = RangeHash(words)(starts, starts + seed)
                runs += [(seed, h, number, start) for start, h in enumerate(hashes)]
        self.runs = {}
        for seed in {run[0] for run in runs}:
            own = sorted(run[1:] for run in runs if run[0] == seed)
            hashes, number, start = (np.array(x) for x in zip(*own))
            self.runs[seed] = hashes.astype(np.uint64), number.astype(np.int64), start.astype(np.int64)


def aligned_windows(words, items: Items) -> np.ndarray:
    """Distinct (item, first word) pairs where a text holds a run of an item; the first word may lie before the text."""
    found = [np.empty((0, 3), np.int64)]
    for seed, (hashes, number, start) in items.runs.items():
        firsts, own = words.runs(seed)
        known = np.zeros(1 << 20, bool)
        known[hashes >> np.uint64(44)] = True
        likely = np.flatnonzero(known[own >> np.uint64(44)])
        low, high = (np.searchsorted(hashes, own[likely], side) for side in ("left", "right"))
        hits = high - low
        entry = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        place = np.repeat(firsts[likely], hits)
        text = np.searchsorted(words.bounds, place, "right") - 1
        found.append(np.stack([number[entry], place - start[entry], text], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def leaks(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, _, data, offsets in text_chunks(batch.column("text")):
            words = split_words(data, offsets)
            windows = aligned_windows(words, items)
            low, high = words.bounds[windows[:, 2]], words.bounds[windows[:, 2] + 1]
            best: dict[tuple[int, int], tuple] = {}
            for (item, begin, text), a, b in zip(windows.tolist(), low.tolist(), high.tolist()):
                slack = items.edits[item]
                begin = max(begin, a)
                a, b = max(a, begin - slack), min(b, begin + len(items.words[item]) + slack)
                wanted, stretch = items.words[item], words.hashes[a:b]
                if np.isin(wanted, stretch, invert=True).sum() > slack:
                    continue
                edits, origin, end = best_stretch(wanted, stretch)
                if edits <= slack:
                    row = (edits, a + origin - int(words.bounds[text]), end - origin)
                    best[text, item] = min(best.get((text, item), row), row)
            rows = [(ids[first + t].as_py(), items.ids[i], at, n, edits) for (t, i), (edits, at, n) in best.items()]
            columns = list(zip(*rows)) or [[]] * 5
            names = [field.split()[0] for field in LEAK_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
        if size > ITEM_BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item with at most ``1 - similarity`` of its words edited.

    Returns one row per document and item found: ``doc_id``, ``item_id``, the
    best matching stretch (``first_word``, counted from 0, and ``n_words``) and
    its ``edits``.  Case and white space do not matter.  Null, empty and
    blank texts and items match nothing; repeated rows each give their own
    result.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    passages = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where("text is not null")
    found = [
        texts.mapInArrow(partial(leaks, items=Items(ids, passage, similarity)), LEAK_SCHEMA)
        for ids, passage in item_blocks(passages)
    ]
    return reduce(DataFrame.union, found)
