"""Fit small models inside tasks, away from the driver.

``fit_on_shares`` learns from all rows of a table: every share of the rows
improves the same model on its own, and the mean of their changes is the next
model.  ``fit_on_sample`` fits on a bounded sample in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task learns from between two means.
SHARE_ROWS = 8192
#: Values of a model that are averaged together.
BLOCK = 1 << 14


def _changes(batches: Iterator[pa.RecordBatch], state: Broadcast[np.ndarray], learn: Callable, turn: int) -> Iterator[pa.RecordBatch]:
    own = state.value.copy()
    learn(batches, own, np.random.default_rng(turn))
    own -= state.value
    for place in range(0, len(own), BLOCK):
        change = own[place : place + BLOCK]
        if change.any():
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), pa.array([change.tobytes()], pa.binary())], names=["place", "change"])


def _mean_change(block: pa.Table) -> pa.Table:
    """Each value's mean over the shares that changed it, so that what few of them hold is learnt as fast as the rest."""
    total, changed = 0.0, 0
    for packed in block["change"]:
        change = np.frombuffer(packed.as_buffer(), np.float32)
        total, changed = total + change.astype(np.float64), changed + (change != 0)
    mean = (total / np.maximum(changed, 1)).astype(np.float32)
    return pa.table({"place": block["place"][:1], "change": pa.array([mean.tobytes()], pa.binary())})


def shares(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` dealt evenly over tasks that each learn from about ``SHARE_ROWS``, in an order free of the input's; unpersist it after use."""
    dealt = rows.repartition(-(-count // SHARE_ROWS)).sortWithinPartitions(F.xxhash64(*rows.columns))
    return dealt.persist(StorageLevel.DISK_ONLY)


def fit_on_shares(
    dealt: DataFrame, state: np.ndarray, learn: Callable[[Iterator[pa.RecordBatch], np.ndarray, np.random.Generator], None], rounds: int
) -> np.ndarray:
    """The float32 values ``state`` after ``rounds`` passes over all rows of ``dealt``.

    ``learn`` takes the rows of one task and changes the values it is given in
    place.  Spark averages the changes; the driver holds one model.
    """
    for turn in range(rounds):
        # Shared by hand, so that no pass leaves its copies of the model on the disks.
        shared = dealt.sparkSession.sparkContext.broadcast(state)
        changes = dealt.mapInArrow(partial(_changes, state=shared, learn=learn, turn=turn), "place long, change binary")
        means = changes.groupBy("place").applyInArrow(_mean_change, "place long, change binary").toArrow()
        shared.destroy()
        state = state.copy()
        for place, packed in zip(means["place"].to_pylist(), means["change"]):
            change = np.frombuffer(packed.as_buffer(), np.float32)
            state[place : place + len(change)] += change
    return state


def _fit(batches: Iterator[pa.RecordBatch], fit: Callable[[pa.Table], Any]) -> Iterator[pa.RecordBatch]:
    rows = list(batches)
    if rows:
        model = pickle.dumps(fit(pa.Table.from_batches(rows).combine_chunks()))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])


def fit_on_sample(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """What ``fit`` returns for all rows of ``sample``, or None without rows.

    The caller bounds the sample.  Only the result, plain arrays and values,
    comes back to the driver.
    """
    row = sample.repartition(1).mapInArrow(partial(_fit, fit=fit), "model binary").first()
    return None if row is None else pickle.loads(row.model)


def stretches(text: Column, most: int, parts: int = 10) -> Column:
    """A text of at most ``most`` characters whole, a longer one as ``parts`` stretches spread evenly from its start to its end."""
    size = most // parts
    step = (F.char_length(text) - size) / (parts - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(size)))
    return F.when(F.char_length(text) > most, F.array_join(pieces, " ")).otherwise(text)


def only_chunk(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
