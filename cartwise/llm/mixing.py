"""Rates that bring the domains of a corpus to target weights, with soft membership.

A linear classifier, which learns from all labelled documents, gives every document a probability for each domain.  Projected
gradient steps then fit one rate per document, so that the tokens expected
from each domain match the target weights.  A step needs only sums over all
documents, and a document's rate follows from its probabilities and the few
numbers of each step, so no rates are stored or joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cartwise.llm.training import fit_on_shares, shares
from cartwise.llm.words import split_words, text_chunks
from cartwise.session import materialize

HASH_ROWS, ENDING_BYTES = 1 << 16, 3
#: What Adagrad takes as the squared gradients before the first step.
FIRST_HISTORY = 1e-2
EPOCHS, STEPS, TOLERANCE = 3, 40, 1e-6
ADDED = ["n_tokens", "rate", "copies"]


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows for every word (one for itself, one for its ending) and the words of each text."""
    words = split_words(data, offsets)
    endings = words.byte_hash(np.maximum(words.starts, words.ends - ENDING_BYTES), words.ends)
    rows = np.stack([words.hashes % np.uint64(HASH_ROWS), endings % np.uint64(HASH_ROWS) + np.uint64(HASH_ROWS)], axis=1)
    return rows.astype(np.int32), words.bounds


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def memberships(column: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and domain probabilities of every text; a text without words belongs to all domains alike."""
    counts, found = [np.empty(0, np.int64)], [np.empty((0, weights.shape[1]))]
    for _, _, data, offsets in text_chunks(column, 1 << 18):
        rows, bounds = features(data, offsets)
        sizes = np.diff(bounds)
        logits = np.zeros((len(sizes), weights.shape[1]))
        if len(rows):
            filled = np.flatnonzero(sizes)
            each = weights[rows[:, 0]] + weights[rows[:, 1]]
            logits[filled] = np.add.reduceat(each, bounds[filled], axis=0) / np.sqrt(sizes[filled, None])
        counts.append(sizes)
        found.append(softmax(logits))
    return np.concatenate(counts), np.concatenate(found)


def learn(batches: Iterator[pa.RecordBatch], state: np.ndarray, random: np.random.Generator, domains: list[str]) -> None:
    """Adagrad steps, one per text; ``state`` holds the weights and the sums of squared gradients."""
    weights, history = state.reshape(2, 2 * HASH_ROWS, len(domains))
    for batch in batches:
        classes = np.searchsorted(domains, batch.column("domain").to_pylist())
        for first, _, data, offsets in text_chunks(batch.column("text")):
            found, bounds = features(data, offsets)
            for i in random.permutation(len(bounds) - 1):
                rows = found[bounds[i] : bounds[i + 1]].ravel()
                if len(rows):
                    used, counts = np.unique(rows, return_counts=True)
                    scale = (counts / np.sqrt(len(rows) / 2))[:, None]
                    error = softmax((weights[used] * scale).sum(axis=0, keepdims=True))
                    error[0, classes[first + i]] -= 1
                    gradient = scale * error
                    history[used] += gradient**2
                    weights[used] -= 0.1 * gradient / np.sqrt(history[used])


def train(labelled: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Weights of a softmax classifier over hashed words, from the whole texts of all labelled documents."""
    known = labelled.where("domain is not null and text is not null").select("domain", "text")
    sizes = {row.domain: row["count"] for row in known.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return np.zeros((2 * HASH_ROWS, 1), np.float32), domains or ["all"]
    first = np.zeros((2, 2 * HASH_ROWS, len(domains)), np.float32)
    first[1] = FIRST_HISTORY
    dealt = shares(known, sum(sizes.values()))
    try:
        state = fit_on_shares(dealt, first.ravel(), partial(learn, domains=domains), EPOCHS)
    finally:
        dealt.unpersist()
    return state.reshape(first.shape)[0], domains


def rates(member: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after the given gradient steps, each followed by the projection to ``least`` or more."""
    rate = np.ones(len(member))
    for step in steps:
        rate = np.maximum(least, rate - member @ step)
    return rate


def compact(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, member = memberships(batch.column("text"), weights)
        packed = np.column_stack([counts, member]).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], names=["packed"])


def totals(batches: Iterator[pa.RecordBatch], steps: list[np.ndarray], least: float, width: int) -> Iterator[pa.RecordBatch]:
    """Expected tokens per domain, and how they answer to a step while rates above the bound can move."""
    total = np.zeros((width + 1, width))
    for batch in batches:
        for packed in batch.column("packed"):
            table = np.frombuffer(packed.as_buffer(), np.float64).reshape(-1, width + 1)
            tokens, member = table[:, 0], table[:, 1:]
            rate = rates(member, steps, least)
            total[0] += (tokens * rate) @ member
            free = tokens * ((rate > least) | (not steps))
            total[1:] += member.T @ (free[:, None] * member)
    yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "value"])


def fit_rates(packed: DataFrame, domains: list[str], weights: dict[str, float] | None, smoothing: float, least: float) -> list[np.ndarray]:
    """Gradient steps that bring the expected tokens of all domains to their targets."""
    width, steps, wanted, before = len(domains), [], None, np.inf
    while len(steps) < STEPS:
        partial_sums = packed.mapInArrow(partial(totals, steps=steps, least=least, width=width), "place int, value double")
        sums = np.zeros((width + 1) * width)
        for place, value in partial_sums.groupBy("place").sum("value").collect():
            sums[place] = value
        have, response = sums[:width], sums[width:].reshape(width, width)
        if wanted is None:
            if not have.sum():
                break
            shares = have / have.sum()
            target = np.array([weights.get(name, 0.0) for name in domains]) if weights else shares**smoothing
            present = target > 0
            wanted = target * (have[present] / target[present]).max()
        gap = have - wanted
        if np.abs(gap).sum() <= TOLERANCE * wanted.sum() or np.abs(gap).sum() >= before * (1 - 1e-4):
            break
        before = np.abs(gap).sum()
        # The gradient, scaled by the response of the free rates, as plain steps crawl when domains differ much in size.
        steps.append(np.linalg.lstsq(response + 1e-9 * np.trace(response) * np.eye(width), gap, rcond=None)[0])
    return steps


def with_rates(batches: Iterator[pa.RecordBatch], weights: np.ndarray, steps: list[np.ndarray], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, member = memberships(batch.column("text"), weights)
        columns = [*batch.columns, pa.array(counts, pa.int64()), pa.array(rates(member, steps, least))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "n_tokens", "rate"])


def mix_domains(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, least_rate: float = 0.0
) -> DataFrame:
    """Add to every document the rate at which to use it, so that domains reach their target weights.

    ``labelled`` has ``text`` and ``domain``.  ``weights`` gives the target
    share of tokens per domain; without it, shares are smoothed by raising
    today's to the power ``smoothing``.  The whole is sized so that no wanted
    domain shrinks.  ``least_rate`` bounds all rates from below.

    Keeps all rows and columns and adds ``n_tokens`` (words), ``rate`` and
    ``copies``, a whole number with the rate as its expectation, drawn by a
    hash of the row; columns of these names are replaced.  Null and empty texts
    have no tokens and belong to all domains alike.  With fewer than two
    labelled domains every rate is 1.
    """
    kept = docs.drop(*ADDED)
    model, domains = train(labelled)
    packed = materialize(kept.select("text").mapInArrow(partial(compact, weights=model), "packed binary"), "memberships")
    steps = fit_rates(packed, domains, weights, smoothing, least_rate)
    schema = StructType([*kept.schema, StructField("n_tokens", LongType()), StructField("rate", DoubleType())])
    rated = kept.mapInArrow(partial(with_rates, weights=model, steps=steps, least=least_rate), schema)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
