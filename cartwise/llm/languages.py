"""Language of whole texts by a byte-level convolutional network.

A text is cut into fixed-length windows of bytes.  The network judges every
window; the text's language is the one with the highest mean probability,
weighted by the bytes in each window.  It is trained in numpy on windows from
a bounded sample of documents per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.convolution import ConvolutionalClassifier, Sequences
from cartwise.llm.training import fit_on_sample, only_chunk, stretches
from cartwise.llm.words import text_chunks

WINDOW = 256
SLICE_WINDOWS = 512
#: Documents per language used for training, and the most characters read of each, spread over its text.
SAMPLE_PER_LANGUAGE, SAMPLE_CHARS = 1500, 600
UNKNOWN = "und"


def byte_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[Sequences, np.ndarray]:
    """All windows of consecutive texts, and the first window of each text."""
    sizes = np.diff(offsets)
    windows = -(-sizes // WINDOW)
    first = np.cumsum(windows) - windows
    lengths = np.full(int(windows.sum()), WINDOW, np.int64)
    filled = sizes > 0
    lengths[(first + windows - 1)[filled]] = (sizes - (windows - 1) * WINDOW)[filled]
    return Sequences(data[:, None], lengths), first


def predict_slices(model: ConvolutionalClassifier, windows: Sequences, table: np.ndarray) -> np.ndarray:
    """Probabilities of all windows, a bounded number at a time, so that one long text needs no more memory than many short ones."""
    ends = np.concatenate([[0], np.cumsum(windows.lengths)])
    found = []
    for low in range(0, len(windows.lengths), SLICE_WINDOWS):
        high = min(low + SLICE_WINDOWS, len(windows.lengths))
        found.append(model.predict(Sequences(windows.symbols[ends[low] : ends[high]], windows.lengths[low:high]), table))
    return np.concatenate(found)


def predicted(batches: Iterator[pa.RecordBatch], model: ConvolutionalClassifier, languages: list[str]) -> Iterator[pa.RecordBatch]:
    table = model.table()
    for batch in batches:
        best, scores = [], []
        for _, _, data, offsets in text_chunks(batch.column("text"), 1 << 16):
            windows, first = byte_windows(data, offsets)
            total = np.zeros((len(offsets) - 1, len(languages)))
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                judged = predict_slices(model, windows, table) * windows.lengths[:, None]
                total[filled] = np.add.reduceat(judged, first[filled], axis=0) / np.diff(offsets)[filled, None]
            best.append(total.argmax(axis=1))
            scores.append(total.max(axis=1))
        names = np.array(languages, object)[np.concatenate(best)] if best else []
        columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])


def classifier(languages: list[str]) -> ConvolutionalClassifier:
    return ConvolutionalClassifier(256, len(languages), widths=(2, 3, 4), filters=8, spread=0.3)


def fit_sample(rows: pa.Table, languages: list[str]) -> dict[str, np.ndarray]:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    classes = np.searchsorted(languages, rows["lang"].to_pylist())
    symbols, lengths, labels = [], [], []
    for first, end, data, offsets in text_chunks(only_chunk(rows, "text")):
        windows, starts = byte_windows(data, offsets)
        symbols.append(windows.symbols)
        lengths.append(windows.lengths)
        labels.append(np.repeat(classes[first:end], np.diff(np.append(starts, len(windows.lengths)))))
    model = classifier(languages)
    model.fit(Sequences(np.concatenate(symbols), np.concatenate(lengths)), np.concatenate(labels))
    return model.weights


def train(docs: DataFrame) -> tuple[ConvolutionalClassifier, list[str]]:
    """Fit on windows spread over the texts of a bounded sample of documents per language."""
    known = docs.where("text is not null and lang is not null and text rlike '\\\\p{L}'")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ConvolutionalClassifier(256, 1), [UNKNOWN]
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / counts[lang]))])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = known.where(place < shares[F.col("lang")]).select("doc_id", "lang", stretches(F.col("text"), SAMPLE_CHARS, 3).alias("text"))
    weights = fit_on_sample(sample, partial(fit_sample, languages=languages))
    model = classifier(languages)
    model.weights = weights or model.weights
    return model, languages


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Predict the language of every document after learning from those that state theirs.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (mean probability of that
    language), one row per input row.  ``learn_from`` limits the documents
    learned from; the prediction depends on the text alone.  A text that is
    null or has no letter gets ``und`` and score 0, and so does every text when
    no document states a language.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    model, languages = train(texts if learn_from is None else texts.where(learn_from))
    results = texts.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")).mapInArrow(
        partial(predicted, model=model, languages=languages), "doc_id long, lang_pred string, score double"
    )
    empty = F.col("score") == 0
    return results.withColumn("lang_pred", F.when(empty, F.lit(UNKNOWN)).otherwise(F.col("lang_pred")))
