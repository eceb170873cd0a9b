"""Toxic documents, scored by a convolutional classifier over whole texts.

Words are lower-cased runs between white space and ASCII punctuation.  Each is
embedded by two independent hashes and by its first bytes, so inflected forms
share a part and unrelated words hardly ever share a whole vector.  The
classifier learns from the whole texts of all labelled documents but a fifth,
which is set aside to choose the score from which a document of each language
counts as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartwise.functions.running import running_totals
from cartwise.llm.convolution import FIRST_HISTORY, LEAST_HOLDERS, ConvolutionalClassifier, Sequences
from cartwise.llm.training import fit_on_shares, shares
from cartwise.llm.words import mix, split_words, text_chunks
from cartwise.session import materialize

HASH_ROWS = 1 << 16
STEM_BYTES = (4, 6)
#: Passes over the labelled documents.
ROUNDS = 5
#: Up to this many labels go to every executor whole (about 30 bytes each), so that texts without one are never shuffled.
BROADCAST_LABELS = 4_000_000
#: A language needs this many toxic documents in the calibration part to get a threshold of its own.
CALIBRATION_TOXIC = 20

WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32


def word_sequences(data: np.ndarray, offsets: np.ndarray) -> Sequences:
    words = split_words(WORD_BYTES[data], offsets)
    hashes = [words.hashes, mix(words.hashes)]
    hashes += [words.byte_hash(words.starts, np.minimum(words.ends, words.starts + size)) for size in STEM_BYTES]
    rows = [values % np.uint64(HASH_ROWS) + np.uint64(part * HASH_ROWS) for part, values in enumerate(hashes)]
    return Sequences(np.stack(rows, axis=1).astype(np.int32), np.diff(words.bounds))


def score_texts(column: pa.Array, model: ConvolutionalClassifier, table: np.ndarray) -> np.ndarray:
    parts = [np.empty(0)]
    for _, _, data, offsets in text_chunks(compute.utf8_lower(column), 1 << 18):
        parts.append(model.predict(word_sequences(data, offsets), table)[:, 1])
    return np.concatenate(parts)


def scored(batches: Iterator[pa.RecordBatch], model: ConvolutionalClassifier, keep: list[str]) -> Iterator[pa.RecordBatch]:
    table = model.table()
    for batch in batches:
        scores = score_texts(batch.column("text"), model, table).astype(np.float64)
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(scores)], names=[*keep, "score"])


def classifier() -> ConvolutionalClassifier:
    return ConvolutionalClassifier((2 + len(STEM_BYTES)) * HASH_ROWS, 2, widths=(1, 2, 3))


def count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each embedding row."""
    model = classifier()
    found = np.zeros(model.rows, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_chunks(compute.utf8_lower(batch.column("text"))):
            found += model.holders(word_sequences(data, offsets))
    held = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["row", "n"])


def parts(state: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """The weights and the sums of squared gradients that lie in ``state``, as views of it."""
    found, at = [], 0
    for _ in range(2):
        found.append({})
        for name, value in weights.items():
            found[-1][name] = state[at : at + value.size].reshape(value.shape)
            at += value.size
    return found[0], found[1]


def learn(
    batches: Iterator[pa.RecordBatch], state: np.ndarray, random: np.random.Generator, model: ConvolutionalClassifier, number: np.ndarray
) -> None:
    model.weights, history = parts(state, model.weights)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, end, data, offsets in text_chunks(compute.utf8_lower(batch.column("text"))):
            words = word_sequences(data, offsets)
            model.learn(Sequences(number[words.symbols], words.lengths), toxic[first:end], history, random)


def fit(dealt: DataFrame) -> ConvolutionalClassifier:
    """The classifier after several passes over all texts."""
    model = classifier()
    held = dealt.mapInArrow(count_holders, "row long, n long").groupBy("row").agg(F.sum("n").alias("n"))
    trained = np.sort(held.where(F.col("n") >= LEAST_HOLDERS).select("row").toArrow()["row"].to_numpy())
    narrow, number = model.narrowed(trained)
    first = np.concatenate([value.ravel() for value in narrow.weights.values()])
    state = np.concatenate([first, np.full_like(first, FIRST_HISTORY)])
    # Tasks get the weights with the state.
    narrow.weights["embedding"] = np.zeros_like(narrow.weights["embedding"])
    state = fit_on_shares(dealt, state, partial(learn, model=narrow, number=number), ROUNDS)
    narrow.weights, _ = parts(state, narrow.weights)
    model.widen(narrow, trained)
    return model


def best_thresholds(judged: DataFrame) -> dict[str, float]:
    """Per language with enough toxic documents, the middle between neighbouring scores that gives the highest F1."""
    counts = materialize(
        judged.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), (-F.col("score")).alias("falling")).agg(
            F.count("*").alias("n"), F.sum("toxic").alias("hits")
        ),
        "toxicity-scores",
    )
    totals = counts.groupBy("lang").agg(F.sum("hits").alias("toxic")).where(F.col("toxic") >= CALIBRATION_TOXIC)
    f1 = 2 * F.col("cum_hits") / (F.col("cum_n") + F.col("toxic"))
    ranked = running_totals(counts, ["lang"], "falling", ["n", "hits"]).join(totals, "lang")
    cuts = ranked.groupBy("lang").agg(F.max_by("falling", F.struct(f1, -F.col("falling"))).alias("cut"))
    after = F.min(F.when(F.col("falling") > F.col("cut"), F.col("falling")))
    found = counts.join(cuts, "lang").groupBy("lang", "cut").agg(F.coalesce(after, F.lit(0.0)).alias("after"))
    return {row.lang: -(row.cut + row.after) / 2 for row in found.orderBy("lang").collect()}


def train(docs: DataFrame, labels: DataFrame) -> tuple[ConvolutionalClassifier, dict[str, float]]:
    """Learn from all labelled documents; without any, every score is one half."""
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marks = marks.where("toxic in (0, 1)")
    if marks.count() <= BROADCAST_LABELS:
        marks = F.broadcast(marks)
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    rows = docs.where("text is not null").join(marks, "doc_id").select("text", "lang", "toxic", aside.alias("aside"))
    sizes = {(row.aside, row.toxic): row["count"] for row in rows.groupBy("aside", "toxic").count().collect()}
    classes = {toxic for _, toxic in sizes}
    if len(classes) < 2:
        model = classifier()
        model.weights["output"][:] = 0
        if classes:
            model.weights["output_bias"][:] = [-5, 5] if classes.pop() else [5, -5]
        return model, {}
    dealt = shares(rows.where("not aside").select("text", "toxic"), sum(n for (aside, _), n in sizes.items() if not aside))
    try:
        model = fit(dealt)
    finally:
        dealt.unpersist()
    if sizes.get((True, 1), 0) < CALIBRATION_TOXIC:
        return model, {}
    judged = rows.where("aside").select("text", "lang", "toxic")
    return model, best_thresholds(judged.mapInArrow(partial(scored, model=model, keep=["lang", "toxic"]), "lang string, toxic int, score double"))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, keep_text: bool = False) -> DataFrame:
    """Score every document for toxicity after learning from the labelled ones.

    Adds ``score`` (0 to 1, higher is likelier toxic) and ``rejected`` (the
    score reaches the threshold of the document's language, 0.5 where that has
    none) to the rows of ``docs``; columns of these names are replaced, and
    ``text`` is left out unless ``keep_text`` is set.  ``learn_from`` limits the
    labelled documents used.  The score depends on the text alone; null, empty
    and blank texts get the score of a text without words.  With labels of one
    class only, every document gets that class.
    """
    known = labels.select(F.col("doc_id").cast("long"), "toxic")
    texts = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    model, thresholds = train(texts, known if learn_from is None else known.where(learn_from))
    kept = docs.drop("score", "rejected")
    fields = [field for field in kept.schema if keep_text or field.name != "text"]
    results = kept.mapInArrow(
        partial(scored, model=model, keep=[field.name for field in fields]), StructType([*fields, StructField("score", DoubleType())])
    )
    own = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]) if thresholds else None
    threshold = F.lit(0.5) if own is None else F.coalesce(own[F.coalesce("lang", F.lit(""))], F.lit(0.5))
    return results.withColumn("rejected", F.col("score") >= threshold)
