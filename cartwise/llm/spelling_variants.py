"""Group spelling variants of a corpus' words by a variable-length gram index.

1. A small dictionary names the grams that are too common to tell words apart.
   Words are cut into overlapping grams, and a gram of the dictionary is
   extended until it is rare or of full length.
2. For every place in a word it is known which grams one edit there can
   affect.  All others must be the same in a near word, so words are listed
   under the grams that each place leaves alone, and two words meet only where
   these whole lists agree.
3. Pairs that meet are verified letter by letter.

A rare word then takes the most frequent near word as its form.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import ASCII_LOWER, binary_column, split_words, text_chunks
from cartwise.session import materialize

SHORTEST, LONGEST = 2, 3
#: The dictionary holds grams with more than this part of all occurrences, so it has fewer entries than this.
DICTIONARY_SIZE = 4096
#: Longer words are listed under stretches of places instead of single ones.
MOST_PLACES = 64
#: The first of the two bytes of every letter from U+00C0 to U+00FF.
ACCENT_LEAD = 0xC3
COUNT_BYTES = 1 << 20

LISTED_SCHEMA = "grams string, word string, n long, low int, high int, shorter boolean"


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different runs of Latin letters in each chunk of texts, with how often they occur."""
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text"), COUNT_BYTES):
            data = ASCII_LOWER[data]
            letters = (data >= ord("a")) & (data <= ord("z")) | (data == ACCENT_LEAD)
            letters[1:] |= data[:-1] == ACCENT_LEAD
            words = split_words(np.where(letters, data, np.uint8(32)), offsets)
            _, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            raw = data.tobytes()
            found = [raw[start:end] for start, end in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([binary_column(found).cast(pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters; only A to Z are lower-cased."""
    counts = docs.select("text").mapInArrow(count_runs, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))


def common_grams(words: DataFrame) -> set[str]:
    """Grams below full length that hold more than one in ``DICTIONARY_SIZE`` of all occurrences."""
    grams = None
    for size in range(SHORTEST, LONGEST):
        starts = F.sequence(F.lit(1), F.char_length("word") + 3 - size)
        padded = F.concat(F.lit("^"), "word", F.lit("$"))
        some = words.select(F.explode(F.transform(starts, lambda i: F.substring(padded, i, F.lit(size)))).alias("gram"))
        grams = some if grams is None else grams.union(some)
    counts = grams.groupBy("gram").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {row.gram for row in counts.where(F.col("count") * DICTIONARY_SIZE > total).collect()}


def decompose(text: str, common: set[str]) -> tuple[list[int], list[int]]:
    """Starts and ends of the grams of a text, without those that lie inside an earlier one."""
    starts, ends = [], [0]
    for start in range(len(text) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(len(text), start + LONGEST) and text[start:end] in common:
            end += 1
        if end > ends[-1]:
            starts.append(start)
            ends.append(end)
    return starts, ends[1:]


def unaffected(text: str, starts: list[int], ends: list[int], low: int, high: int) -> tuple[str, str]:
    """What the grams cover that no edit of the letters ``low`` to ``high`` can change, on either side.

    A gram depends on the letters up to full length after its start, and on
    earlier grams that reach as far as it does.
    """
    before = bisect_right(starts, low - LONGEST)
    after = max(bisect_left(starts, high), bisect_left(ends, high + LONGEST))
    return text[: ends[before - 1]] if before else "", text[starts[after] :] if after < len(starts) else ""


def list_words(batches: Iterator[pa.RecordBatch], common: set[str]) -> Iterator[pa.RecordBatch]:
    """Every word under each place where a letter may be replaced or dropped, and where it may lack one."""
    for batch in batches:
        rows = []
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
            text = f"^{word}$"
            starts, ends = decompose(text, common)
            for shorter in (False, True):
                length = len(word) + shorter
                step = -(-length // MOST_PLACES)
                for low in range(0, length, step):
                    high = min(low + step, length)
                    left, right = unaffected(text, starts, ends, low + 1, high + 1 - shorter)
                    rows.append((f"{length} {low} {left} {right}", word, n, low, high, shorter))
        names = ["grams", "word", "n", "low", "high", "shorter"]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter: ``a``, ``n_a``, ``b``, ``n_b``, each once."""
    listed = words.select("word", "n").mapInArrow(partial(list_words, common=common_grams(words)), LISTED_SCHEMA)
    listed = materialize(listed.withColumn("grams", F.xxhash64("grams")), "listed-words")
    a, b = listed.where("not shorter").alias("a"), listed.alias("b")
    once = F.expr("b.shorter or a.word < b.word")
    # The first letter in which two words differ lies in one stretch only.
    here = F.expr("substring(a.word, 1, a.low) = substring(b.word, 1, a.low) and substring(a.word, 1, a.high) != substring(b.word, 1, a.high)")
    near = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.grams") == F.col("b.grams")) & (F.col("a.low") == F.col("b.low")) & once & here & near)
    return pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("n_a"), F.col("b.word").alias("b"), F.col("b.n").alias("n_b"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms of each word lead in the end.

    A form is more frequent than its word, so chains end; every round doubles
    the steps taken.
    """
    roots = materialize(forms.toDF("word", "root"), "forms")
    while True:
        onward = roots.toDF("root", "next")
        moved = roots.join(onward, "root", "left")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = materialize(moved.select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """Group the words of ``text`` under the spelling that most texts use.

    Words are runs of Latin letters with at least ``least_letters`` letters and
    ``least_count`` occurrences.  The form of a word is its most frequent near
    word (ties: the first in code-point order), if that occurs ``dominance``
    times as often or more.

    Returns ``word``, ``form`` (null if none), ``root`` (where forms lead in the
    end, the word itself if it has none), ``n``, ``n_near`` and ``form_n``.  Null
    and empty texts hold no words, repeated rows count each time, an empty table
    gives no rows, and other columns are ignored.  Words of any length are
    compared whole.
    """
    words = materialize(count_words(docs, least_letters, least_count), "words")
    both = F.array(
        F.struct(F.col("a").alias("word"), (-F.col("n_b")).alias("rarity"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("word"), (-F.col("n_a")).alias("rarity"), F.col("a").alias("other")),
    )
    near = (
        near_words(words)
        .select(F.explode(both).alias("near"))
        .groupBy("near.word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct("near.rarity", "near.other")).alias("best"))
    )
    dominant = F.expr(f"-best.rarity >= {dominance} * n")
    known = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(dominant, F.col("best.other")).alias("form"),
            F.when(dominant, -F.col("best.rarity")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
