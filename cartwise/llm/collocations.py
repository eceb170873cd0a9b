"""Mine phrases whose words occur together far more often than apart, per language.

Phrases are found level by level.  A phrase can only be frequent if the phrases
one word shorter inside it are, so each level looks only at positions whose
shorter phrases passed the level before; a bounded bit table, sent to all
tasks, tells which did.  These candidates are scored, and the best of each
language go with all their parts into a double-array trie.  Every task moves
the trie's states for all its text positions at once, one word further per
level, and counts the states reached.  Sums over all tasks give the result.

Words are known by 64-bit hashes that include the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import top_k_per_group
from cartwise.llm.words import ASCII_LOWER, Words, binary_column, mix, split_words, text_chunks
from cartwise.session import materialize

PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Bits of the table that tells frequent phrases: 8 MB, however many there are.
TABLE_BITS = 1 << 26
UNKNOWN = "und"

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(PIECE_ENDS)] = True
WORD_BYTES = np.where(ENDS_PIECE, np.uint8(32), ASCII_LOWER)


class Positions:
    """All words of a chunk of texts, with hashes that include the language and the piece each lies in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.words: Words = split_words(WORD_BYTES[data], offsets)
        per_text = np.diff(self.words.bounds)
        self.languages = np.repeat(languages, per_text)
        self.hashes = mix(self.words.hashes ^ self.languages.view(np.uint64))
        self.pieces = ENDS_PIECE[data].cumsum()[self.words.starts] + np.repeat(np.arange(len(per_text)), per_text)

    def phrases(self, size: int, table: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First positions and word hashes of phrases within a piece whose shorter phrases are all in ``table``."""
        last = max(0, len(self.pieces) - size + 1)
        at = np.flatnonzero(self.pieces[:last] == self.pieces[len(self.pieces) - last :])
        words = np.stack([self.hashes[at + i] for i in range(size)])
        if table is not None:
            kept = listed(table, words[:-1]) & listed(table, words[1:])
            at, words = at[kept], words[:, kept]
        return at, words

    def text(self, at: int, size: int) -> bytes:
        return b" ".join(self.words.data[a:b].tobytes() for a, b in zip(self.words.starts[at : at + size], self.words.ends[at : at + size]))


def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Positions]:
    for batch in batches:
        languages = batch.column("language").to_numpy()
        for first, end, data, offsets in text_chunks(batch.column("text")):
            yield Positions(data, offsets, languages[first:end])


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """One hash per phrase from the hashes of its words, one row per place."""
    return reduce(lambda joined, one: mix(joined * np.uint64(3) + one), words)


def listed(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    places = phrase_hashes(words) & np.uint64(TABLE_BITS - 1)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def phrase_column(words: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(words.T).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(words.shape[1] + 1, dtype=np.int32) * len(words)), flat)


def count_phrases(batches: Iterator[pa.RecordBatch], size: int, table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for found in positions(batches):
        at, words = found.phrases(size, table)
        _, first, counts = np.unique(phrase_hashes(words), return_index=True, return_counts=True)
        columns = [*words[:, first].view(np.int64), found.languages[at[first]], counts]
        names = [*(f"word{i}" for i in range(size)), "language", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)


def counted_phrases(texts: DataFrame, size: int, table: np.ndarray | None) -> DataFrame:
    """``phrase``, ``language`` and ``n`` of all phrases of one size whose shorter phrases are in ``table``."""
    words = [f"word{i}" for i in range(size)]
    schema = ", ".join(f"{name} long" for name in [*words, "language", "n"])
    found = texts.mapInArrow(partial(count_phrases, size=size, table=table), schema)
    # The hashes tell languages apart, so grouping by words is enough.
    counted = found.groupBy(*words).agg(F.max("language").alias("language"), F.sum("n").alias("n"))
    return counted.select(F.array(*words).alias("phrase"), "language", "n")


def table_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        phrases = batch.column("phrase")
        if len(phrases):
            words = phrases.flatten().to_numpy().view(np.uint64).reshape(len(phrases), -1).T
            places = phrase_hashes(words) & np.uint64(TABLE_BITS - 1)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64))], names=["place"])


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A bit for every phrase; all have the same number of words."""
    places = phrases.select("phrase").mapInArrow(table_places, "place long")
    bits = F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))")
    cells = places.groupBy(F.shiftright("place", 6).alias("cell")).agg(bits.alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def name_phrases(batches: Iterator[pa.RecordBatch], tables: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Text of each phrase in the tables, once per chunk."""
    for found in positions(batches):
        for size, table in tables.items():
            at, words = found.phrases(size, None)
            kept = np.flatnonzero(listed(table, words))
            _, first = np.unique(phrase_hashes(words[:, kept]), return_index=True)
            texts = [found.text(place, size) for place in at[kept[first]].tolist()]
            columns = [phrase_column(words[:, kept[first]]), binary_column(texts).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["phrase", "text"])


class Trie:
    """Phrases as a double-array trie: the child of state ``s`` by symbol ``c`` is ``base[s] + c``, if ``check`` there is ``s``."""

    def __init__(self, phrases: list[tuple[int, ...]]):
        self.alphabet = np.unique(np.array([word for phrase in phrases for word in phrase], np.int64).view(np.uint64))
        symbol = {word: i + 1 for i, word in enumerate(self.alphabet.view(np.int64).tolist())}
        children: dict[tuple[int, ...], set[int]] = {}
        for phrase in phrases:
            for i, word in enumerate(phrase):
                children.setdefault(phrase[:i], set()).add(word)
        self.phrases, base, check = {0: ()}, {}, {0: -1}
        waiting, free = [0], 1
        for state in waiting:
            words = sorted(children.get(self.phrases[state], ()), key=symbol.get)
            if not words:
                continue
            symbols = [symbol[word] for word in words]
            while free in check:
                free += 1
            start = max(free - symbols[0], 0)
            while any(start + c in check for c in symbols):
                start += 1
            base[state] = start
            for word, c in zip(words, symbols):
                check[start + c] = state
                self.phrases[start + c] = (*self.phrases[state], word)
                waiting.append(start + c)
        self.size = max(check) + 1
        # Room for any symbol after any base; states without children lead nowhere.
        self.base, self.check = np.zeros(self.size, np.int64), np.full(self.size + len(self.alphabet) + 1, -2, np.int64)
        self.base[list(base)], self.check[list(check)] = list(base.values()), list(check.values())

    def count(self, found: Positions, longest: int) -> np.ndarray:
        """How often each state is reached from all positions."""
        places = np.searchsorted(self.alphabet, found.hashes)
        known = self.alphabet[np.minimum(places, len(self.alphabet) - 1)] == found.hashes
        symbols = np.where(known, places + 1, 0)
        counts = np.zeros(self.size, np.int64)
        at, states = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
        for depth in range(longest):
            inside = at + depth < len(symbols)
            inside[inside] = found.pieces[at[inside]] == found.pieces[at[inside] + depth]
            at, states = at[inside], states[inside]
            read = symbols[at + depth]
            onward = self.base[states] + read
            moved = (self.check[onward] == states) & (read > 0)
            at, states = at[moved], onward[moved]
            counts += np.bincount(states, minlength=self.size)
        return counts


def count_states(batches: Iterator[pa.RecordBatch], trie: Trie) -> Iterator[pa.RecordBatch]:
    """Occurrences of all phrases of the trie in one part of the texts."""
    longest = max(map(len, trie.phrases.values()))
    counts = np.zeros(trie.size, np.int64)
    for found in positions(batches) if longest else ():
        counts += trie.count(found, longest)
    reached = np.flatnonzero(counts)
    phrases = pa.array([trie.phrases[state] for state in reached.tolist()], pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([phrases, pa.array(counts[reached])], names=["phrase", "n"])


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``a``, ``l``, ``r`` and ``score`` of the lowest-scoring cut of each phrase; replaces such columns."""
    cut = phrases.select("phrase", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cut = cut.selectExpr("phrase", "k", "slice(phrase, 1, k) as head", "slice(phrase, k + 1, size(phrase) - k) as rest")
    number = lambda name: counts.select(F.col("phrase").alias(f"{name}_phrase"), F.col("n").alias(name))
    full = (
        cut.join(number("a"), F.col("phrase") == F.col("a_phrase"))
        .join(number("l"), F.col("head") == F.col("l_phrase"))
        .join(number("r"), F.col("rest") == F.col("r_phrase"))
    )
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    full = full.withColumn("top", F.lit(1_000_000).cast("decimal(38,0)") * wide("a") * wide("a")).withColumn("bottom", wide("l") * wide("r"))
    lowest = full.withColumn("score", F.expr("top div bottom")).groupBy("phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return phrases.join(lowest.select("phrase", "cut.a", "cut.l", "cut.r", "cut.score"), "phrase")


def mine_collocations(docs: DataFrame, longest: int = 3, least_count: int = 10, limit: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``limit`` phrases of each language whose words attract each other most.

    Words lie between blanks, phrases of 2 to ``longest`` words within pieces that
    end at punctuation or line breaks; A to Z are lower-cased.  A phrase with
    ``a`` >= ``least_count`` occurrences is cut in two where ``1000000 * a * a / (l * r)``
    is lowest, ``l`` and ``r`` being the occurrences of its parts.  Phrases that
    stand in a longer one in ``absorbed`` percent of their occurrences or more are left out.

    Returns ``lang``, ``rank`` (from 1; by score, ``a`` and phrase), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.  A null ``lang``
    is called ``und``.  Null and empty texts hold no words, repeated rows count
    each time, an empty table gives no rows, and other columns are ignored.
    """
    named = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    texts = named.select(F.xxhash64("lang").alias("language"), "text")
    levels, table = [], None
    for size in range(1, longest + 1):
        counted = counted_phrases(texts, size, table)
        levels.append(materialize(counted if size == 1 else counted.where(F.col("n") >= least_count), f"phrases-{size}"))
        table = bit_table(levels[-1].where(F.col("n") >= least_count)) if size < longest else None
    counts = reduce(DataFrame.union, levels).where(F.col("n") >= least_count)
    totals = levels[0].groupBy("language").agg(F.sum("n").alias("n"))

    frequent = reduce(DataFrame.union, levels[1:])
    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), s -> transform(sequence(1, size(phrase) - s + 1), i -> slice(phrase, i, s))))")
    covered = frequent.where("size(phrase) > 2").select(F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    free = frequent.join(covered.groupBy("phrase").agg(F.max("longer").alias("longer")), "phrase", "left")
    free = free.where(f"longer is null or 100 * longer < {absorbed} * n").select("phrase", "language")
    ranked = materialize(scored(free, counts), "scored-phrases")

    # Equal scores are told apart by their texts, so all that reach the last place are named.
    first = top_k_per_group(ranked, ["language"], [F.desc("score"), F.desc("a")], limit, "place")
    last = first.groupBy("language").agg(F.min(F.struct("score", "a")).alias("last"))
    wanted = materialize(ranked.join(last, "language").where(F.struct("score", "a") >= F.col("last")).drop("last"), "wanted-phrases")
    tables = {size: bit_table(wanted.where(F.size("phrase") == size)) for size in range(2, longest + 1)}
    names = texts.mapInArrow(partial(name_phrases, tables=tables), "phrase array<long>, text string").groupBy("phrase").agg(F.min("text").alias("text"))
    order = [F.desc("score"), F.desc("a"), F.asc("text")]
    best = materialize(top_k_per_group(wanted.join(names, "phrase"), ["language"], order, limit, "place").select("phrase", "language", "text"), "best-phrases")

    chosen = [tuple(phrase) for phrase in best.select("phrase").toArrow()["phrase"].to_pylist()]
    trie = Trie([phrase[i:] for phrase in chosen for i in range(len(phrase))])
    exact = materialize(texts.mapInArrow(partial(count_states, trie=trie), "phrase array<long>, n long").groupBy("phrase").agg(F.sum("n").alias("n")), "phrase-counts")
    place = Window.partitionBy("language").orderBy(*order)
    return (
        scored(best, exact)
        .withColumn("rank", F.row_number().over(place))
        .join(totals, "language")
        .join(named.select("lang", F.xxhash64("lang").alias("language")).distinct(), "language")
        .select("lang", F.col("rank").cast("long"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    )
