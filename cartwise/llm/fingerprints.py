"""Fingerprints of documents by SimHash, and search for all that lie close together.

Every pair of neighbouring words votes on each bit of its text's fingerprint:
for the bit if its own hash has it, against it otherwise, longer words with more
weight.  Similar texts so differ in few bits.  To find them, fingerprints are
stored in several tables, each keyed by another block of bits: two fingerprints
that differ in fewer bits than there are blocks agree in a whole block.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fingerprint is this many longs of 64 bits.
LONGS = 2
BITS = 64 * LONGS
MOST_WEIGHT = 16
#: Two counters share a long, 32 bits each; weights never exceed the letters of a text, so they don't overflow.
LANES, LANE_BITS = 0x0000000100000001, 32


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, an array of ``LONGS`` longs.

    Words are runs between white space, in lower case.  A text of one
    word is one term.  Null, empty and blank texts have no terms and the
    fingerprint 0.  Equal texts have equal fingerprints.  All other columns are
    kept; rows that are equal in all of them become one, with the votes of all
    their texts.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[\x00-\x20]+", " ")), " ")
    pairs = F.arrays_zip(words.alias("one"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))
    terms = docs.select(*others, F.explode_outer(pairs).alias("pair"))
    one, following = F.col("pair.one"), F.coalesce("pair.next", F.lit(""))
    # The last word is a term of its own; a text without words has a null pair.
    weight = F.when(one.isNotNull(), F.least(F.char_length(one) + F.char_length(following), F.lit(MOST_WEIGHT)).cast("long"))
    voting = terms.select(*others, F.coalesce(weight, F.lit(0)).alias("_weight"), *[F.xxhash64(one, following, F.lit(i)).alias(f"_hash{i}") for i in range(LONGS)])
    votes = [
        F.sum(F.shiftrightunsigned(f"_hash{i}", bit).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_votes{i}_{bit}")
        for i in range(LONGS)
        for bit in range(LANE_BITS)
    ]
    counted = voting.groupBy(*others).agg(F.sum("_weight").alias("_total"), *votes)

    def signs(i: int) -> Column:
        bits = []
        for bit in range(LANE_BITS):
            both = F.col(f"_votes{i}_{bit}")
            low, high = both.bitwiseAND(F.lit((1 << LANE_BITS) - 1)), F.shiftrightunsigned(both, LANE_BITS)
            bits += [F.when(2 * ones > F.col("_total"), F.lit(1 << at if at < 63 else -1 << 63)).otherwise(0) for ones, at in ((low, bit), (high, bit + LANE_BITS))]
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*others, F.array(*[signs(i) for i in range(LONGS)]).alias("fingerprint"))


def differing_bits(left: Column, right: Column) -> Column:
    return reduce(Column.__add__, [F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(LONGS)])


def likeness(left: Column, right: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about one half for unrelated ones."""
    return 1 - differing_bits(left, right) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(fingerprint[i])), 16, "0") for i in range(LONGS)])


def blocks(count: int) -> Column:
    """The keys of ``fingerprint`` in each table: its bits cut into ``count`` blocks."""
    text, keys = as_text(F.col("fingerprint")), []
    digits = BITS // 4
    for i in range(count):
        low, high = i * digits // count, (i + 1) * digits // count
        keys.append(F.struct(F.lit(i).alias("table"), F.substring(text, low + 1, high - low).alias("bits")))
    return F.array(*keys)


def close_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits.

    Both tables have ``fingerprint``; repeated ones count once.  Returns
    ``query`` and ``fingerprint``, equal ones included.  There are ``radius + 1``
    tables, so no pair is missed.  Null fingerprints match nothing.
    """
    stored = lambda rows: rows.select("fingerprint").where("fingerprint is not null").distinct().withColumn("key", F.explode(blocks(radius + 1)))
    left, right = stored(queries).alias("left"), stored(fingerprints).alias("right")
    a, b = F.col("left.fingerprint"), F.col("right.fingerprint")
    pairs = left.join(right, (F.col("left.key") == F.col("right.key")) & (differing_bits(a, b) <= radius))
    return pairs.select(a.alias("query"), b.alias("fingerprint")).distinct()
