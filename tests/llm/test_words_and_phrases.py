"""Spelling variants, fingerprints and collocations against brute force on small rows."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwise.llm.collocations import mine_collocations
from cartwise.llm.fingerprints import BITS, as_text, close_fingerprints, differing_bits, fingerprint_texts, likeness
from cartwise.llm.spelling_variants import count_runs, group_spelling_variants

# Texts made up for these tests.
RANDOM = np.random.default_rng(11)
ODD = [(900, None, None), (901, "", "xa"), (902, " \t\n..", "xa"), (903, "a", None), (904, "É!é É,é " * 40, "xb")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.selectExpr("*", "'x' as word", "1 as n", "2 as phrase", "3 as language")


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_counting_words_needs_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["kato miru " * 100] * 5000)], names=["text"])
    tracemalloc.start()
    try:
        found = [row for part in count_runs(iter([batch])) for row in part.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(row["n"] for row in found) == 1_000_000
    assert peak < 100 << 20


def test_spelling_variants_equal_brute_force(spark):
    words = ["aabbcc", "aabbc", "aabbccc", "aabcc", "éabbcc", "Aabbcd", "banana", "bananna", "bananan", "abcdefgh", "abcdefg", "z" * 200, "z" * 199, "q" * 63 + "é", "q" * 64]
    words += ["".join(RANDOM.choice(list("abé"), RANDOM.integers(1, 8))) for _ in range(60)]
    text = " ".join(word for word in words for _ in range(int(RANDOM.choice([1, 2, 9, 60]))))
    rows = [(1, text, None), (2, text.replace(" ", "-9"), "xa"), (2, "banana " * 700, None), *ODD]
    count = Counter(word.translate(LOWER) for _, text, _ in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    for letters, least in ((6, 5), (1, 1)):
        n = {word: c for word, c in count.items() if len(word) >= letters and c >= least}
        others = {word: [x for x in n if near(word, x)] for word in n}
        best = {word: min(found, key=lambda x: (-n[x], x)) for word, found in others.items() if found}
        form = {word: x for word, x in best.items() if n[x] >= 5 * n[word]}

        def root(word):
            return root(form[word]) if word in form else word

        want = {(word, form.get(word), root(word), n[word], len(others[word]), n.get(form.get(word))) for word in n}
        assert {tuple(r) for r in group_spelling_variants(frame(spark, rows), letters, least).collect()} == want
    assert group_spelling_variants(frame(spark, []), 1, 1).count() == 0


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_brute_force(spark, longest):
    words = ["The", "of", "new", "york", "É", "city", "a-b"]
    rows = [(i, " ".join(w + str(RANDOM.choice(["", "", "", ",", ".\n", "\t"])) for w in RANDOM.choice(words, 60)), ["xa", "xb", None][i % 3]) for i in range(30)]
    rows += ODD + [rows[0]]
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    want = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 4}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        free = [p for p, a in frequent.items() if not any(len(q) > len(p) and inside(p, q) and 100 * b >= 50 * a for q, b in frequent.items())]
        cuts = lambda p, a: min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
        ranked = sorted((-cuts(p, f[p])[0], -f[p], " ".join(p).encode(), *cuts(p, f[p])[2:]) for p in free)[:15]
        total = sum(a for p, a in f.items() if len(p) == 1)
        want |= {(lang, rank, text.decode(), -a, left, right, total, -score) for rank, (score, a, text, left, right) in enumerate(ranked, 1)}
    got = mine_collocations(frame(spark, rows), longest, least_count=4, limit=15)
    assert {tuple(r) for r in got.collect()} == want
    assert mine_collocations(frame(spark, ODD[:3])).count() == 0


def test_fingerprints_follow_texts(spark):
    base = [f"word{i}" for i in RANDOM.integers(0, 500, 400)]
    rows = [(0, " ".join(base), None), (1, " ".join(base), None), (2, " ".join([*base[:-3], "other", "end", "here"]), None)]
    rows += [(3, " ".join(f"word{i}" for i in RANDOM.integers(500, 999, 400)), None), (4, "  ".join(base).upper(), None), *ODD]
    found = {r.doc_id: r for r in fingerprint_texts(frame(spark, rows)).withColumn("hex", as_text(F.col("fingerprint"))).collect()}
    assert len(found) == len(rows) and "text" not in found[0]
    assert found[0].fingerprint == found[1].fingerprint == found[4].fingerprint
    assert {found[i].hex for i in (900, 901)} == {"0" * (BITS // 4)} and found[903].hex != found[900].hex
    bits = lambda a, b: (int(found[a].hex, 16) ^ int(found[b].hex, 16)).bit_count()
    assert bits(0, 2) < 20 < 40 < bits(0, 3)


def test_all_close_fingerprints_are_found(spark):
    base = [int(x) for x in RANDOM.integers(0, 1 << 62, 2)]
    values = [base]
    for flips in (1, 2, 3, 4, 5, 6) * 12:
        changed = list(values[RANDOM.integers(len(values))])
        for bit in RANDOM.choice(126, flips, replace=False):
            changed[bit // 63] ^= 1 << int(bit % 63)
        values.append(changed)
    table = spark.createDataFrame([(v,) for v in values + values[:5]] + [(None,)], "fingerprint array<long>")
    distance = lambda a, b: sum((x ^ y).bit_count() for x, y in zip(a, b))
    for radius in (0, 3, 6):
        want = {(tuple(a), tuple(b)) for a in values[:9] for b in values if distance(a, b) <= radius}
        queries = spark.createDataFrame([(v,) for v in values[:9]], "fingerprint array<long>")
        got = [(tuple(r.query), tuple(r.fingerprint)) for r in close_fingerprints(queries, table, radius).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    pair = spark.createDataFrame([(values[0], values[1])], "a array<long>, b array<long>").select(differing_bits(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b"))).first()
    assert pair[1] == 1 - pair[0] / BITS
