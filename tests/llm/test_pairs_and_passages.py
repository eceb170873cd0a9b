"""Near duplicates, repeated passages, benchmark leaks and vector search against brute force on small rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import repeated_passages
from cartwise.llm.decontamination import find_benchmark_leaks
from cartwise.llm.near_duplicates import near_duplicate_groups, parity_map
from cartwise.llm.nearest_vectors import top_inner_products
from cartwise.llm.repeated_passages import remove_repeated_passages

# Texts made up for these tests.
RANDOM = np.random.default_rng(3)
VOCABULARY = [f"w{i}" for i in range(400)]
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"), (905, "a b"), (None, "a b c d"), (906, "é " * 3000)]


def prose(n):
    return list(RANDOM.choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def texts():
    base, passage, rows = prose(120), prose(45), []
    for i in range(12):
        words = list(base)
        for at in RANDOM.integers(0, len(words), i):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join(prose(60) + passage[i % 3 :] + prose(20))) for i in range(8)]
    return rows + [(3, rows[3][1]), (200, rows[0][1])] + ODD


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def frame(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr("*", "1 as component", "2 as key", "3 as spans", "'x' as node")


def test_groups_equal_brute_force(spark, texts):
    sets = []
    for _, text in texts:
        words = words_of((text or "").lower())
        sets.append({tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    group = {i: {i} for i in range(len(texts))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            same_id = texts[i][0] is not None and texts[i][0] == texts[j][0]
            known = None not in (texts[i][0], texts[j][0])
            if same_id or (known and a and b and 100 * len(a & b) >= 80 * len(a | b)):
                merged = group[i] | group[j]
                for k in merged:
                    group[k] = merged
    want = Counter((d, len(sets[i]), None if d is None else min(texts[k][0] for k in group[i])) for i, (d, _) in enumerate(texts))
    got = near_duplicate_groups(frame(spark, texts), width=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_passages_equal_brute_force(spark, texts):
    length, words = 30, [words_of(text) for _, text in texts]
    runs = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    want = Counter()
    for (doc_id, _), w in zip(texts, words):
        gone = {k for i in range(len(w) - length + 1) if runs[tuple(w[i : i + length])] > 1 for k in range(i, i + length)}
        want[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(frame(spark, texts), length).collect())) == want


def test_groups_around_a_common_line_stay_bounded(spark, texts, monkeypatch):
    line = prose(20)
    docs = frame(spark, texts + [(1000 + i, " ".join(prose(25) + line + prose(25))) for i in range(300)])
    whole = Counter(map(tuple, remove_repeated_passages(docs, 30).collect()))
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", 500)
    assert Counter(map(tuple, remove_repeated_passages(docs, 30).collect())) == whole
    groups = repeated_passages.suffix_groups(docs.selectExpr("text", "xxhash64(doc_id, text) as key"), 30).groupBy("bucket")
    assert groups.agg({"bucket": "max"}).count() > 20
    assert max(row[1] for row in groups.agg(F.sum(F.octet_length("hashes")) / 8).collect()) < 1000


def test_what_groups_receive_does_not_grow_with_their_number(spark, monkeypatch):
    docs = frame(spark, [(i, " ".join(prose(200))) for i in range(400)]).coalesce(1).selectExpr("text", "xxhash64(doc_id, text) as key")
    sent = F.expr("sum(octet_length(keys) + octet_length(ends) + octet_length(hashes) + octet_length(places) + octet_length(settled))")
    sizes = []
    for group_bytes in (20_000, 200):
        monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
        groups = repeated_passages.suffix_groups(docs, 30)
        sizes.append(groups.agg(sent, F.countDistinct("bucket")).first())
    (few, few_groups), (many, many_groups) = sizes
    assert many_groups > 20 * few_groups
    assert many < 1.2 * few


def test_leaks_are_found_through_edits_and_clean_texts_left_alone(spark):
    items = [(i, " ".join(prose(n))) for i, n in enumerate([6, 12, 25, 40])] + [(9, None), (10, "")]
    docs, want = list(ODD), set()
    for i, text in items[:4]:
        for edits in range(int(0.2 * len(text.split())) + 1):
            words = text.split()
            for at in RANDOM.choice(len(words), edits, replace=False):
                words[at] = "changed"
            docs.append((100 * i + edits, " ".join(prose(30) + words + prose(30)).upper()))
            want.add((100 * i + edits, i))
    docs += [(5000 + i, " ".join(prose(200))) for i in range(5)]
    found = find_benchmark_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_long_items_are_found_at_the_edit_limit(spark):
    items = [(n, " ".join(prose(n))) for n in (50, 200, 400)]
    docs = []
    for n, text in items:
        for copy in range(40):
            words = text.split()
            for at in RANDOM.choice(n, n // 5, replace=False):
                words[at] = f"changed{at}"
            docs.append((1000 * n + copy, " ".join(prose(30) + words + prose(30))))
    found = find_benchmark_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(doc_id, doc_id // 1000) for doc_id, _ in docs}


def test_vector_search_equals_brute_force(spark):
    vectors = [(i, [float(x) for x in RANDOM.normal(size=8)]) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(20)]
    odd = [(400, None), (401, []), (402, [None] * 8), (403, [float("nan")] * 8), (404, [float("inf")] * 8), (405, [1.0] * 3)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * np.array([v for _, v in vectors])).astype(np.int64)
    want = []
    for i in range(0, len(vectors), 50):
        scores = whole @ whole[i]
        order = sorted((j for j in range(len(vectors)) if j != i), key=lambda j: (-scores[j], j))[:10]
        want += [(i, rank, j, int(scores[j])) for rank, j in enumerate(order, 1)]
    got = top_inner_products(table.where("vec_id % 50 = 0 and vec_id < 350"), table)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_tables_give_empty_results(spark):
    docs, items = frame(spark, []), spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_duplicate_groups(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert find_benchmark_leaks(docs, items).count() == 0
    assert top_inner_products(vectors, vectors).count() == 0


def test_parity_maps_differ_in_no_more_places_than_their_sets():
    random = np.random.default_rng(1)
    for size, changed in ((0, 1), (5, 5), (150, 20), (5000, 900)):
        shared, left, right = (random.integers(0, 1 << 63, n, np.uint64) for n in (size, changed, changed))
        maps = [parity_map(np.unique(np.concatenate([shared, own]))) for own in (left, right)]
        differing = sum(int(x).bit_count() for x in (maps[0] ^ maps[1]).view(np.uint64))
        assert differing <= 2 * changed


def test_large_components_are_scored_exactly(spark):
    rows = [(1, [20000.0, 1.0]), (2, [1.0, 0.5]), (3, [-20000.0, 3.0]), (4, [0.25, 0.25]), (5, [float("inf"), 1.0]), (6, [1e300, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [min(int(np.floor(x * 1024)), 2**63 - 1) for x in v] for i, v in rows if i != 5}
    cut = lambda score: min(max(score, -(2**63)), 2**63 - 1)
    want = []
    for q, a in whole.items():
        scores = sorted((-cut(sum(x * y for x, y in zip(a, b))), i) for i, b in whole.items() if i != q)[:3]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_inner_products(table, table, k=3).collect())) == sorted(want)
