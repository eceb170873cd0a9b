import itertools
import math
import os
from collections import Counter

import pytest
from cartwise.plans import features


def _apriori(baskets, min_count):
    """Brute-force level-wise search: every frequent set of every size."""
    found = {}
    level = Counter(frozenset([i]) for b in baskets for i in b)
    level = {s: n for s, n in level.items() if n >= min_count}
    size = 1
    while level:
        found.update(level)
        size += 1
        items = sorted({i for s in level for i in s})
        candidates = {
            frozenset(c)
            for c in itertools.combinations(items, size)
            if all(frozenset(sub) in level for sub in itertools.combinations(c, size - 1))
        }
        counts = Counter()
        for b in baskets:
            for c in candidates:
                if c <= b:
                    counts[c] += 1
        level = {s: n for s, n in counts.items() if n >= min_count}
    return found


def test_tiny_capacity_still_bounds_error(spark):
    # Made-up baskets: one pair in every basket plus noise, summarised with few counters.
    from cartwise.operators import approx

    rows = []
    for order in range(400):
        rows += [(order, 1), (order, 2), (order, 10 + order % 37), (order, 60 + order % 11)]
    items = spark.createDataFrame(rows, "order_id BIGINT, product_id BIGINT").repartition(3)
    result = approx.approx_top_pairs(items, top=5, capacity=20).collect()
    top = {(r["product_a"], r["product_b"]): r for r in result}
    assert (1, 2) in top
    row = top[(1, 2)]
    assert 400 - row["max_error"] <= row["est_orders"] <= 400


def test_estimator_is_exact_with_room_and_chunked_baskets(spark):
    # Made-up baskets: a large one cut into many chunks plus small overlapping ones.
    from cartwise.operators import approx

    rows = [(1, p) for p in range(1, 31)] + [(2, 1), (2, 2), (2, 3)] + [(3, 2), (3, 3)] + [(4, 9)]
    items = spark.createDataFrame(rows, "order_id BIGINT, product_id BIGINT").repartition(3)
    exact = Counter(
        pair for order in (1, 2, 3, 4) for pair in itertools.combinations(sorted(p for o, p in rows if o == order), 2)
    )
    got = approx.approx_top_pairs(items, top=1000, capacity=10_000, chunk_items=4).collect()
    assert {(r["product_a"], r["product_b"]): r["est_orders"] for r in got} == dict(exact)
    assert all(r["max_error"] == 0 for r in got)
