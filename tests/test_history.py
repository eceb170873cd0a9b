"""Recommendations, replayed histories, basket sizes, drift and segments against brute force and hand-derived values."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import  segments
from cartwise.operators.drift import feature_drift
from cartwise.operators.expected_f1 import expected_f1, expected_f1_baskets
from cartwise.plans import training
from cartwise.schemas import FEATURES


def test_expected_f1_equals_all_outcomes():
    for chances in ([0.5], [1.0, 0.25], [0.9, 0.6, 0.6, 0.2, 0.1], [0.3] * 9):
        want = np.zeros(len(chances))
        for outcome in itertools.product([0, 1], repeat=len(chances)):
            weight = np.prod([p if x else 1 - p for p, x in zip(chances, outcome)])
            for k in range(1, len(chances) + 1):
                want[k - 1] += weight * 2 * sum(outcome[:k]) / (k + sum(outcome))
        assert np.allclose(expected_f1(np.array(chances)), want)


def test_baskets_take_the_likeliest_products(spark):
    rows = [(1, 100, 1.2), (1, 9, 0.9), (1, 8, 0.01), (2, 5, 0.2)]
    got = expected_f1_baskets(spark.createDataFrame(rows, "order_id LONG, product_id LONG, score DOUBLE"), "score").collect()
    assert {r.order_id: (r.products, r.basket_size) for r in got} == {1: ("9 100", 2), 2: ("5", 1)}
    assert next(r.expected_f1 for r in got if r.order_id == 2) == pytest.approx(0.2)


def test_drift_by_hand_and_on_the_feature_table(spark, data_root):
    rows = [("train", 1.0, None), ("train", 2.0, None), ("train", None, 1.0), ("test", 2.0, None), ("test", 3.0, None), ("other", 9.0, 9.0)]
    table = spark.createDataFrame(rows, "eval_set STRING, a DOUBLE, b DOUBLE")
    assert {r.feature: tuple(r)[1:] for r in feature_drift(table, ["a", "b"]).collect()} == {"a": (1 / 3, 0.0, 0.5), "b": (2 / 3, 1.0, None)}

    data_dir = os.path.join(data_root, "sf0.001")
    got = {r.feature: r.distance for r in training.feature_drift_report(spark, data_dir).collect()}
    frame = training.feature_rows(spark, data_dir).toPandas()
    assert set(got) == set(FEATURES)
    for name in FEATURES:
        a, b = (np.sort(frame.loc[frame.eval_set == side, name].dropna().astype(float)) for side in ("train", "test"))
        at = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert got[name] == pytest.approx(gap)


def test_few_profiles_give_few_segments(spark):
    profiles = spark.createDataFrame([(1, {3: 1.0}), (2, {3: 1.0}), (3, {4: 1.0})], "user_id LONG, profile MAP<LONG, DOUBLE>")
    found = {r.user_id: r.segment for r in segments.segment_users(profiles)[0].collect()}
    assert found[1] == found[2] != found[3]
    assert segments.segment_users(profiles.where(F.lit(False)))[0].count() == 0
