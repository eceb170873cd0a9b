"""The refitted model: its rows and probabilities, and the same from its stored copy."""

import os

import pytest

from cartwise.plans import training
from cartwise.schemas import FEATURES


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return {(r.order_id, r.product_id): (r.fitted_probability, r.probability) for r in training.stored_model_scoring(spark, data_dir).collect()}


def test_stored_copy_scores_like_the_fitted_model(spark, data_dir, stored):
    test = training.feature_rows(spark, data_dir, "test").select("order_id", "product_id", *FEATURES).collect()
    assert set(stored) == {(r.order_id, r.product_id) for r in test}
    assert all(before == after and 0 <= after <= 1 for before, after in stored.values())
    same = {}
    for row in test:
        assert same.setdefault(tuple(row)[2:], stored[row.order_id, row.product_id][1]) == stored[row.order_id, row.product_id][1]


def test_refitted_model_scores_every_test_candidate(spark, data_dir, stored):
    scored = training.refit_and_score(spark, data_dir)
    assert scored.columns == ["order_id", "product_id", "user_id", "probability"]
    rows = scored.collect()
    users = {(r.order_id, r.product_id): r.user_id for r in training.feature_rows(spark, data_dir, "test").collect()}
    assert len(rows) == len(users) and {(r.order_id, r.product_id): r.user_id for r in rows} == users
    # The same search result, rows and settings give the same trees.
    assert all(abs(r.probability - stored[r.order_id, r.product_id][0]) < 0.05 for r in rows)
