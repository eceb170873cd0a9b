import os

from cartwise.plans import training


def test_approx_medians_are_members_within_rank_bounds(spark, data_root):
    from pyspark.sql import functions as F

    from cartwise.schemas import FEATURES

    data_dir = os.path.join(data_root, "sf0.01")
    fit, _ = training.fit_and_validation_rows(spark, data_dir)
    fit = fit.cache()
    fills = {r["feature"]: r["fill"] for r in training.approx_feature_medians(spark, data_dir).collect()}
    assert set(fills) == set(FEATURES)
    for c in FEATURES:
        v = fills[c]
        stats = fit.agg(
            F.count(c).alias("m"),
            F.count_if(F.col(c) < v).alias("below"),
            F.count_if(F.col(c) <= v).alias("upto"),
        ).first()
        m = stats["m"]
        if m == 0:
            assert v == 0
            continue
        assert stats["upto"] > stats["below"], c
        assert stats["below"] + 1 - 0.001 * m <= 0.5 * m <= stats["upto"] + 0.001 * m, c
