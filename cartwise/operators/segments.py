"""Customer segments: users grouped by the share of their purchases in each department."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import ratio
from cartwise.session import materialize
from cartwise.sources.tables import prior_orders

#: A user counts as settled when no segment's mean is nearer than this part of the distance to its own.
SLACK, SETTLED_SHARE, MOST_ROUNDS = 1.01, 0.99, 100


def department_profiles(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per user, ``profile``: a map from every department to the share of the user's history lines in it."""
    placed = products.where("department_id is not null").select("product_id", "department_id")
    counts = (
        lines.select("order_id", "product_id")
        .join(prior_orders(orders).select("order_id", "user_id"), "order_id")
        .join(placed, "product_id")
        .groupBy("user_id", "department_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("department_id", "n"))).alias("counts"), F.sum("n").alias("total")
    ).select("user_id", F.transform_values("counts", lambda _, n: ratio(n, F.col("total"))).alias("profile"))


def distances(means: list[list[float]]) -> Column:
    """Distance of ``shares`` to every mean."""
    squares = lambda mean: F.zip_with("shares", F.array(*map(F.lit, mean)), lambda a, b: (a - b) * (a - b))
    return F.array(*[F.sqrt(F.aggregate(squares(mean), F.lit(0.0), lambda total, x: total + x)) for mean in means])


def segment_users(profiles: DataFrame, segments: int = 8) -> tuple[DataFrame, DataFrame]:
    """Cluster users; returns ``(user_id, segment)`` and each segment's mean ``(segment, department_id, share)``.

    Clustering starts with MLlib's k-means.  Users then move to the nearest mean
    until nearly all are settled there; a segment that loses all its users starts
    anew from the user farthest from any mean.  With fewer different profiles than
    ``segments`` there are fewer segments.  Raises if the users don't settle.
    """
    spark = profiles.sparkSession
    departments = [r.d for r in profiles.select(F.explode(F.map_keys("profile")).alias("d")).distinct().orderBy("d").collect()]
    if not departments:
        return spark.createDataFrame([], "user_id BIGINT, segment INT"), spark.createDataFrame([], "segment INT, department_id BIGINT, share DOUBLE")
    shares = F.transform(F.array(*map(F.lit, departments)), lambda d: F.coalesce(F.try_element_at("profile", d), F.lit(0.0)))
    users = materialize(profiles.select("user_id", shares.alias("shares")), "department-shares")
    vectors = users.select(array_to_vector("shares").alias("features"))
    means = [list(map(float, center)) for center in KMeans(k=segments, seed=0, maxIter=50, tol=1e-6).fit(vectors).clusterCenters()]
    average = F.array(*[F.avg(F.col("shares")[i]) for i in range(len(departments))])
    for _ in range(MOST_ROUNDS):
        to = distances(means)
        members = users.withColumn("segment", (F.array_position(to, F.array_min(to)) - 1).cast("int"))
        found = {r.segment: r.mean for r in members.groupBy("segment").agg(average.alias("mean")).collect()}
        if len(found) < len(means):
            means = [found[i] for i in sorted(found)]
            far = F.array_min(distances(means))
            farthest = users.agg(F.max(far).alias("distance"), F.max_by("shares", far).alias("shares")).first()
            if farthest.distance > 0:
                means.append(farthest.shares)
            continue
        means = [found[i] for i in range(len(means))]
        to = distances(means)
        at_home = F.element_at(to, F.col("segment") + 1) <= SLACK * F.array_min(to)
        if members.agg(F.avg(at_home.cast("double"))).first()[0] >= SETTLED_SHARE:
            rows = [(i, d, share) for i, mean in enumerate(means) for d, share in zip(departments, mean)]
            return members.select("user_id", "segment"), spark.createDataFrame(rows, "segment INT, department_id BIGINT, share DOUBLE")
    raise ValueError(f"users did not settle in segments within {MOST_ROUNDS} rounds")
