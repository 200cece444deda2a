"""Groups of products that sell at the same times of year."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.demand import MONTHS, sum_units_by_month_of_year
from tillbook.session import materialize

# k-means can settle in a poor optimum, so it is started once from each of these seeds and the best fit is kept.
_SEEDS = (1, 2)
_MAX_ITERATIONS = 100

_MIN_TASKS = 4
_PRODUCTS_PER_TASK = 250_000


def _cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    n_products = profiles.count()
    if n_products == 0:
        return profiles.withColumn("segment", F.lit(0))
    # The seeding samples rows by position. A layout that depends on the data alone makes a rerun give the same
    # segments, even on another cluster.
    layout = profiles.repartition(
        _MIN_TASKS + n_products // _PRODUCTS_PER_TASK, "product"
    )
    points = materialize(
        layout.sortWithinPartitions("product").withColumn(
            "features", array_to_vector("profile")
        )
    )
    # Unlike the block solver, the row solver copes with fewer than k distinct profiles.
    learner = KMeans(
        k=k, predictionCol="segment", maxIter=_MAX_ITERATIONS, solver="row"
    )
    fits = [learner.setSeed(seed).fit(points) for seed in _SEEDS]
    best = min(fits, key=lambda fit: round(fit.summary.trainingCost, 6))
    if best.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn(
            f"The segments had not settled after {_MAX_ITERATIONS} iterations.",
            RuntimeWarning,
            3,
        )
    return best.transform(points)


def segment_by_seasonality(
    lines: DataFrame, k: int = 5, min_units: int = 100
) -> DataFrame:
    """Cluster products by their twelve monthly shares of units, returns left out.

    ``distance`` is from the product's shares to its segment's average, so a large one marks a product for which
    the segment's refill calendar is a poor fit.
    """
    units = F.aggregate(
        "monthly_units", F.lit(0).cast("bigint"), lambda total, month: total + month
    )
    profiles = materialize(
        sum_units_by_month_of_year(lines.filter(F.col("quantity_sold") > 0))
        .withColumn("units", units)
        .filter(F.col("units") >= min_units)
        .select(
            "product",
            "units",
            F.transform("monthly_units", lambda n: n / F.col("units")).alias("profile"),
        )
    )
    members = _cluster_profiles(profiles, k)
    centre = F.array(*[F.avg(F.col("profile")[month - 1]) for month in MONTHS])
    centres = members.groupBy("segment").agg(centre.alias("centre"))
    squares = F.zip_with(
        "profile", "centre", lambda own, average: F.pow(own - average, 2)
    )
    distance = F.sqrt(
        F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    )
    # There are at most k centres.
    return members.join(F.broadcast(centres), "segment").select(
        "product", "units", "segment", distance.alias("distance")
    )
