"""Customer segmentation using k-means on lead activity, conversions and active premium."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.session import run_concurrently
from leadweave.sources.scratch import materialize

LEVEL_FEATURES = {
    "lead_level": "lead_count",
    "conversion_level": "conversion_count",
    "premium_level": "total_active_premium",
}
_NUM_INITIALIZATIONS = 3


def segment_customers(customer_mart: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's log-scaled features and ``segment``.

    Features are standardised so they have equal weight. Most customers have identical features, so
    centroids are fitted to the distinct points, weighted by count. K-means can converge to a poor
    local optimum, so the best of several initialisations is used.
    """
    customers = materialize(
        customer_mart.filter(F.isnotnull("customer_id")).select(
            "customer_id",
            *[
                F.log1p(F.greatest(total, F.lit(0))).alias(feature)
                for feature, total in LEVEL_FEATURES.items()
            ],
        )
    )
    stddevs = customers.agg(
        *[
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
            for feature in LEVEL_FEATURES
        ]
    ).first()
    scaled_features = [
        F.col(feature) / stddev
        for feature, stddev in zip(LEVEL_FEATURES, stddevs)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(F.array(*scaled_features))
    points = materialize(customers.groupBy(*LEVEL_FEATURES).count()).withColumn(
        "features", feature_vector
    )
    params = {
        "k": num_segments,
        "weightCol": "count",
        "predictionCol": "segment",
        "maxIter": 300,
    }
    estimators = [
        KMeans(seed=seed, tol=1e-3, **params) for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(customers.withColumn("features", feature_vector)).drop(
        "features"
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's customer count and centroid."""
    centroid = [F.avg(feature).alias(feature) for feature in LEVEL_FEATURES]
    return segmented.groupBy("segment").agg(
        F.count("*").alias("customer_count"), *centroid
    )
