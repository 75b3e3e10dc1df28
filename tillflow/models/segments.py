"""User segmentation by k-means clustering on payment behaviour."""

from __future__ import annotations

import json
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hour,
    log,
    stddev_pop,
    struct,
)

from tillflow.filesystem import Location
from tillflow.functions.text import non_empty
from tillflow.functions.times import is_weekend
from tillflow.operators.payments import prepare_spending
from tillflow.scratch import materialize, create_scratch_folder
from tillflow.sources.tables import read_table

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100
BEHAVIOUR_FEATURES = ("mean_log_vnd", "mean_hour", "weekend_share", "online_share")

# Features below this standard deviation are constant up to rounding error and are ignored.
_MIN_STDDEV = 1e-9


def compute_user_features(landed: DataFrame, min_payments: int = 10) -> DataFrame:
    """Compute `BEHAVIOUR_FEATURES` for users with at least `min_payments` valid payments.

    Only payments with a timestamp and a positive amount are included.
    """
    payments = prepare_spending(landed.where(non_empty("user_id"))).where(
        col("vnd") > 0
    )
    is_online = (col("city") == "online").cast("int")
    feature_exprs = log("vnd"), hour("event_time"), is_weekend("event_time"), is_online
    means = (
        avg(expr).alias(name) for name, expr in zip(BEHAVIOUR_FEATURES, feature_exprs)
    )
    users = payments.groupBy("user_id").agg(*means, count("*").alias("payments"))
    return users.where(col("payments") >= min_payments).drop("payments")


def _standardize_features(scaling: dict[str, dict[str, float]]) -> list[Column]:
    return [
        (col(name) - scaling[name]["mean"]) * scaling[name]["factor"]
        for name in BEHAVIOUR_FEATURES
    ]


def fit_segments(
    users: DataFrame,
    path: str,
    num_segments: int = 5,
    seed: int = 7,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Fit k-means on standardized user features and save the scaling and centroids as JSON.

    If the fit has not converged after `max_iterations`, a warning is logged and the centroids are
    still saved.
    """
    stat_exprs = (struct(avg(name), stddev_pop(name)) for name in BEHAVIOUR_FEATURES)
    feature_stats = users.agg(*stat_exprs).first()
    scaling = {
        name: {
            "mean": mean or 0.0,
            "factor": 1 / sd if sd and sd > _MIN_STDDEV else 0.0,
        }
        for name, (mean, sd) in zip(BEHAVIOUR_FEATURES, feature_stats)
    }
    centroids = [[0.0] * len(BEHAVIOUR_FEATURES)]
    if any(scale["factor"] for scale in scaling.values()):
        vectors = users.select(
            array_to_vector(array(*_standardize_features(scaling))).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=max_iterations, tol=1e-3).fit(
            vectors
        )
        if model.summary.numIter >= max_iterations:
            logger.warning(
                "the segments have not converged after %d iterations", max_iterations
            )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    model_params = {"scaling": scaling, "centres": centroids}
    Location(users.sparkSession, path).create_text(json.dumps(model_params))


def assign_segments(users: DataFrame, path: str) -> DataFrame:
    """Add `segment`, the index of the nearest saved centroid. Segments are ordered by payment size."""
    model_params = json.loads(Location(users.sparkSession, path).read_text())
    scaled_features = _standardize_features(model_params["scaling"])
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in model_params["centres"]
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))


def user_segments(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Cluster users into five segments by payment size, hour, weekend share and online share."""
    users = materialize(
        compute_user_features(read_table(spark, data_dir, "landed_transactions"))
    )
    path = f"{create_scratch_folder(spark)}/segments.json"
    fit_segments(users, path, max_iterations=max_iterations)
    return assign_segments(users, path)
