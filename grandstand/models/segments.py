"""Fan segmentation by watch time and click behaviour."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, greatest, least, lit

from grandstand.functions.times import HOUR
from grandstand.plans.events import clean, known
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

BEHAVIOUR_FEATURES = ("watch_share", "prediction_rate", "merch_rate")

_LOG = logging.getLogger(__name__)
_MAX_STARTS = 8


def compute_fan_features(events: DataFrame) -> DataFrame:
    """Compute each fan's mean fraction of an hour watched and two click rates, all in [0, 1]."""
    view_count = count("*")
    seconds = least(greatest("seconds_watched", lit(0)), lit(HOUR))
    return (
        clean(events.filter(known("fan_id")))
        .groupBy("fan_id")
        .agg(
            (F.sum(seconds) / view_count / HOUR).alias("watch_share"),
            (count_if("prediction_clicked") / view_count).alias("prediction_rate"),
            (count_if("merchandising_clicked") / view_count).alias("merch_rate"),
        )
    )


def segment_fans(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return the output of ``compute_fan_features`` with a 0-based k-means ``segment``.

    If a run leaves a cluster empty despite there being enough distinct points, k-means restarts
    with a new seed and more initialization steps.
    """
    fan_features = materialize(compute_fan_features(events))
    k = fan_features.select(*BEHAVIOUR_FEATURES).distinct().limit(num_segments).count()
    if k < 2:
        return fan_features.withColumn("segment", lit(0))
    points = fan_features.withColumn(
        "features", array_to_vector(array(*BEHAVIOUR_FEATURES))
    )
    for attempt in range(_MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=attempt, initSteps=2 + 2 * attempt, tol=1e-3, maxIter=50
        )
        model = kmeans.setPredictionCol("segment").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    else:
        _LOG.warning("a segment is still empty after %d starts", _MAX_STARTS)
    if model.summary.numIter >= model.getMaxIter():
        _LOG.warning("k-means has not converged within %d steps", model.getMaxIter())
    return model.transform(points).drop("features")


def fan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fans into four segments by watch time and click behaviour for targeted messaging."""
    return segment_fans(read_table(spark, data_dir, "fan_events"))
