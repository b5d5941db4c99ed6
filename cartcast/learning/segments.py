"""User segmentation by k-means clustering on behaviour shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit

from cartcast.functions.behavior import BEHAVIORS
from cartcast.learning.training import SEED
from cartcast.sources.store import materialize

BEHAVIOR_SHARE_COLUMNS = [f"u_{name}_share" for name in BEHAVIORS]


def segment_users(
    profiles: DataFrame, n_segments: int = 8, seed: int = SEED
) -> DataFrame:
    """Return each user's four behaviour shares and k-means ``segment``."""
    users = materialize(
        profiles.select("user_id", *BEHAVIOR_SHARE_COLUMNS).sortWithinPartitions(
            "user_id"
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    vectors = users.withColumn(
        "features", array_to_vector(array(*BEHAVIOR_SHARE_COLUMNS))
    )
    model = KMeans(
        k=n_segments, maxIter=40, tol=5e-4, seed=seed, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the user count and mean behaviour shares for each segment."""
    return segmented.groupBy("segment").agg(
        count("*").alias("users"),
        *(avg(name).alias(name) for name in BEHAVIOR_SHARE_COLUMNS),
    )
