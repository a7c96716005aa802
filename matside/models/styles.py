"""Cluster wrestlers into styles by win rate and win type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions.results import FALL, MAJOR, TECH_FALL, has_result_type, is_win
from matside.sources.scratch import checkpoint

_WIN_TYPE_SHARES = {"fall_share": FALL, "tech_share": TECH_FALL, "major_share": MAJOR}
STYLE_COLUMNS = ("win_rate", *_WIN_TYPE_SHARES)


def cluster_styles(
    matches: DataFrame, cluster_count: int = 5, min_wins: int = 10, seed: int = 7
) -> DataFrame:
    """Return the win rate, share of wins by type and k-means cluster of each wrestler with at least ``min_wins`` wins."""
    won = is_win()
    features = checkpoint(
        matches.groupBy("wrestler_id")
        .agg(
            F.count_if(won).alias("wins"),
            F.avg(won.cast("int")).alias("win_rate"),
            *(
                F.avg(F.when(won, has_result_type(code).cast("int"))).alias(name)
                for name, code in _WIN_TYPE_SHARES.items()
            ),
        )
        .filter(F.col("wins") >= min_wins)
        .select(
            "wrestler_id",
            *STYLE_COLUMNS,
            array_to_vector(F.array(*STYLE_COLUMNS)).alias("point"),
        )
        .sortWithinPartitions("wrestler_id")
    )
    cluster_count = (
        features.select(*STYLE_COLUMNS).distinct().limit(cluster_count).count()
    )
    if cluster_count < 2:
        return features.withColumn("cluster_id", F.lit(0)).drop("point")
    k_means = KMeans(
        k=cluster_count,
        seed=seed,
        maxIter=100,
        tol=5e-4,
        featuresCol="point",
        predictionCol="cluster_id",
    )
    return k_means.fit(features).transform(features).drop("point")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size and centroid of each cluster."""
    means = (F.avg(name).alias(name) for name in STYLE_COLUMNS)
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("wrestlers"), *means)
