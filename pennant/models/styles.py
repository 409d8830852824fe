"""Similarity search and clustering of batters by their career rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.baseball.teams import aggregate_batting
from pennant.operators.neighbours import nearest_neighbours
from pennant.quality.gate import drop_null_keys
from pennant.sources.workspace import checkpoint_reliably

RATES = ("h", "hr", "bb", "so", "sb")
ESTABLISHED_AT_BATS = 500


def career_rates(
    batting: DataFrame, min_at_bats: int = ESTABLISHED_AT_BATS
) -> DataFrame:
    """Return each established batter's at-bats and five per-at-bat rates, as z-scores among those batters."""
    careers = checkpoint_reliably(
        aggregate_batting(drop_null_keys(batting), ["playerid"], ["ab", *RATES])
        .filter(F.col("ab") >= min_at_bats)
        .withColumns({name: F.col(name) / F.col("ab") for name in RATES})
    )
    moments = careers.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in RATES]
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(RATES, moments, strict=True)
    }
    return careers.withColumns(z_scores)


def find_similar_batters(batting: DataFrame, k: int = 5) -> DataFrame:
    """Find each established batter's exact `k` nearest neighbours by standardised career rates."""
    neighbours = nearest_neighbours(career_rates(batting), "playerid", RATES, k)
    return neighbours.withColumnsRenamed({"id": "playerid", "neighbour": "similar_id"})


def cluster_batters(
    batting: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each established batter's k-means cluster and the distance to its centroid."""
    batters = career_rates(batting).withColumn(
        "features", array_to_vector(F.array(*RATES))
    )
    if batters.isEmpty():
        return batters.selectExpr("playerid", "ab", "0 AS archetype", "0D AS distance")
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="archetype"
    )
    clustered = k_means.fit(batters).transform(batters)

    # There is one centroid per cluster, so the broadcast size is bounded.
    centroids = clustered.groupBy("archetype").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in RATES]
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in RATES)
    ).alias("distance")
    return clustered.join(F.broadcast(centroids), "archetype").select(
        "playerid", "ab", "archetype", distance
    )
