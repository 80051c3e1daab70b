"""Derive genres by clustering artist vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.vectors import mean_vector, squared_distance
from playrank.plans.staging import materialize, empty_dataframe, stage

# Default genre for every rating until genres have been learned.
PLACEHOLDER_GENRE = 1


def cluster_genres(
    artist_vectors: DataFrame, rank: int, n_clusters: int = 10, seed: int = 5
) -> DataFrame:
    """Cluster artists with k-means and return `artist_id, genre, distance`.

    Genres are numbered from 1, and `distance` is measured from the cluster mean. There are `n_clusters` non-empty
    clusters, or one per distinct vector if there are fewer distinct vectors.
    """
    points = artist_vectors.select("artist_id", F.col("features").cast("array<double>"))
    centroids = sorted(
        row.features
        for row in points.select("features").distinct().take(n_clusters + 1)
    )
    if not centroids:
        return empty_dataframe(
            points.sparkSession, "artist_id long, genre int, distance double"
        )
    if len(centroids) > n_clusters:
        model = KMeans(k=n_clusters, seed=seed).fit(
            points.select(array_to_vector("features").alias("features"))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # K-means can leave a cluster empty. Reseed it with the artist farthest from its assigned centroid.
    while True:
        assigned = stage(
            _assign_clusters(points, centroids),
            genres=F.collect_set("genre"),
            farthest=F.max_by("features", F.when(F.col("gap") > 0, F.col("gap"))),
        )
        next_centroids = [
            centroids[genre - 1] for genre in sorted(assigned.measures["genres"])
        ]
        if len(next_centroids) < n_clusters and assigned.measures["farthest"]:
            next_centroids.append(list(assigned.measures["farthest"]))
        if next_centroids == centroids:
            break
        centroids = next_centroids

    genre_means = assigned.rows.groupBy("genre").agg(
        mean_vector("features", rank).alias("mean")
    )
    distance = F.sqrt(squared_distance("features", "mean", rank))
    with_mean = assigned.rows.join(F.broadcast(genre_means), "genre")
    return materialize(
        with_mean.select("artist_id", "genre", distance.alias("distance"))
    )


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the `genre` of the nearest centroid, and the squared distance to it as `gap`."""
    centroid_array = F.from_json(F.lit(str(centroids)), "array<array<double>>")

    def squared_distance_to(centroid):
        squared_diffs = F.zip_with("features", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    with_distances = points.withColumn(
        "gaps", F.transform(centroid_array, squared_distance_to)
    ).withColumn("gap", F.array_min("gaps"))
    return with_distances.withColumn(
        "genre", F.array_position("gaps", F.col("gap")).cast("int")
    ).drop("gaps")
