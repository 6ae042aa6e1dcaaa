"""User segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions import vectors
from matinee.functions.numbers import DEFAULT_SEED
from matinee.functions.once import evaluate_once
from matinee.operators.tastes import normalize_tastes
from matinee.runtime.scaling import skew_join
from matinee.runtime.scratch import materialize


def cluster_tastes(
    tastes: DataFrame, n_clusters: int, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster users with k-means on their L2-normalized taste vectors.

    Returns ``user_id, cluster, distance`` and ``cluster, n_users, center``, where ``center`` maps each genre to the
    mean normalized taste of the cluster's users. Proportional vectors are clustered as one weighted point.
    """
    users = materialize(
        normalize_tastes(tastes).select(
            "user_id", F.map_entries("taste").alias("shape")
        )
    )
    genres = users.select(F.explode("shape.key").alias("genre")).distinct()
    genres = materialize(
        genres.withColumn("index", F.row_number().over(Window.orderBy("genre")) - 1)
    )
    n_genres = genres.count()
    points = materialize(_build_weighted_points(users, genres, n_genres))
    # Unlike the block solver, the row solver handles inputs with fewer points than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        solver="row",
        weightCol="weight",
        predictionCol="cluster",
    )
    points = (
        k_means.fit(points).transform(points)
        if n_genres
        else points.withColumn("cluster", F.lit(0))
    )
    centers = materialize(_compute_centroids(points))

    dot_product = vectors.total(
        F.map_values(
            F.transform_values("unit", lambda genre, x: x * F.col("center")[genre])
        )
    )
    distance = F.sqrt(
        F.greatest(1 - 2 * dot_product + F.col("center_length") ** 2, F.lit(0.0))
    )
    joined = skew_join(
        points,
        centers.withColumn("center_length", vectors.length(F.map_values("center"))),
        "cluster",
    )
    assignments = skew_join(
        users, joined.select("shape", "cluster", distance.alias("distance")), "shape"
    )
    return assignments.drop("shape"), centers


def _build_weighted_points(
    users: DataFrame, genres: DataFrame, n_genres: int
) -> DataFrame:
    """Return each distinct ``shape``, its ``weight``, and its L2-normalized ``unit`` map and ``features`` vector."""
    entries = (
        users.groupBy("shape")
        .agg(F.count("*").alias("weight"), F.min("user_id").alias("point"))
        .withColumn("length", evaluate_once(vectors.length(F.col("shape.value"))))
        .select("point", "weight", "length", F.inline("shape").alias("genre", "value"))
    )
    entry = F.struct(
        "index", "genre", "value", (F.col("value") / F.col("length")).alias("share")
    )
    grouped = skew_join(entries, genres, "genre").groupBy("point", "weight")
    return grouped.agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        F.map_entries(F.map_from_arrays("entries.genre", "entries.value")).alias(
            "shape"
        ),
        "weight",
        F.map_from_arrays("entries.genre", "entries.share").alias("unit"),
        vectors.sparse_vector(
            n_genres, F.col("entries.index"), F.col("entries.share")
        ).alias("features"),
    )


def _compute_centroids(points: DataFrame) -> DataFrame:
    return (
        points.select("cluster", "weight", F.explode("unit").alias("genre", "share"))
        .groupBy("cluster", "genre")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("total"))
        .join(
            points.groupBy("cluster").agg(F.sum("weight").alias("n_users")), "cluster"
        )
        .withColumn("mean", F.col("total") / F.col("n_users"))
        .groupBy("cluster", "n_users")
        .agg(vectors.collect_map("genre", "mean").alias("center"))
    )
