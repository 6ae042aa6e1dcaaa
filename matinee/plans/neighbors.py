"""Neighbourhood-based collaborative filtering jobs, using genre taste vectors or shared likes.

Means and taste vectors are computed separately for new users' answers and existing users' ratings.
Self-matches are excluded from neighbour searches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import approximate, clusters, evaluation, graph, tastes, walk
from matinee.operators.cells import Effort
from matinee.operators.ratings import RATING_COLUMNS
from matinee.operators.tastes import DEFAULT_N_NEIGHBORS
from matinee.plans.inputs import TableSource, Inputs
from matinee.runtime.scratch import materialize_all
from matinee.sources.store import Store


def liked_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each liked rating into one row per genre of its movie."""
    inputs = Inputs(spark, data_dir)
    return tastes.explode_liked_genres(
        inputs.ratings.select(*RATING_COLUMNS), inputs.movies
    )


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's liked ratings per genre."""
    inputs = Inputs(spark, data_dir)
    return tastes.count_likes_by_genre(inputs.ratings, inputs.movies)


def user_tastes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store each user's map of genre to like count as ``user_tastes``, and return one row per user and genre."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    store.replace("user_tastes", tastes.user_tastes(inputs.ratings, inputs.movies))
    store.commit()
    return tastes.to_genre_counts(store.read("user_tastes"))


def user_similarity(
    spark: SparkSession, data_dir: str, *, answers: TableSource = None
) -> DataFrame:
    """Compute the cosine similarity of taste vectors between each new user and every existing user."""
    return tastes.compute_user_similarity(
        *_materialize_tastes(Inputs(spark, data_dir, answers=answers))
    )


def nearest_users(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    k: int = DEFAULT_N_NEIGHBORS
) -> DataFrame:
    """Find each new user's ``k`` nearest existing users by exact search over taste vectors."""
    return _find_neighbors(Inputs(spark, data_dir, answers=answers), k)


def nearest_users_farthest(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    k: int = DEFAULT_N_NEIGHBORS
) -> DataFrame:
    """Find the ``k`` existing users least similar to each new user."""
    return tastes.find_nearest_users(
        *_materialize_tastes(Inputs(spark, data_dir, answers=answers)), k, farthest=True
    )


def nearest_users_signed(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    k: int = DEFAULT_N_NEIGHBORS
) -> DataFrame:
    """Find each new user's nearest neighbours using signed taste vectors, where dislikes have negative weight."""
    inputs = Inputs(spark, data_dir, answers=answers)
    return tastes.find_nearest_users(
        *_materialize_tastes(inputs, tastes.signed_tastes), k
    )


def neighbor_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    k: int = DEFAULT_N_NEIGHBORS
) -> DataFrame:
    """Return one row per new user, neighbour and liked movie, to explain the recommendations."""
    inputs = Inputs(spark, data_dir, answers=answers)
    return tastes.join_neighbor_likes(
        _find_neighbors(inputs, k), inputs.ratings
    ).select("query_id", "user_id", "movie_id")


def recommend_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    k: int = DEFAULT_N_NEIGHBORS
) -> DataFrame:
    """Recommend to each new user every movie liked by their ``k`` nearest neighbours in genre taste.

    ``answers`` holds responses to the ``questionnaire`` job, which the CLI collects interactively with ``--ask``.
    Results are unranked and include movies rated in the questionnaire.
    """
    inputs = Inputs(spark, data_dir, answers=answers)
    votes = tastes.compute_neighbor_votes(
        _find_neighbors(inputs, k), inputs.ratings, inputs.movies
    )
    return votes.select("user_id", "movie_id", "title")


def recommend_neighbors_ranked(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    k: int = DEFAULT_N_NEIGHBORS,
    n: int = 20
) -> DataFrame:
    """Return each new user's top ``n`` movies by similarity-weighted neighbour votes, excluding answered movies."""
    inputs = Inputs(spark, data_dir, answers=answers)
    votes = tastes.compute_neighbor_votes(
        _find_neighbors(inputs, k), inputs.ratings, inputs.movies
    )
    top_n = tastes.rank_unseen_movies(votes, inputs.new_ratings, n)
    return top_n.select("user_id", "rank", "movie_id", "title", "score", "n_neighbors")


def evaluate_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    k: int = DEFAULT_N_NEIGHBORS,
    held_out: int = 10
) -> DataFrame:
    """Evaluate the neighbour recommender using each new user's latest answers as a holdout set."""
    inputs = Inputs(spark, data_dir, answers=answers)
    return evaluation.evaluate_neighbors(
        inputs.ratings, inputs.new_ratings, inputs.movies, held_out=held_out, k=k
    )


def approx_nearest_users(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_N_NEIGHBORS,
    effort: Effort = Effort()
) -> DataFrame:
    """Find each user's approximate nearest neighbours by genre taste, avoiding an all-pairs search on large inputs."""
    inputs = Inputs(spark, data_dir)
    normalized_tastes = tastes.normalize_tastes(
        tastes.user_tastes(inputs.ratings, inputs.movies)
    )
    neighbors = approximate.close_neighbors(
        normalized_tastes, "user_id", "taste", k, effort
    )
    return approximate.neighbor_rows(neighbors, "user_id", "neighbor_id")


def taste_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 12,
    store_dir: str | None = None
) -> DataFrame:
    """Cluster users by genre taste, store centroids and sizes as ``taste_clusters``, and return the assignments."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    assignments, centroids = clusters.cluster_tastes(
        tastes.user_tastes(inputs.ratings, inputs.movies), n_clusters
    )
    store.replace("taste_clusters", centroids)
    store.commit()
    return assignments


def co_liked_movies(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Find each movie's top ``n`` related movies by co-occurrence of user likes."""
    return graph.co_liked_movies(Inputs(spark, data_dir).ratings, n)


def recommend_random_walk(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: TableSource = None,
    n: int = 20,
    steps: int = 5,
    restart: float = 0.15
) -> DataFrame:
    """Recommend movies by a random walk with restart on the user-movie like graph, seeded by each new user's likes."""
    inputs = Inputs(spark, data_dir, answers=answers)
    return walk.recommend_random_walk(
        inputs.ratings, inputs.new_ratings, n, steps=steps, restart=restart
    )


def _materialize_tastes(
    inputs: Inputs,
    build_tastes: Callable[[DataFrame, DataFrame], DataFrame] = tastes.user_tastes,
) -> list[DataFrame]:
    return materialize_all(
        build_tastes(inputs.new_ratings, inputs.movies),
        build_tastes(inputs.ratings, inputs.movies),
    )


def _find_neighbors(inputs: Inputs, k: int) -> DataFrame:
    return tastes.find_nearest_users(*_materialize_tastes(inputs), k)
