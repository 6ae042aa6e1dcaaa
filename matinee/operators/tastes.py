"""Genre preference (taste) vectors and user-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import text, vectors
from matinee.functions.numbers import round_score
from matinee.functions.once import evaluate_once
from matinee.operators import search
from matinee.operators.catalog import with_titles
from matinee.operators.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    distinct_liked_pairs,
    is_liked,
    user_means,
)
from matinee.runtime.scaling import (
    skew_join,
    with_hash_join_hint,
    semi_join,
    top_per_group,
)
from matinee.runtime.scratch import materialize

# Default number of nearest neighbors per new user.
DEFAULT_N_NEIGHBORS = 4


def explode_liked_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each liked rating into one row per ``genre`` of its movie."""
    return (
        _explode_genres_with_liked_flag(ratings, movies).filter("liked").drop("liked")
    )


def count_likes_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``user_id, genre, n_liked``. Liked ratings count equally, regardless of their value."""
    return (
        explode_liked_genres(ratings, movies)
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n_liked"))
    )


def to_taste_vectors(
    genre_weights: DataFrame, weight_col: str = "n_liked"
) -> DataFrame:
    """Aggregate user-genre rows into ``user_id, taste``, a map whose size is bounded by the genre vocabulary."""
    return genre_weights.groupBy("user_id").agg(
        vectors.collect_map("genre", weight_col).alias("taste")
    )


def to_genre_counts(tastes: DataFrame) -> DataFrame:
    return tastes.select("user_id", F.explode("taste").alias("genre", "n_liked"))


def user_tastes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return like counts per genre as ``user_id, taste``, omitting users who have none."""
    return to_taste_vectors(count_likes_by_genre(ratings, movies))


def signed_tastes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return likes minus dislikes per genre as ``user_id, taste``, omitting users with an all-zero vector."""
    net_likes = (
        _explode_genres_with_liked_flag(ratings, movies)
        .groupBy("user_id", "genre")
        .agg(F.sum(F.when(F.col("liked"), 1).otherwise(-1)).alias("balance"))
    )
    return to_taste_vectors(net_likes.filter(F.col("balance") != 0), "balance")


def normalize_tastes(tastes: DataFrame) -> DataFrame:
    """Divide each taste vector by its maximum count, so that proportional vectors become bitwise identical."""
    with_max = tastes.withColumn(
        "largest", evaluate_once(F.array_max(F.map_values("taste")))
    )
    return with_max.select(
        "user_id",
        F.transform_values("taste", lambda _, n: n / F.col("largest")).alias("taste"),
    )


def compute_user_similarity(query_tastes: DataFrame, tastes: DataFrame) -> DataFrame:
    """Return each new user's cosine similarity to every other user as ``query_id, user_id, similarity``."""
    queries, items = _to_search_inputs(query_tastes, tastes)
    scores = search.score_matches(
        queries,
        items,
        [search.ScoreTerm("taste", "cosine")],
        bonuses=search.build_self_exclusions(queries),
    )
    return _to_similarities(scores).select("query_id", "user_id", "similarity")


def find_nearest_users(
    query_tastes: DataFrame,
    tastes: DataFrame,
    k: int = DEFAULT_N_NEIGHBORS,
    *,
    farthest: bool = False
) -> DataFrame:
    """Return each new user's k nearest (or farthest) other users as ``query_id, rank, user_id, similarity``.

    Users with no genre in common are still ranked, with a similarity of 0. Both inputs should be materialized.
    """
    queries, items = _to_search_inputs(query_tastes, tastes)
    term = search.ScoreTerm("taste", "cosine", weight=-1.0 if farthest else 1.0)
    matches = search.find_top_k_matches(
        queries, items, [term], k, bonuses=search.build_self_exclusions(queries)
    )
    return _to_similarities(matches).select("query_id", "rank", "user_id", "similarity")


def join_neighbor_likes(neighbors: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each row from ``find_nearest_users`` to every ``movie_id`` that the neighbor liked."""
    neighbors = materialize(neighbors)
    # Compute both means and likes from this small subset to avoid a second full scan of the ratings.
    neighbor_ratings = materialize(
        semi_join(ratings, neighbors, "user_id").select(*RATING_COLUMNS)
    )
    return skew_join(neighbors, distinct_liked_pairs(neighbor_ratings), "user_id")


def compute_neighbor_votes(
    neighbors: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """For each new ``user_id``, return every catalog movie that a neighbor liked, with its ``title``.

    ``n_neighbors`` counts the neighbors who liked it and ``score`` sums their similarities.
    """
    return count_votes(join_neighbor_likes(neighbors, ratings), movies)


def count_votes(likes: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate rows from ``join_neighbor_likes`` into the votes described in ``compute_neighbor_votes``."""
    votes = likes.groupBy(F.col("query_id").alias("user_id"), "movie_id").agg(
        F.sum("similarity").alias("score"),
        F.count("*").cast("int").alias("n_neighbors"),
    )
    return with_titles(votes, movies)


def rank_unseen_movies(votes: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """Return each user's top n movies from ``compute_neighbor_votes`` that are not in ``seen``, with their ``rank``."""
    unseen = votes.join(seen, USER_MOVIE_KEY, "left_anti")
    return top_per_group(
        unseen, "user_id", [round_score("score").desc(), "movie_id"], n
    )


def _explode_genres_with_liked_flag(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a ``liked`` flag to each rating and explode it into one row per ``genre`` of its movie.

    User means are joined last to keep each user's rows co-located. A downstream aggregation task then
    holds state only for its own users' genres, rather than an entry for nearly every row. Genres pass
    through the joins as the catalog's raw string, which is much smaller than the equivalent array.
    """
    means = user_means(ratings).select(
        "user_id", F.col("mean_rating").alias("user_mean")
    )
    genres = movies.select("movie_id", "genres")
    enriched = skew_join(
        skew_join(ratings, with_hash_join_hint(genres), "movie_id"),
        with_hash_join_hint(means),
        "user_id",
    )
    labeled = enriched.withColumn("liked", is_liked())
    return labeled.withColumn(
        "genre", F.explode(text.split_genres(F.col("genres")))
    ).drop("genres", "user_mean")


def _to_search_inputs(
    query_tastes: DataFrame, tastes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return query_tastes.withColumnRenamed(
        "user_id", "query_id"
    ), tastes.withColumnRenamed("user_id", "item_id")


def _to_similarities(matches: DataFrame) -> DataFrame:
    clamped_score = F.greatest(F.least("taste_score", F.lit(1.0)), F.lit(-1.0))
    return matches.withColumnRenamed("item_id", "user_id").withColumn(
        "similarity", clamped_score
    )
