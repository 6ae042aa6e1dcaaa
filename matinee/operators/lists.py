"""Resolve personal rating lists, keyed by IMDb id or free-text title, to movie ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import is_finite
from matinee.functions.once import evaluate_once
from matinee.functions.text import parse_id, normalize_title
from matinee.operators.catalog import parse_link_ids
from matinee.operators.ratings import USER_MOVIE_KEY
from matinee.runtime.scaling import skew_join

# Titles up to this length are masked one character at a time, longer ones in this many segments.
MAX_SEGMENTS = 64


def match_ratings_by_imdb_id(
    external_ratings: DataFrame, links: DataFrame
) -> DataFrame:
    """Left join finite ratings to movies on IMDb id, giving one row per match or a null ``movie_id`` if unmatched."""
    valid_ratings = external_ratings.filter(is_finite("rating")).withColumn(
        "number", parse_id(F.col("imdb_id"))
    )
    crosswalk = parse_link_ids(links).withColumnRenamed("imdb_id", "number")
    return skew_join(valid_ratings, crosswalk, "number", "left").select(
        "user_id", "imdb_id", "movie_id", "rating"
    )


def match_ratings_by_title(title_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join finite ratings to movies on normalized title, adding ``n_matches`` and the lowest ``movie_id``."""
    catalog = (
        _with_normalized_title(movies)
        .groupBy("reduced")
        .agg(F.min("movie_id").alias("movie_id"), F.count("*").alias("n"))
    )
    return skew_join(
        _with_normalized_title(title_ratings.filter(is_finite("rating"))),
        catalog,
        "reduced",
        "left",
    ).select(
        "user_id",
        "title",
        "rating",
        "movie_id",
        F.coalesce("n", F.lit(0)).alias("n_matches"),
    )


def mean_per_movie(resolved_ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating``: the mean of a user's matched list rows for each movie."""
    return (
        resolved_ratings.filter(F.isnotnull("movie_id"))
        .groupBy(USER_MOVIE_KEY)
        .agg(F.avg("rating").alias("rating"))
    )


def suggest_title_matches(title_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Suggest movies for unmatched titles whose normalized form is at edit distance 1 from a catalog title.

    Two titles one edit apart share the prefix and suffix around the edited segment. Masking each segment
    in turn therefore gives blocking keys to join on, and only the resulting candidate pairs are compared.

    Output columns: ``typed_title, movie_id, title, n_rows``.
    """
    catalog = _with_normalized_title(movies).select("reduced", "movie_id", "title")
    catalog_titles = catalog.select("reduced").distinct()
    unmatched = (
        _with_normalized_title(title_ratings)
        .groupBy("reduced")
        .agg(F.count("*").alias("n_rows"))
        .join(catalog_titles, "reduced", "left_anti")
        .withColumnRenamed("reduced", "typed_title")
    )
    fuzzy_matches = (
        skew_join(
            _explode_title_masks(unmatched, "typed_title", [-1, 0, 1]),
            _explode_title_masks(catalog_titles, "reduced", [0]),
            "mask",
        )
        .filter(F.levenshtein("typed_title", "reduced", 1) == 1)
        .drop("mask")
        .distinct()
    )
    return skew_join(fuzzy_matches, catalog, "reduced").select(
        "typed_title", "movie_id", "title", "n_rows"
    )


def _with_normalized_title(df: DataFrame) -> DataFrame:
    return df.withColumn("reduced", evaluate_once(normalize_title(F.col("title"))))


def _explode_title_masks(
    titles: DataFrame, title_col: str, length_deltas: list[int]
) -> DataFrame:
    """Emit one row per blocking key (``mask``) for matching titles whose length differs by one of ``length_deltas``."""
    target_length = F.col("target_length")
    segment = F.col("segment")
    n_segments = F.least(target_length, F.lit(MAX_SEGMENTS))
    start = F.floor(segment * target_length / n_segments).cast("int")
    end = F.floor((segment + 1) * target_length / n_segments)
    mask = F.xxhash64(
        target_length,
        segment,
        F.left(title_col, start),
        F.right(title_col, (target_length - end).cast("int")),
    )
    target_lengths = F.array(
        *[F.length(title_col).cast("bigint") + delta for delta in length_deltas]
    )
    return (
        titles.withColumn("target_length", F.explode(target_lengths))
        .filter(target_length > 0)
        .withColumn("segment", F.explode(F.sequence(F.lit(0), n_segments - 1)))
        .select(*titles.columns, mask.alias("mask"))
    )
