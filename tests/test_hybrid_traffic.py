"""Test the hybrid recommender's shuffle volume.

It should shuffle content features only for movies rated during onboarding, and never a genre array per rating.
"""

from matinee.operators import tastes
from tests.support import measure_shuffle_bytes, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_joining_genres_to_ratings_has_bounded_shuffle_size(spark):
    n_ratings = 100_000
    genres_expr = "array_join(transform(sequence(1, 8), no -> 'g' || pmod(hash(id, no), 20)), '|') genres"
    movies_df = spark.range(n_ratings).selectExpr("id movie_id", genres_expr)
    ratings_df = spark.range(n_ratings).selectExpr(
        "id % 50 user_id", "id movie_id", "3D rating"
    )
    with settings(spark, NO_BROADCASTS):
        baseline_bytes = sum(
            measure_shuffle_bytes(spark, df.repartition("movie_id").toArrow)
            for df in (movies_df, ratings_df)
        )
        assert (
            measure_shuffle_bytes(
                spark, tastes.user_tastes(ratings_df, movies_df).toArrow
            )
            < 1.8 * baseline_bytes
        )
