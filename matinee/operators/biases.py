"""Estimation of user and movie rating biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import snap_to_zero
from matinee.operators.ratings import RATING_COLUMNS, union_users_and_movies
from matinee.runtime.scaling import skew_join, with_hash_join_hint
from matinee.runtime.scratch import materialize

# Within one query plan, Spark reuses a table's shuffle across all passes that join it. Longer plans are slow to optimize.
PASSES_PER_PLAN = 5


def rating_biases(ratings: DataFrame, passes: int) -> DataFrame:
    """Return each user's and movie's rating bias relative to the global mean, as ``side, id, n_ratings, bias``.

    Each pass refits the movie offsets to the residuals of the user offsets, and then vice versa.
    """
    if passes < 1:
        raise ValueError(f"passes must be at least 1, not {passes}")
    materialized_ratings = materialize(ratings.select(*RATING_COLUMNS))

    def fit_offsets(
        group_key: str, join_key: str, fixed_offsets: DataFrame | None
    ) -> DataFrame:
        if fixed_offsets is None:
            with_offsets = materialized_ratings.withColumn("offset", F.lit(0.0))
        else:
            with_offsets = skew_join(
                materialized_ratings,
                with_hash_join_hint(fixed_offsets.select(join_key, "offset")),
                join_key,
            )
        mean_residual = F.avg(F.col("rating") - F.col("offset"))
        return with_offsets.groupBy(group_key).agg(
            F.count("*").alias("n_ratings"), mean_residual.alias("offset")
        )

    # Movie offsets include the global mean, which is subtracted at the end.
    user_offsets = None
    for pass_number in range(1, passes + 1):
        movie_offsets = fit_offsets("movie_id", "user_id", user_offsets)
        if pass_number % PASSES_PER_PLAN == 0 or pass_number == passes:
            movie_offsets = materialize(movie_offsets)
        user_offsets = fit_offsets("user_id", "movie_id", movie_offsets)
    global_mean = materialized_ratings.select(F.avg("rating")).scalar()
    return union_users_and_movies(
        user_offsets.select(
            "user_id", "n_ratings", snap_to_zero(F.col("offset")).alias("bias")
        ),
        movie_offsets.select(
            "movie_id",
            "n_ratings",
            snap_to_zero(F.col("offset") - global_mean).alias("bias"),
        ),
    )
