"""Tables maintained incrementally from a stream of ratings.

Ratings may arrive out of order and late data is never dropped, so there are no watermarks. Each function
takes a stream of raw ratings and a store directory, and returns a writer that is ready to start.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matinee.operators import ratings
from matinee.operators.catalog import explode_genres, movie_genres
from matinee.operators.factors import AlsSettings, FactorModel, TrainingSet
from matinee.operators.ratings import (
    USER_MOVIE_KEY,
    POOL_SIZE,
    RATING_COLUMNS,
    filter_usable_ratings,
)
from matinee.operators.tastes import to_taste_vectors
from matinee.runtime.scaling import (
    skew_join,
    rebalance_by_key,
    with_hash_join_hint,
    lookup_bucketed,
    bucket_by_key,
)
from matinee.sources.store import Store
from matinee.streaming.sink import build_store_writer


def maintain_latest_ratings(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain ``latest_ratings``: each user's latest rating per movie.

    Upsert precedence selects the latest row, so the ratings need not be duplicated in streaming state.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        store.upsert(
            "latest_ratings",
            ratings.latest_ratings(batch),
            USER_MOVIE_KEY,
            precedence=ratings.RECENCY_COLUMNS,
        )

    return build_store_writer(
        filter_usable_ratings(stream), folder, "latest_ratings", process_batch
    )


def maintain_user_means(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain ``user_means``: each user's rating count and mean over the whole stream."""

    def process_batch(store: Store, updates: DataFrame) -> None:
        store.upsert("user_means", updates, ["user_id"])

    return build_store_writer(
        ratings.user_means(filter_usable_ratings(stream)),
        folder,
        "user_means",
        process_batch,
        "update",
    )


def maintain_most_rated(
    stream: DataFrame, folder: str, n: int = POOL_SIZE
) -> DataStreamWriter:
    """Maintain ``most_rated``: the top ``n`` movies by exact rating count, used as the questionnaire pool.

    Counts never decrease, so the only candidates are the previous top ``n`` and the movies updated in the batch.
    """

    def process_batch(store: Store, counts: DataFrame) -> None:
        if "most_rated" in store:
            candidates = counts.unionByName(store.read("most_rated").drop("rank"))
            counts = candidates.groupBy("movie_id").agg(
                F.max("n_ratings").alias("n_ratings")
            )
        store.replace("most_rated", ratings.top_by_count(counts, n))

    return build_store_writer(
        ratings.rating_counts(filter_usable_ratings(stream)),
        folder,
        "most_rated",
        process_batch,
        "update",
    )


def maintain_genre_activity(
    stream: DataFrame, movies: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain ``genre_activity``: rating count, sum and mean per month and genre. Late rows update their event month.

    Each batch is pre-aggregated by movie and month before the catalog join to limit skew from popular movies.
    """
    key = ["month_start", "genre"]

    def process_batch(store: Store, batch: DataFrame) -> None:
        per_movie = batch.groupBy(
            "movie_id", F.trunc(F.to_date("rated_at"), "month").alias("month_start")
        ).agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
        partial_totals = explode_genres(per_movie, movies, repeats=False).withColumn(
            "changed", F.lit(True)
        )
        if "genre_activity" in store:
            partial_totals = partial_totals.unionByName(
                store.read("genre_activity"), allowMissingColumns=True
            )
        monthly_stats = partial_totals.groupBy(key).agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("total").alias("total"),
            (F.sum("total") / F.sum("n_ratings")).alias("mean_rating"),
            F.bool_or("changed").alias("changed"),
        )
        store.upsert(
            "genre_activity", monthly_stats.filter("changed").drop("changed"), key
        )

    return build_store_writer(
        filter_usable_ratings(stream).filter(F.isnotnull("rated_at")),
        folder,
        "genre_activity",
        process_batch,
    )


def maintain_user_tastes(
    stream: DataFrame, movies: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain ``user_tastes``: each user's map of like counts by genre.

    A new rating shifts the user's mean, which can change whether earlier ratings count as likes. The store
    therefore also keeps ``rating_tallies``: counts by user and rating value, overall (null genre) and per genre.
    Profiles are recomputed from these counts for the batch's users, and other users' counts are mostly skipped.
    """

    def aggregate_counts(rows: DataFrame) -> DataFrame:
        return bucket_by_key(
            rows.groupBy("user_id", "rating", "genre").agg(F.sum("n").alias("n")),
            "user_id",
        )

    def process_batch(store: Store, batch: DataFrame) -> None:
        genre = F.explode(
            F.array_append(F.coalesce("genres", F.array()), F.lit(None).cast("string"))
        )
        enriched = rebalance_by_key(
            skew_join(
                batch, with_hash_join_hint(movie_genres(movies)), "movie_id", "left"
            ),
            "user_id",
        )
        rows = enriched.withColumns({"genre": genre, "n": F.lit(1)})
        changed_users = (
            store.append("rating_tallies", rows, aggregate_counts)
            .select("user_id")
            .distinct()
        )
        counts = lookup_bucketed(store.read("rating_tallies"), changed_users, "user_id")
        # Users who no longer like any genre get a null taste vector, which overwrites the stale one.
        store.upsert(
            "user_tastes",
            changed_users.join(_compute_tastes_from_counts(counts), "user_id", "left"),
            ["user_id"],
        )

    return build_store_writer(
        filter_usable_ratings(stream).select(*RATING_COLUMNS),
        folder,
        "user_tastes",
        process_batch,
    )


def maintain_factor_model(
    stream: DataFrame, folder: str, settings: AlsSettings = AlsSettings()
) -> DataStreamWriter:
    """Append each batch to ``model_ratings`` and refit on all ratings, warm-starting from the previous factor model.

    Each batch commits a new store version, so earlier models remain readable.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        store.append("model_ratings", batch)
        training_set = TrainingSet(store.read("model_ratings"))
        if "model_settings" in store:
            training_set.refit(FactorModel.load(store, settings)).save(store)
        else:
            training_set.fit(settings).save(store)

    return build_store_writer(
        filter_usable_ratings(stream), folder, "model", process_batch
    )


def _compute_tastes_from_counts(counts: DataFrame) -> DataFrame:
    weighted_mean = F.sum(F.col("rating") * F.col("n")) / F.sum("n")
    user_means = (
        counts.filter(F.isnull("genre"))
        .groupBy("user_id")
        .agg(weighted_mean.alias("user_mean"))
    )
    return to_taste_vectors(
        skew_join(
            counts.filter(F.isnotnull("genre")),
            with_hash_join_hint(user_means),
            "user_id",
        )
        .filter(ratings.is_liked())
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("n_liked"))
    )
