"""Streaming jobs that incrementally update stored tables from files added since the last run.

Each job processes the available input, stops, and returns its table. With a persistent ``store_dir``
it can be scheduled and resumes from its checkpoint. To run continuously, start a writer from
``matinee.streaming`` with your own trigger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from matinee.operators import tastes
from matinee.operators.factors import AlsSettings, FactorModel
from matinee.operators.ratings import POOL_SIZE
from matinee.plans.inputs import Inputs
from matinee.runtime.scratch import create_scratch_folder
from matinee.sources.records import RATINGS
from matinee.sources.store import Store
from matinee.sources.tables import SCHEMAS, stream_table
from matinee.streaming import deliveries, ratings, requests

FILES_PER_BATCH = 1_000

# Schemas of the result tables, which stay empty until the first file arrives.
RESULT_TABLES = {
    "delivery_log": "delivery_id bigint, n_accepted bigint, n_rejected bigint, mean_rating double",
    "latest_ratings": SCHEMAS["ratings"],
    "user_means": "user_id bigint, n_ratings bigint, mean_rating double",
    "most_rated": "rank int, movie_id bigint, n_ratings bigint",
    "genre_activity": "month_start date, genre string, n_ratings bigint, total double, mean_rating double",
    "user_tastes": "user_id bigint, taste map<string, bigint>",
    "user_vectors": "user_id bigint, n_ratings bigint, user_mean double, user_factors array<float>",
    "movie_vectors": "movie_id bigint, n_ratings bigint, movie_factors array<float>",
    "neighbor_lists": "user_id bigint, movie_id bigint, title string",
    "comparisons": f"{SCHEMAS['movie_pairs']}, score double",
}


def stream_load_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    file_name: str = RATINGS.file_name,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest each new rating file in the ``data_dir`` inbox exactly once and return the per-delivery log."""
    folder = store_dir or create_scratch_folder(spark)
    writer = deliveries.load_rating_files(
        spark, data_dir, folder, files_per_batch=files_per_batch, file_name=file_name
    )
    return deliveries.aggregate_delivery_log(_run_available_now(spark, writer, folder))


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest rating per user and movie. A late-arriving older row never overwrites a newer one."""
    folder = store_dir or create_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "ratings", files_per_batch=files_per_batch)
    return _run_available_now(
        spark, ratings.maintain_latest_ratings(stream, folder), folder
    ).read("latest_ratings")


def stream_user_means(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Update each user's rating count and mean rating."""
    folder = store_dir or create_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "ratings", files_per_batch=files_per_batch)
    return _run_available_now(
        spark, ratings.maintain_user_means(stream, folder), folder
    ).read("user_means")


def stream_most_rated(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = POOL_SIZE,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the ``n`` most rated movies, which form the questionnaire pool."""
    folder = store_dir or create_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "ratings", files_per_batch=files_per_batch)
    return _run_available_now(
        spark, ratings.maintain_most_rated(stream, folder, n), folder
    ).read("most_rated")


def stream_genre_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the rating count and mean rating per genre and month, including past months."""
    folder = store_dir or create_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "ratings", files_per_batch=files_per_batch)
    writer = ratings.maintain_genre_activity(
        stream, Inputs(spark, data_dir).movies, folder
    )
    return (
        _run_available_now(spark, writer, folder).read("genre_activity").drop("total")
    )


def stream_user_tastes(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Update users' genre preferences, accounting for each new rating's effect on the user's mean."""
    folder = store_dir or create_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "ratings", files_per_batch=files_per_batch)
    writer = ratings.maintain_user_tastes(
        stream, Inputs(spark, data_dir).movies, folder
    )
    return tastes.to_genre_counts(
        _run_available_now(spark, writer, folder).read("user_tastes")
    )


def stream_refresh_als(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: AlsSettings = AlsSettings(),
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Retrain and publish the ALS model after each micro-batch of ratings and return the latest vectors."""
    folder = store_dir or create_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "ratings", files_per_batch=files_per_batch)
    store = _run_available_now(
        spark, ratings.maintain_factor_model(stream, folder, settings), folder
    )
    return FactorModel(
        store.read("user_vectors"), store.read("movie_vectors"), settings
    ).all_vectors()


def stream_recommend_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = tastes.DEFAULT_N_NEIGHBORS,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh new users' nearest-neighbor recommendations as their questionnaire answers arrive."""
    inputs = Inputs(spark, data_dir)
    folder = store_dir or create_scratch_folder(spark)
    stream = stream_table(spark, data_dir, "answers", files_per_batch=files_per_batch)
    writer = requests.maintain_neighbor_lists(
        stream, inputs.ratings, inputs.movies, folder, k
    )
    return requests.read_neighbor_lists(_run_available_now(spark, writer, folder))


def stream_compare_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    store_dir: str | None = None,
) -> DataFrame:
    """Score requested movie pairs using the stored feature table, which is built if missing."""
    folder = store_dir or create_scratch_folder(spark)
    features = Inputs(spark, data_dir).stored_features(Store(spark, folder))
    stream = stream_table(
        spark, data_dir, "movie_pairs", files_per_batch=files_per_batch
    )
    return _run_available_now(
        spark, requests.score_comparison_requests(stream, features, folder), folder
    ).read("comparisons")


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> Store:
    """Process all available input and return the updated store, creating any missing result tables."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    store = Store(spark, folder)
    for name, schema in RESULT_TABLES.items():
        if name not in store:
            store.create(name, StructType.fromDDL(schema))
    return store
