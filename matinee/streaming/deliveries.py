"""Streaming ingestion of delivered rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matinee.operators.ingest import load_lines
from matinee.sources import lines, records
from matinee.sources.store import Store
from matinee.streaming.sink import build_store_writer


def load_rating_files(
    spark: SparkSession,
    inbox: str,
    folder: str,
    *,
    files_per_batch: int,
    file_name: str = records.RATINGS.file_name
) -> DataStreamWriter:
    """Load each delivery's ratings file exactly once and record each batch's metrics in ``delivery_log``.

    Valid lines go to ``ratings`` and invalid ones to ``ratings_quarantine``, using the batch loader's
    validation rules. Files must be placed in the inbox atomically, for example by a move. If ``file_name``
    is a glob, a large delivery can span several files, each with its own header and line numbers.
    """
    # Override maxFileAge, or Spark would ignore files modified more than a week before the newest one.
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )
    stream = reader.text(lines.delivery_glob(inbox, file_name))

    def process_batch(store: Store, batch: DataFrame) -> None:
        delivery_lines = lines.number_lines(batch).select("*", lines.delivery_id())
        accepted, rejected = load_lines(store, records.RATINGS, delivery_lines)
        accepted_stats = accepted.groupBy("delivery_id").agg(
            F.count("*").alias("n_accepted"), F.avg("rating").alias("mean_rating")
        )
        rejected_stats = rejected.groupBy("delivery_id").agg(
            F.count("*").alias("n_rejected")
        )
        log_entries = (
            batch.select("file_path")
            .distinct()
            .select(lines.delivery_id())
            .distinct()
            .join(accepted_stats, "delivery_id", "left")
            .join(rejected_stats, "delivery_id", "left")
            .fillna(0, ["n_accepted", "n_rejected"])
        )
        store.append(
            "delivery_log",
            log_entries.select(
                "delivery_id", "n_accepted", "n_rejected", "mean_rating"
            ),
        )

    return build_store_writer(
        lines.with_file_metadata(stream), folder, "delivery_log", process_batch
    )


def aggregate_delivery_log(store: Store) -> DataFrame:
    """Aggregate ``delivery_log`` to one row per delivery, even if its files span several batches."""
    mean_rating = F.sum(F.col("mean_rating") * F.col("n_accepted")) / F.sum(
        "n_accepted"
    )
    counts = [F.sum(name).alias(name) for name in ("n_accepted", "n_rejected")]
    return (
        store.read("delivery_log")
        .groupBy("delivery_id")
        .agg(*counts, mean_rating.alias("mean_rating"))
    )
