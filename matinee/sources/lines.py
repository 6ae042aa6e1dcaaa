"""Read text files into DataFrames of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.runtime.scaling import skew_join
from matinee.runtime.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``file_path, line_no, line``. The header is line 1."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def read_deliveries(spark: SparkSession, inbox: str, file_name: str = "*") -> DataFrame:
    """Read the inbox files matching a name or glob as ``delivery_id, file_name, line_no, line``."""
    return with_delivery_columns(read_lines(spark, delivery_glob(inbox, file_name)))


def delivery_glob(inbox: str, file_name: str) -> str:
    """Build a glob over all deliveries. Each has a folder ending in its id, as in ``delivery-17/ratings.csv``."""
    return f"{inbox}/*[0-9]/{file_name}"


def delivery_id() -> Column:
    """Extract the delivery id from ``file_path``."""
    folder_and_name = F.substring_index("file_path", "/", -2)
    return (
        F.regexp_extract(folder_and_name, "([0-9]++)/", 1)
        .cast("bigint")
        .alias("delivery_id")
    )


def with_delivery_columns(lines: DataFrame) -> DataFrame:
    """Replace ``file_path`` with the delivery id and file name parsed from it."""
    return lines.select(
        delivery_id(),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "line_no",
        "line",
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text scan with its source file path and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to unshuffled ``with_file_metadata`` output, keeping large files split across tasks.

    A task reads a split's lines in order, so only the per-split line counts need a running total. The
    lines are materialized after one scan because a second scan might use different split boundaries. The
    offsets are also materialized so that Spark knows their small size and avoids shuffling the lines.
    """
    scanned = materialize(lines.withColumn("scan_id", F.monotonically_increasing_id()))
    splits = scanned.groupBy("file_path", "split_start").agg(
        F.count("*").alias("n"), F.max("scan_id").alias("last_id")
    )
    last_line_no = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.select(
        "file_path", "split_start", (last_line_no - F.col("last_id")).alias("offset")
    )
    return skew_join(
        scanned, materialize(offsets), ["file_path", "split_start"]
    ).select("file_path", (F.col("scan_id") + F.col("offset")).alias("line_no"), "line")
