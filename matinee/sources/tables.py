"""Readers for input tables stored in a directory as Parquet or text files.

The text readers skip invalid lines. To inspect those lines, use the load jobs, which quarantine them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.functions import text
from matinee.runtime.filesystem import SharedPath
from matinee.runtime.scaling import first_per_group
from matinee.runtime.scratch import materialize
from matinee.sources import records
from matinee.sources.lines import read_lines

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "movies": "movie_id bigint, title string, genres string",
    "links": "movie_id bigint, imdb_id string",
    "crew": "title_key string, directors string, writers string",
    "genome_scores": "movie_id bigint, tag_id bigint, relevance double",
    "answers": "answer_id bigint, user_id bigint, movie_id bigint, rating double, answered_at timestamp_ntz",
    "external_ratings": "user_id bigint, imdb_id string, rating double",
    "title_ratings": "user_id bigint, title string, rating double",
    "movie_pairs": "pair_id bigint, movie_a bigint, movie_b bigint",
    "als_settings": "setting_id bigint, als_rank int, als_lambda double, iterations int",
    "file_lines": "delivery_id bigint, file_name string, line_no bigint, line string",
}

OPTIONAL_COLUMNS = ("rated_at", "answered_at")

# Default user ID for answers or title lists that specify none: the maximum signed 32-bit integer.
GUEST_USER_ID = 2147483647


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings CSVs, mapping columns by each file's header. ``rated_at`` is null without a valid ``timestamp``."""
    return _read_valid_records(spark, path, records.parse_timed_ratings).select(
        "user_id", "movie_id", "rating", "rated_at"
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read the movie catalog from CSV files, keeping the last record for each movie ID."""
    rows = _read_valid_records(spark, path, records.parse_movies)
    return _deduplicate_keep_last(rows, ["movie_id"]).select(
        "movie_id", "title", "genres"
    )


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read the movie-to-IMDb ID mapping from CSV files, keeping the last record for each movie ID."""
    rows = _read_valid_records(spark, path, records.parse_links)
    return _deduplicate_keep_last(rows, ["movie_id"]).select(
        "movie_id", F.col("imdb_id").cast("string")
    )


def read_genome_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read tag relevance scores from CSV files, keeping the last record for each movie and tag."""
    rows = _read_valid_records(spark, path, records.parse_genome_scores)
    return _deduplicate_keep_last(rows, ["movie_id", "tag_id"]).select(
        "movie_id", "tag_id", "relevance"
    )


def read_crew(spark: SparkSession, path: str) -> DataFrame:
    """Read crew credits from TSV files as three string columns."""
    return _read_valid_records(spark, path, records.parse_crew_text).select(
        "title_key", "directors", "writers"
    )


def read_title_list(
    spark: SparkSession, path: str, user_id: int = GUEST_USER_ID
) -> DataFrame:
    """Read one user's headerless file of ``title<TAB>rating`` lines. The rating is optional."""
    fields = F.split("value", "\t")
    return (
        spark.read.text(path)
        .filter(F.col("value") != "")
        .select(
            F.lit(user_id).cast("bigint").alias("user_id"),
            F.get(fields, 0).alias("title"),
            text.parse_double(F.trim(F.get(fields, 1)), text.DECIMAL_PATTERN).alias(
                "rating"
            ),
        )
    )


def read_manual_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a hand-written CSV file as the named table. The header may list the columns in any order.

    The row ID (generated in row order if absent), user ID and timestamp columns are optional. Values
    that cannot be cast become null, so a rating of ``n/a`` is treated as a skipped question.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=True)
    schema = StructType.fromDDL(SCHEMAS[name])
    defaults = {
        **dict.fromkeys(
            ["answer_id", "pair_id", "setting_id"], F.monotonically_increasing_id() + 1
        ),
        "user_id": F.lit(GUEST_USER_ID),
        **dict.fromkeys(OPTIONAL_COLUMNS, F.lit(None)),
    }
    columns = defaults | {
        column: F.col(column) for column in schema.names if column in raw_df.columns
    }
    _require_columns(path, schema.names, list(columns))
    return raw_df.select(
        *[
            columns[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


# Default text file names and reader function for each table.
TEXT_FILES = {
    "ratings": (["ratings.csv"], read_ratings),
    "movies": (["movies.csv"], read_movies),
    "links": (["links.csv"], read_links),
    "genome_scores": (["genome-scores.csv"], read_genome_scores),
    "crew": (["crew.tsv", "data.tsv"], read_crew),
    "title_ratings": (["title_ratings.tsv"], read_title_list),
}


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of ``<name>.parquet``, falling back to the table's text file, or None if neither exists."""
    paths = (f"{folder}/{file_name}" for file_name in _candidate_file_names(name))
    return next((path for path in paths if SharedPath(spark, path).exists()), None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if path := find_table(spark, folder, name):
        return read_file(spark, path, name)
    raise FileNotFoundError(
        f"{folder} holds none of {', '.join(_candidate_file_names(name))}"
    )


def check_columns(spark: SparkSession, folder: str) -> None:
    """Raise if a Parquet table in ``folder`` lacks a required column, which ``read_table`` would fill with nulls."""
    for name, schema in SCHEMAS.items():
        path = f"{folder}/{name}.parquet"
        if SharedPath(spark, path).exists():
            _require_columns(
                path,
                StructType.fromDDL(schema).names,
                [*spark.read.parquet(path).columns, *OPTIONAL_COLUMNS],
            )


def read_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet or text file as the named table. Text is materialized to avoid reparsing it on every scan."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return materialize(
        TEXT_FILES[name][1](spark, path)
        if name in TEXT_FILES
        else read_manual_csv(spark, path, name)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, *, files_per_batch: int
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream, including files added later."""
    # The braces make the path a glob, which matches either a single file or a directory of files.
    path = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _candidate_file_names(name: str) -> list[str]:
    return [
        f"{name}.parquet",
        *(TEXT_FILES[name][0] if name in TEXT_FILES else [f"{name}.csv"]),
    ]


def _require_columns(path: str, required: list[str], available: list[str]) -> None:
    if missing := [column for column in required if column not in available]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def _read_valid_records(
    spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the valid records. An invalid header raises an error to avoid silently dropping a whole file."""
    header_error = F.raise_error(
        F.format_string("the header of %s lacks a needed column", "file_path")
    )
    is_valid = F.when(F.col("fault") == "bad_header", header_error).otherwise(
        F.isnull("fault")
    )
    return parse(read_lines(spark, path)).filter(is_valid)


def _deduplicate_keep_last(rows: DataFrame, key: list[str]) -> DataFrame:
    return first_per_group(rows, key, [F.desc("file_path"), F.desc("line_no")])
