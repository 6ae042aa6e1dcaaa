"""Parsers that convert numbered lines into typed records for the five input file types.

Every parser takes ``line_no``, ``line`` and any columns that identify the file. It returns one row
per non-empty line after the header: the input columns, the parsed values and a ``fault`` column.
``fault`` is null for valid lines; otherwise it holds the error code and the parsed values are null.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import text
from matinee.functions.delimited import get_field, split_raw_fields, unquote
from matinee.functions.numbers import is_finite
from matinee.functions.once import evaluate_once
from matinee.runtime.scaling import skew_join
from matinee.runtime.scratch import materialize

# Header names of a ratings file. All other files are read by position.
RATING_HEADERS = {"user_id": "userId", "movie_id": "movieId", "rating": "rating"}
TIME_HEADER = "timestamp"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating``, found by name in each file's own header.

    A header that is missing, broken or short of a name rejects every line of its file.
    """
    return parse_timed_ratings(lines).drop("rated_at")


def parse_timed_ratings(lines: DataFrame) -> DataFrame:
    """Like ``parse_ratings``, plus a nullable ``rated_at`` parsed from an optional epoch-seconds field."""
    file_key = [name for name in lines.columns if name not in ("line_no", "line")]
    fields = split_raw_fields(F.col("line"), skip_spaces=True)
    positions = F.array(
        *[
            F.array_position("names", name).cast("int")
            for name in RATING_HEADERS.values()
        ]
    )
    timestamp_position = F.nullif(
        F.array_position("names", TIME_HEADER).cast("int"), F.lit(0)
    )
    headers = materialize(
        lines.filter(F.col("line_no") == 1)
        .select(*file_key, F.transform(fields, unquote).alias("names"))
        .select(
            *file_key, positions.alias("places"), timestamp_position.alias("time_place")
        )
        .withColumn("places", F.when(F.array_min("places") > 0, F.col("places")))
    )
    rows = _extract_fields(
        skew_join(_filter_data_lines(lines), headers, file_key, "left").withColumn(
            "fields", evaluate_once(fields)
        ),
        **{name: F.col("places")[index] for index, name in enumerate(RATING_HEADERS)},
    )
    values = {
        "user_id": text.parse_id(F.col("user_id")),
        "movie_id": text.parse_id(F.col("movie_id")),
        "rating": text.parse_double(F.col("rating"), text.DECIMAL_PATTERN),
    }
    error_checks = {
        "bad_header": F.isnull("places"),
        **_structural_error_checks(F.array_max("places")),
        "bad_id": F.isnull("user_id") | F.isnull("movie_id"),
        "bad_number": F.isnull("rating"),
    }
    validated = _validate_records(
        rows, [*lines.columns, "fields", "time_place"], values, error_checks
    )
    rated_at = text.parse_epoch_seconds(get_field(F.col("fields"), F.col("time_place")))
    return validated.withColumn("rated_at", F.when(F.isnull("fault"), rated_at)).drop(
        "fields", "time_place"
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """``movie_id, title, genres``. The texts are verbatim, and null where empty."""
    rows = _extract_fields(_split_csv_fields(lines), movie_id=1, title=2, genres=3)
    values = {
        "movie_id": text.parse_id(F.col("movie_id")),
        "title": text.empty_to_null(F.col("title")),
        "genres": text.empty_to_null(F.col("genres")),
    }
    return _validate_records(
        rows,
        lines.columns,
        values,
        {**_structural_error_checks(3), "bad_id": F.isnull("movie_id")},
    )


def parse_movies_with_genre_lists(lines: DataFrame) -> DataFrame:
    """``movie_id, title, genres`` with the genres as an array, in the file's order."""
    return parse_movies(lines).withColumn(
        "genres", F.when(F.isnull("fault"), text.split_genres(F.col("genres")))
    )


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id, imdb_id`` as numeric ids."""
    rows = _extract_fields(_split_csv_fields(lines), movie_id=1, imdb_id=2)
    values = {name: text.parse_id(F.col(name)) for name in ("movie_id", "imdb_id")}
    error_checks = {
        **_structural_error_checks(2),
        "bad_id": F.isnull("movie_id") | F.isnull("imdb_id"),
    }
    return _validate_records(rows, lines.columns, values, error_checks)


def parse_genome_scores(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id, tag_id, relevance``. The relevance must be finite but is not range-checked."""
    rows = _extract_fields(_split_csv_fields(lines), movie_id=1, tag_id=2, relevance=3)
    values = {
        "movie_id": text.parse_id(F.col("movie_id")),
        "tag_id": text.parse_id(F.col("tag_id")),
        "relevance": text.parse_double(F.col("relevance"), text.SCIENTIFIC_PATTERN),
    }
    error_checks = {
        **_structural_error_checks(3),
        "bad_id": F.isnull("movie_id") | F.isnull("tag_id"),
        "bad_number": F.isnull("relevance") | ~is_finite("relevance"),
    }
    return _validate_records(rows, lines.columns, values, error_checks)


def parse_crew_text(lines: DataFrame) -> DataFrame:
    """Parse ``title_key, directors, writers`` as raw TSV strings, treating quotes as literal characters."""
    values = {
        name: F.get("fields", index)
        for index, name in enumerate(("title_key", "directors", "writers"))
    }
    return _validate_records(
        _split_tsv_fields(lines), lines.columns, values, _structural_error_checks(3)
    )


def parse_crew(lines: DataFrame) -> DataFrame:
    """Parse ``imdb_id, directors, writers``, with the directors and writers as arrays in source order."""
    values = {
        "imdb_id": text.parse_title_key(F.get("fields", 0)),
        "directors": text.split_people(F.get("fields", 1)),
        "writers": text.split_people(F.get("fields", 2)),
    }
    return _validate_records(
        _split_tsv_fields(lines),
        lines.columns,
        values,
        {**_structural_error_checks(3), "bad_id": F.isnull("imdb_id")},
    )


@dataclass(frozen=True)
class FileSpec:
    """An input file's name, target table and parser."""

    file_name: str
    table: str
    parse: Callable[[DataFrame], DataFrame]

    @property
    def quarantine(self) -> str:
        return f"{self.table}_quarantine"


RATINGS = FileSpec("ratings.csv", "ratings", parse_ratings)
MOVIES = FileSpec("movies.csv", "movies", parse_movies_with_genre_lists)
LINKS = FileSpec("links.csv", "links", parse_links)
GENOME_SCORES = FileSpec("genome-scores.csv", "genome_scores", parse_genome_scores)
CREW = FileSpec("crew.tsv", "crew", parse_crew)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def _split_csv_fields(lines: DataFrame) -> DataFrame:
    return _filter_data_lines(lines).withColumn(
        "fields", evaluate_once(split_raw_fields(F.col("line")))
    )


def _split_tsv_fields(lines: DataFrame) -> DataFrame:
    return _filter_data_lines(lines).withColumn(
        "fields", evaluate_once(F.split("line", "\t"))
    )


def _extract_fields(rows: DataFrame, **positions: int | Column) -> DataFrame:
    return rows.withColumns(
        {
            name: get_field(F.col("fields"), position)
            for name, position in positions.items()
        }
    )


def _structural_error_checks(n_fields: int | Column) -> dict[str, Column]:
    return {
        "broken_quotes": F.isnull("fields"),
        "too_few_fields": F.size("fields") < n_fields,
    }


def _validate_records(
    rows: DataFrame,
    passthrough_cols: list[str],
    values: dict[str, Column],
    error_checks: dict[str, Column],
) -> DataFrame:
    """Compute the value columns, set ``fault`` to the first matching error and null out the values of invalid rows."""
    for name, value in values.items():
        rows = rows.withColumn(name, evaluate_once(value))
    validated = rows.withColumn(
        "fault",
        F.coalesce(
            *[F.when(condition, name) for name, condition in error_checks.items()]
        ),
    )
    return validated.select(
        *passthrough_cols,
        "fault",
        *[F.when(F.isnull("fault"), F.col(name)).alias(name) for name in values],
    )
