"""Column expressions for parsing ids, lists and titles from strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format conventions of the movie catalog and the external movie database's crew files.
GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"
PERSON_SEPARATOR = ","
NO_PEOPLE = "\\N"
TITLE_KEY_PREFIX_LENGTH = 2

# Patterns stripped from a lowercased title, in order: the year, a trailing article, a leading article.
TITLE_STRIP_PATTERNS = (r"(?<! ) *+\([0-9]{4}\)\z", r", (the|a|an)\z", r"\A(the|a|an) ")

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint. Return null for any other input."""
    return F.when(is_full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def parse_double(text: Column, pattern: str) -> Column:
    """Parse a string as a double if it fully matches ``pattern``. Return null otherwise."""
    return F.when(is_full_match(text, pattern), text.try_cast("double"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse Unix epoch seconds (up to ten digits) as a UTC ``timestamp_ntz``. Return null for any other input."""
    seconds = F.when(is_full_match(text, "[0-9]{1,10}"), text.try_cast("bigint"))
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def parse_title_key(title_key: Column) -> Column:
    """Extract the numeric external id from a crew title key such as ``tt0000101``. Return null if malformed."""
    return parse_id(F.substr(title_key, F.lit(TITLE_KEY_PREFIX_LENGTH + 1)))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def pieces(text: Column, separator: str) -> Column:
    """Split into non-empty, untrimmed values, preserving order and duplicates. Null yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), re.escape(separator)), ""
    )


def split_genres(genres: Column) -> Column:
    return pieces(genres, GENRE_SEPARATOR)


def nullify_missing_people(field: Column) -> Column:
    """Replace the ``NO_PEOPLE`` sentinel in a crew field with null."""
    return F.when(field != NO_PEOPLE, field)


def split_people(field: Column) -> Column:
    return pieces(nullify_missing_people(field), PERSON_SEPARATOR)


def sorted_set(values: Column) -> Column:
    return F.sort_array(F.array_distinct(values))


def normalize_title(title: Column) -> Column:
    """Normalize a title for matching, so that ``THE VELMO`` matches ``Velmo, The (2002)``.

    Return null if the result is empty. Accents, punctuation and internal spaces remain significant.
    """
    normalized = F.trim(F.lower(title))
    for pattern in TITLE_STRIP_PATTERNS:
        normalized = F.regexp_replace(normalized, pattern, "")
    return F.nullif(normalized, F.lit(""))
