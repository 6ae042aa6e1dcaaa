"""Strict parsing of comma-separated lines.

A field must either contain no double quotes or be fully quoted, with embedded quotes doubled. Spark's
CSV reader silently repairs other lines, which can shift values into the wrong column. This module
treats those lines as malformed so that a loader can quarantine them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.text import is_full_match

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_raw_fields(line: Column, *, skip_spaces: bool = False) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the line is malformed.

    ``skip_spaces`` ignores leading spaces before each field.
    """
    spaces_pattern = " *+" if skip_spaces else ""
    field = f",{spaces_pattern}({FIELD_PATTERN})"
    prefixed_line = F.concat(F.lit(","), line)
    use_fast_path = ~line.contains('"')
    if skip_spaces:
        use_fast_path &= ~line.contains(" ")
    return F.when(use_fast_path, F.split(line, ",")).when(
        is_full_match(prefixed_line, f"(?:{field})++"),
        F.regexp_extract_all(prefixed_line, F.lit(field)),
    )


def unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def get_field(fields: Column, position: int | Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if the position is out of range."""
    return unquote(F.try_element_at(fields, F.lit(position)))
