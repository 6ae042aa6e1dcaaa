"""Schema inference for CSV files whose columns are not known in advance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions import text
from matinee.functions.delimited import get_field, split_raw_fields, unquote
from matinee.functions.once import evaluate_once
from matinee.sources.lines import read_lines

# From narrowest to widest. A column gets the narrowest type that holds all of its values.
TYPES = ("int", "bigint", "double", "string")

MAX_COLUMNS = 20_480


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return ``column_no`` (1-based), ``column_name``, ``data_type`` and ``n_values`` per file and header field.

    A file is identified by the columns other than ``line_no`` and ``line``. All values are scanned, with no
    sampling. Empty and malformed lines are skipped, and a file without a valid header produces no rows.
    """
    file_key = [name for name in lines.columns if name not in ("line_no", "line")]
    return _profile_columns(lines, file_key).select(
        *file_key,
        "column_no",
        "column_name",
        _type_name(F.col("width")).alias("data_type"),
        "n_values",
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more CSV files with the same header, inferring the schema and dropping malformed rows."""
    lines = read_lines(spark, path)
    columns = (
        _profile_columns(lines, ["file_path"])
        .groupBy("column_no", "column_name")
        .agg(_type_name(F.max("width")))
        .orderBy("column_no")
        .take(MAX_COLUMNS + 1)
    )
    if not 0 < len(columns) <= MAX_COLUMNS:
        raise ValueError(f"{path} needs a header of 1 to {MAX_COLUMNS} fields")
    if columns[-1].column_no != len(columns):
        raise ValueError(f"the files in {path} have different headers")
    fields = F.col("fields")
    return (
        _split_fields(lines)
        .filter((F.col("line_no") > 1) & fields.isNotNull())
        .select(
            *[
                text.empty_to_null(get_field(fields, pos)).cast(dtype).alias(name)
                for pos, name, dtype in columns
            ]
        )
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    fields = evaluate_once(split_raw_fields(F.col("line"), skip_spaces=True))
    return lines.filter(F.col("line") != "").withColumn("fields", fields)


def _profile_columns(lines: DataFrame, file_key: list[str]) -> DataFrame:
    """Return each header field with its non-empty value count and ``width``, an index into ``TYPES``."""
    cells = (
        _split_fields(lines)
        .select(*file_key, "line_no", F.posexplode_outer("fields"))
        .select(
            *file_key,
            "line_no",
            (F.col("pos") + 1).alias("column_no"),
            unquote(F.col("col")).alias("value"),
        )
    )
    value = F.col("value")
    header_cells = cells.filter((F.col("line_no") == 1) & value.isNotNull())
    column_stats = (
        cells.filter((F.col("line_no") > 1) & (value != ""))
        .groupBy(*file_key, "column_no")
        .agg(
            F.max(_infer_type_index(value)).alias("width"),
            F.count("*").alias("n_values"),
        )
    )
    return (
        header_cells.select(*file_key, "column_no", value.alias("column_name"))
        .join(column_stats, [*file_key, "column_no"], "left")
        .fillna(0, "n_values")
    )


def _infer_type_index(value: Column) -> Column:
    int_value = F.when(
        text.is_full_match(value, text.INTEGER_PATTERN), value.try_cast("bigint")
    )
    return (
        F.when(int_value.between(-(2**31), 2**31 - 1), TYPES.index("int"))
        .when(int_value.isNotNull(), TYPES.index("bigint"))
        .when(text.is_full_match(value, text.SCIENTIFIC_PATTERN), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )


def _type_name(type_index: Column) -> Column:
    return F.coalesce(F.get(F.lit(list(TYPES)), type_index), F.lit("string"))
