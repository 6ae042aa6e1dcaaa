"""Column expressions for vectors and sets represented as arrays and maps."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays in double precision."""
    return total(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def unrolled_dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns of known length, unrolled to enable Spark code generation."""

    def build_sum_expr(start: int, end: int) -> str:
        if end - start == 1:
            return f"double({left}[{start}]) * {right}[{start}]"
        return f"({build_sum_expr(start, (start + end) // 2)} + {build_sum_expr((start + end) // 2, end)})"

    return F.expr(build_sum_expr(0, length))


def sparse_dot(left: Column, right: Column) -> Column:
    """Return the dot product of two maps, treating missing keys as zero."""
    products = F.map_zip_with(
        left, right, lambda _, a, b: F.coalesce(a * b, F.lit(0.0))
    )
    return total(F.map_values(products))


def length(values: Column) -> Column:
    """Return the Euclidean (L2) norm of an array."""
    return F.sqrt(
        F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def set_overlap_score(left: Column, right: Column) -> Column:
    """Return the intersection size over the sum of both sizes (0.5 for equal sets), or null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(left) + F.size(right)
    )


def collect_map(key: str, value: str) -> Column:
    """Aggregate a group's rows into a map sorted by key. Expects one row per key."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(key, value))))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector from ascending indices. Parsing JSON is the only built-in way to create one."""
    fields = zip(VectorUDT.sqlType().names, [F.lit(0), F.lit(size), indices, values])
    vector = F.struct(*[value.alias(name) for name, value in fields])
    return F.from_json(
        F.to_json(F.struct(vector.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
