"""Prevent an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark won't inline it into downstream filters or lambdas."""
    return F.explode_outer(F.array(value))
