"""Numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are floating-point error: ten ratings of 4.7 average to 4.700000000000001.
TOLERANCE = 1e-9

# Scores that are equal to this many decimal places rank as ties.
SCORE_DECIMALS = 9

DEFAULT_SEED = 42


def is_finite(col_name: str) -> Column:
    """Test that a value is neither NaN nor infinite, using a range check to allow Parquet predicate pushdown."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def finite_or_zero(col_name: str) -> Column:
    return F.when(is_finite(col_name), F.col(col_name)).otherwise(0.0)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly zero."""
    return F.when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def round_score(col_name: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a score to ranking precision, avoiding the decimal arithmetic of ``F.round``."""
    scale = 10.0**decimals
    return F.rint(F.col(col_name) * scale) / scale


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def deterministic_uniform(seed: int, *keys: str | Column) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is independent of task retries and row order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
