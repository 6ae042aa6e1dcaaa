"""Cross-fitted ridge regression: every row is predicted by a model that was not trained on its targets.

Each fold's training rows are hash-partitioned into shards of bounded size. A task fits one shard on all
of its features and targets, and the coefficients are averaged across shards, weighted by the feature's
variation in each. They are stored in a DataFrame, so there may be any number of features and targets.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.matrices import Vectors
from matinee.functions.numbers import TOLERANCE, hash_bucket
from matinee.functions.vectors import collect_map
from matinee.operators import search
from matinee.runtime.scaling import skew_join, group_by_tile
from matinee.runtime.scratch import materialize

N_FOLDS = 5
ROWS_PER_SHARD = 2_000
FEATURES_PER_BATCH = 2_048

# Name of the intercept feature, which is 1 in every row.
INTERCEPT_KEY = ""

# Candidate ridge penalties, for features scaled to unit norm.
RIDGE_PENALTIES = np.logspace(-5, 2, 22)

WEIGHTED_SUM = search.ScoreTerm("features", "dot")


def predict_out_of_fold(rows: DataFrame, key: str) -> DataFrame:
    """Add ``target``, the name of the target with the highest out-of-fold estimate, and that ``estimate``.

    ``features`` and ``targets`` are maps from name to value, with missing keys treated as 0. Rows with
    empty ``targets`` are excluded from training and scored by a model fit on all labelled rows. Where there
    is no training data, both new columns are null. ``rows`` is read several times.
    """
    rows_with_fold = rows.withColumn(
        "fold",
        F.when(F.size("targets") > 0, hash_bucket(N_FOLDS, key)).otherwise(N_FOLDS),
    )
    models = materialize(
        _fit_folds(rows_with_fold.filter(F.col("fold") < N_FOLDS), key).withColumn(
            "item_id", F.xxhash64("target")
        )
    )

    n_blocks = search.compute_block_count(rows, [WEIGHTED_SUM], search.QUERIES_PER_TILE)
    first_block = F.col("fold") * n_blocks
    queries = rows_with_fold.select(
        F.col(key).alias("query_id"),
        F.map_concat("features", F.create_map(F.lit(INTERCEPT_KEY), F.lit(1.0))).alias(
            "features"
        ),
        (first_block + hash_bucket(n_blocks, "fold", key)).alias("block"),
    )
    estimates = search.score_blocks(
        queries,
        models.withColumn(
            "block", F.explode(F.sequence(first_block, first_block + (n_blocks - 1)))
        ),
        None,
        [WEIGHTED_SUM],
        1,
        query_blocks=(N_FOLDS + 1) * n_blocks,
        item_blocks=search.compute_block_count(
            models.filter(F.col("fold") == N_FOLDS),
            [WEIGHTED_SUM],
            search.ITEMS_PER_TILE,
        ),
    )
    top_targets = skew_join(
        search.rank_matches(estimates, 1),
        models.select("item_id", "target").distinct(),
        "item_id",
    )
    return rows.join(
        top_targets.select(
            F.col("query_id").alias(key), "target", F.col("score").alias("estimate")
        ),
        key,
        "left",
    )


def _fit_folds(labelled: DataFrame, key: str) -> DataFrame:
    """Fit a map of feature weights for each fold and target, training on the rows outside the fold.

    Output columns: ``fold, target, features``.
    """
    n_shards = max(1, ceil(labelled.count() / ROWS_PER_SHARD))
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(N_FOLDS)), F.col("fold"))
    ).alias("fold")
    tiles = labelled.select(key, "features", "targets", other_folds).withColumn(
        "tile", F.col("fold") * n_shards + hash_bucket(n_shards, "fold", key)
    )
    schema = "fold int, feature string, variation double, weights map<string, double>"
    shard_weights = materialize(
        group_by_tile(tiles, (N_FOLDS + 1) * n_shards).applyInArrow(_fit_shard, schema)
    )
    totals = shard_weights.groupBy("fold", "feature").agg(
        F.sum("variation").alias("total")
    )
    return (
        skew_join(shard_weights, totals, ["fold", "feature"])
        .select(
            "fold",
            "feature",
            "variation",
            "total",
            F.explode("weights").alias("target", "weight"),
        )
        .groupBy("fold", "target", "feature")
        .agg(
            F.sum(F.col("variation") / F.col("total") * F.col("weight")).alias("weight")
        )
        .groupBy("fold", "target")
        .agg(collect_map("feature", "weight").alias("features"))
    )


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit one shard, returning a row of per-target weights for each non-constant feature and the intercept."""
    features = Vectors(shard["features"])
    targets = Vectors(shard["targets"])
    feature_names = pc.unique(features.keys)
    target_names = pc.unique(targets.keys)
    feature_batches = [
        feature_names[start : start + FEATURES_PER_BATCH]
        for start in range(0, len(feature_names), FEATURES_PER_BATCH)
    ]
    target_matrix = targets.dense(target_names)
    intercepts = target_matrix.mean(axis=0)

    # Both branches find the eigenvectors of the Gram matrix; decompose whichever matrix is smaller.
    if 2 * len(feature_names) < len(shard):
        eigenvectors, eigenvalues, _ = np.linalg.svd(
            _standardize_features(features, feature_names)[0], full_matrices=False
        )
        eigenvalues = eigenvalues**2
    else:
        gram_matrix = np.zeros((len(shard), len(shard)))
        for inputs, _, _ in (
            _standardize_features(features, batch) for batch in feature_batches
        ):
            gram_matrix += inputs @ inputs.T
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    dual_coefs = _solve_ridge(
        eigenvectors, eigenvalues.clip(0), target_matrix - intercepts
    )

    weights, variations = [], []
    for inputs, means, norms in (
        _standardize_features(features, batch) for batch in feature_batches
    ):
        weights.append(inputs.T @ dual_coefs / norms[:, None])
        variations.append(norms**2)
        intercepts = intercepts - means @ weights[-1]
    weights = np.vstack([*weights, intercepts])
    variations = np.concatenate([*variations, [len(shard)]], dtype=float)
    offsets = np.arange(len(weights) + 1) * len(target_names)
    target_indices = np.indices(weights.shape)[1]
    output_columns = {
        "fold": pa.repeat(shard["fold"][0], len(weights)),
        "feature": pa.concat_arrays([feature_names, pa.array([INTERCEPT_KEY])]),
        "variation": variations,
        "weights": pa.MapArray.from_arrays(
            offsets, target_names.take(target_indices.ravel()), weights.ravel()
        ),
    }
    return pa.table(output_columns).filter(np.isfinite(variations))


def _standardize_features(
    features: Vectors, feature_names: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features centered and scaled to unit norm, plus their means and norms. Constant features become 0."""
    inputs = features.dense(feature_names)
    means = inputs.mean(axis=0)
    norms = np.linalg.norm(inputs - means, axis=0)
    norms[norms <= TOLERANCE * np.abs(means)] = np.inf
    return (inputs - means) / norms, means, norms


def _solve_ridge(
    eigenvectors: np.ndarray, eigenvalues: np.ndarray, answers: np.ndarray
) -> np.ndarray:
    """Return the per-row dual coefficients, choosing the ridge penalty by generalized cross-validation (GCV)."""
    projections = eigenvectors.T @ answers
    squared_norms = (projections**2).sum(axis=1)
    orthogonal_sse = max(0.0, (answers**2).sum() - squared_norms.sum())

    def compute_gcv_error(penalty: float) -> float:
        sse = orthogonal_sse + squared_norms @ (penalty / (eigenvalues + penalty)) ** 2
        residual_dof = len(answers) - 1 - (eigenvalues / (eigenvalues + penalty)).sum()
        return sse / residual_dof**2 if residual_dof > 0.5 else np.inf

    return eigenvectors @ (
        projections
        / (eigenvalues + min(RIDGE_PENALTIES[::-1], key=compute_gcv_error))[:, None]
    )
