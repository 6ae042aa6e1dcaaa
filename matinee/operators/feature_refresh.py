"""Incremental refresh of the stored feature table from incoming catalogue, link, crew and tag files.

The store holds ``movie_features`` and cleaned copies of its four source tables. A refresh upserts
incoming records into the source tables and rebuilds features only for the affected movies.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import text
from matinee.operators import catalog, ingest
from matinee.runtime.scaling import skew_join, semi_join
from matinee.runtime.scratch import run_concurrently, materialize
from matinee.sources.records import CREW, GENOME_SCORES, LINKS, MOVIES, FileSpec
from matinee.sources.store import Store

# Upsert key columns for each source file type.
RECORD_KEYS = {
    MOVIES: ["movie_id"],
    LINKS: ["movie_id"],
    CREW: ["imdb_id"],
    GENOME_SCORES: ["movie_id", "tag_id"],
}
SET_COLUMNS = ("genres", "directors", "writers")
FEATURE_COLUMNS = (*SET_COLUMNS, "tags")


def initialize_features(
    store: Store,
    movies: DataFrame,
    links: DataFrame,
    crew: DataFrame,
    genome_scores: DataFrame,
) -> None:
    """Write the cleaned source tables and ``movie_features``, and snapshot the latter as ``original_features``."""
    cleaned = {
        MOVIES: catalog.movie_genres(movies),
        LINKS: catalog.parse_link_ids(links),
        CREW: catalog.clean_crew(crew),
        GENOME_SCORES: genome_scores,
    }
    run_concurrently(
        store.spark,
        lambda spec: ingest.start_records(store, _table_name(spec), cleaned[spec]),
        cleaned,
    )
    store.replace("movie_features", _build_features(store))
    store.replace("original_features", store.read("movie_features"))


def refresh_features(store: Store, file_lines: DataFrame) -> None:
    """Merge incoming files, which may arrive in any order. Movies that no longer have all features are deleted."""

    def merge(spec: FileSpec) -> DataFrame:
        parsed = spec.parse(ingest.lines_of(file_lines, spec))
        return ingest.merge_records(store, _table_name(spec), parsed, RECORD_KEYS[spec])

    changes = dict(zip(RECORD_KEYS, run_concurrently(store.spark, merge, RECORD_KEYS)))
    changes[CREW] = semi_join(store.read(_table_name(LINKS)), changes[CREW], "imdb_id")
    affected_ids = reduce(
        lambda left, right: left.union(right),
        [df.select("movie_id") for df in changes.values()],
    )
    affected_ids = materialize(affected_ids.distinct())
    if not affected_ids.isEmpty():
        unchanged = store.read("movie_features").join(
            affected_ids, "movie_id", "left_anti"
        )
        store.replace(
            "movie_features",
            unchanged.unionByName(_build_features(store, affected_ids)),
        )


def diff_features(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``status`` (inserted, removed, updated or unchanged) and new features for each movie in either table."""
    old, new = (
        df.select("movie_id", F.struct(*FEATURE_COLUMNS).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    status = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, "movie_id", "full").select(
        "movie_id", status.alias("status"), "new.*"
    )


def _build_features(store: Store, movie_ids: DataFrame | None = None) -> DataFrame:
    """Build features for all stored movies, or only for ``movie_ids`` if given."""
    genres, links, scores = (
        store.read(_table_name(spec)) for spec in (MOVIES, LINKS, GENOME_SCORES)
    )
    if movie_ids is not None:
        genres, links, scores = (
            skew_join(df, movie_ids, "movie_id", "left_semi")
            for df in (genres, links, scores)
        )
    crews = skew_join(
        links.select("movie_id", "imdb_id"), store.read(_table_name(CREW)), "imdb_id"
    )
    joined = genres.join(crews, "movie_id").join(
        catalog.tag_vectors(scores), "movie_id"
    )
    return joined.select(
        "movie_id",
        *[text.sorted_set(F.col(name)).alias(name) for name in SET_COLUMNS],
        "tags",
    )


def _table_name(spec: FileSpec) -> str:
    return f"feature_{spec.table}"
