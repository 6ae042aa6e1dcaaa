"""Related movies and connected components in graphs that link movies by shared likes or crew members."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.matrices import factorize_ids
from matinee.operators import overlap
from matinee.operators.catalog import ROLES, explode_crew
from matinee.operators.ratings import distinct_liked_pairs
from matinee.runtime.scaling import skew_join, compute_task_count
from matinee.runtime.scratch import materialize

MIN_EDGES_PER_TASK = 20_000
MAX_EDGES_PER_TASK = 4_000_000

# Filmographies overlap little, so nearly every entry in a tile adds a distinct profile.
CREW_LIMITS = overlap.Limits(entries_per_tile=2_000_000)


def co_liked_movies(ratings: DataFrame, n: int) -> DataFrame:
    """Return each movie's top n related movies by cosine similarity of the sets of users who liked them.

    Output columns: ``movie_id, rank, related_id, n_shared, score``.
    """
    memberships = distinct_liked_pairs(ratings).selectExpr(
        "movie_id AS item_id", "0 AS facet", "user_id AS token"
    )
    return _as_related_movies(overlap.top_overlaps(memberships, overlap.cosine, n))


def crew_related_movies(crews: DataFrame, n: int) -> DataFrame:
    """Return each movie's top n related movies by the sum of director and writer Jaccard similarity.

    Output columns: ``movie_id, rank, related_id, score``.
    """
    facet = F.array_position(F.lit(list(ROLES)), F.col("role")).cast("int") - 1
    memberships = (
        explode_crew(crews)
        .select("movie_id", facet, "person")
        .toDF("item_id", "facet", "token")
    )
    related = overlap.top_overlaps(
        memberships, overlap.jaccard, n, n_facets=len(ROLES), limits=CREW_LIMITS
    )
    return _as_related_movies(related).drop("n_shared")


def crew_components(crews: DataFrame) -> DataFrame:
    """Find the connected components of movies linked by shared crew members.

    A component is identified by its lowest movie id. Linking each movie to the lowest movie id of each
    of its crew members gives the same components as linking all pairs, with only one edge per credit.

    Output columns: ``movie_id, component_id, component_size``.
    """
    crews = materialize(crews)
    credits = explode_crew(crews).select("person", "movie_id")
    first_movies = credits.groupBy("person").agg(F.min("movie_id").alias("first_movie"))
    edges = skew_join(credits, first_movies, "person").selectExpr(
        "movie_id AS a", "first_movie AS b"
    )
    labelled = connected_components(crews.selectExpr("movie_id AS node"), edges)
    components = labelled.groupBy("level", "label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(labelled, components, ["level", "label"]).selectExpr(
        "node AS movie_id", "component_id", "component_size"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``level, label`` pair that identifies its connected component under edges ``a, b``.

    The graph is contracted until no edges remain. At each level the nodes get new random priorities,
    every task finds the components of its own partition, and each node maps to the node with the lowest
    priority value that it was merged with. This removes a constant fraction of the nodes, so even long
    chains need few levels. The first level uses node ids as priorities instead, which contracts a star
    centered on its lowest id in a single pass.
    """
    levels = []
    edges = materialize(_normalize_edges(edges))
    while n_edges := edges.count():
        priorities = {
            f"priority_{endpoint}": (
                F.xxhash64(F.lit(len(levels)), endpoint) if levels else F.col(endpoint)
            )
            for endpoint in "ab"
        }
        n_tasks = compute_task_count(
            edges.sparkSession,
            n_edges,
            least_each=MIN_EDGES_PER_TASK,
            most_each=MAX_EDGES_PER_TASK,
        )
        node_labels = materialize(
            edges.repartitionByRange(n_tasks, "a", "b")
            .withColumns(priorities)
            .mapInArrow(_merge_locally, "node bigint, label bigint, priority bigint")
            .groupBy("node")
            .agg(F.min_by("label", "priority").alias("label"))
        )
        levels.append(node_labels)
        for endpoint in "ab":
            edges = (
                skew_join(edges, node_labels.toDF(endpoint, "label"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = materialize(_normalize_edges(edges))

    # Propagate labels back from the smallest graph. A label with no match in the next level is final.
    label_mappings = [nodes.select("node", F.col("node").alias("label")), *levels]
    labelled = label_mappings.pop().withColumn("level", F.lit(len(label_mappings)))
    while label_mappings:
        joined = skew_join(
            label_mappings.pop(),
            labelled.toDF("label", "final_label", "final_level"),
            "label",
            "left",
        )
        labelled = joined.select(
            "node",
            F.coalesce("final_label", "label").alias("label"),
            F.coalesce("final_level", F.lit(len(label_mappings))).alias("level"),
        )
    return materialize(labelled)


def _as_related_movies(overlaps: DataFrame) -> DataFrame:
    return overlaps.withColumnsRenamed(
        {"item_id": "movie_id", "other_id": "related_id"}
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, mapping each node to the connected node of lowest priority value."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    nodes = pa.concat_arrays([edges["a"], edges["b"]])
    priorities = pa.concat_arrays([edges["priority_a"], edges["priority_b"]])
    codes, unique_indices = factorize_ids(priorities)
    endpoints = codes.reshape(2, -1)
    roots = np.arange(len(unique_indices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    columns = [
        nodes.take(unique_indices),
        nodes.take(unique_indices[roots]),
        priorities.take(unique_indices[roots]),
    ]
    yield pa.record_batch(columns, ["node", "label", "priority"])
