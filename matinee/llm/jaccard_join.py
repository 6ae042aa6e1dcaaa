"""Near-duplicate clustering using an exact Jaccard similarity join on parity sketches.

1. Each text's shingles are XORed into the blocks of a sketch, per size band. By the pigeonhole
   principle, similar texts match on some blocks, so texts with too few shared blocks are pruned.
2. Each remaining text is assigned to the groups of its rarest blocks, enough to cover every match.
3. Groups are compared in tiles of bounded size. The Hamming distance between bit sketches filters out
   most pairs, and the rest are verified against their shingle sets.

Pairs already in the same connected component are never compared, so the cost for a cluster of exact
or near duplicates is linear in its size rather than quadratic.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.arrays import (
    split_by_text_size,
    duplicate_mask,
    run_bounds,
    run_start_mask,
    hash_integers,
)
from matinee.llm.frames import (
    add_bloom_filter_flag,
    document_key,
    checkpoint_table,
    total_bytes,
    use_small_batches,
    exclude_documents,
)
from matinee.llm.parcels import PAYLOAD_SCHEMA, Buckets
from matinee.llm.shingles import SimilaritySettings, parity_sketch
from matinee.operators.graph import connected_components
from matinee.runtime.scaling import skew_join, first_per_group

SHINGLING_BATCH_BYTES = 512 << 10
PACKING_BATCH_BYTES = 8 << 20
BLOCK_BYTES_PER_TEXT_BYTE = 2.5
SKETCH_BITS_PER_SHINGLE = 8
EDGES_PER_BATCH = 10_000

# A tile holds two chunks of a group. A fixed overhead per text also bounds the number of texts per chunk.
CHUNK_BYTES = 4 << 20
EXTRA_BYTES_PER_TEXT = 4 << 10


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labeling each component of similar texts by its smallest id.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms
    a single shingle. Shingles are compared by 64-bit hash. The similarity threshold is inclusive.

    Null or blank texts never match, and long texts are not truncated. A row with a null id never
    matches and has a null component. Rows that share an id get the smallest component id
    among them. Other columns are ignored, and empty input returns no rows.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, SHINGLING_BATCH_BYTES):
            _, offsets = settings.shingle_sets(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": np.diff(offsets)}
            )

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    shingle_counts = docs.mapInArrow(count_shingles, "doc_id bigint, n_shingles bigint")
    components = (
        _find_duplicate_components(docs, settings)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    return skew_join(shingle_counts, components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id per component, preserving all columns. Identical rows are also deduplicated."""
    return exclude_documents(
        docs,
        _find_duplicate_components(docs, settings).filter("doc_id != component_id"),
    )


def _find_duplicate_components(
    docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``doc_id, key, component_id`` for the candidates that remain after sketch pruning."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    candidates = checkpoint_table(_find_shared_blocks(docs, settings))
    texts = checkpoint_table(
        _filter_by_doc_ids(docs, candidates).select(
            "*",
            document_key().alias("key"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    weight = (F.octet_length("text").cast("bigint") + EXTRA_BYTES_PER_TEXT).alias(
        "weight"
    )
    unique_texts = checkpoint_table(
        first_per_group(texts.drop("key"), "digest", ["doc_id"]).select("*", weight)
    )
    members = checkpoint_table(
        _build_candidate_groups(
            skew_join(
                candidates, unique_texts.select("doc_id", "weight").distinct(), "doc_id"
            )
        )
    )

    initial_edges = _verify_candidate_edges(
        _build_adjacent_chunk_tiles(members), unique_texts, settings
    )
    initial_components = checkpoint_table(
        _assign_component_ids(unique_texts.select("doc_id"), initial_edges)
    )
    remaining_edges = _verify_candidate_edges(
        _build_remaining_pair_tiles(skew_join(members, initial_components, "doc_id")),
        unique_texts,
        settings,
    )
    merged_components = _assign_component_ids(
        initial_components.select("component_id"), remaining_edges
    ).toDF("crowd", "component_id")
    labeled_digests = unique_texts.select("doc_id", "digest").join(
        initial_components.toDF("doc_id", "crowd"), "doc_id"
    )
    components_by_digest = skew_join(
        labeled_digests, merged_components, "crowd"
    ).select("digest", "component_id")
    return skew_join(texts, components_by_digest, "digest").select(
        "doc_id", "key", "component_id"
    )


def _filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep documents whose id is in ``doc_ids``. A Bloom filter drops most others before any text is shuffled."""
    prefiltered = (
        add_bloom_filter_flag(docs, doc_ids, ["doc_id"], "likely")
        .filter("likely")
        .drop("likely")
    )
    # Use an inner join, since Spark would push a semi-join below the Bloom filter.
    return skew_join(prefiltered, doc_ids.select("doc_id").distinct(), "doc_id")


def _find_shared_blocks(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``doc_id, band, n_needed, keys`` for each sketch with enough shared blocks to be a match candidate."""
    use_small_batches(docs.sparkSession)
    buckets = Buckets.holding(
        docs.sparkSession, BLOCK_BYTES_PER_TEXT_BYTE * total_bytes(docs)
    )

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, PACKING_BATCH_BYTES):
            block_tables = [
                _build_sketch_blocks(sub_batch, settings)
                for sub_batch in split_by_text_size([batch], SHINGLING_BATCH_BYTES)
            ]
            yield from buckets.pack(
                *_route_by_key(pa.concat_tables(block_tables))
            ).to_batches()

    # Routing depends on which rows are batched together, so sort to keep task retries deterministic.
    payloads_by_key = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        sketch_texts, PAYLOAD_SCHEMA
    )
    payloads_by_doc = buckets.apply(
        payloads_by_key, partial(_route_shared_blocks, buckets), PAYLOAD_SCHEMA
    )
    return buckets.apply(
        payloads_by_doc,
        _collect_sketches,
        "doc_id bigint, band tinyint, n_needed int, keys array<bigint>",
    )


def _build_sketch_blocks(
    batch: pa.RecordBatch, settings: SimilaritySettings
) -> pa.Table:
    blocks = settings.block_keys(*settings.shingle_sets(batch["text"]))
    return blocks.set_column(0, "doc_id", batch["doc_id"].take(blocks["row"]))


def _find_repeated_keys(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows with duplicate keys, sorted by ``(key, doc_id)``, and a mask of each pair's first row."""
    keys = blocks["key"].to_numpy()
    doc_ids = blocks["doc_id"].to_numpy()
    indices = np.argsort(keys)
    indices = indices[duplicate_mask(run_start_mask(keys[indices]))]
    indices = indices[np.lexsort((doc_ids[indices], keys[indices]))]
    return indices, run_start_mask(keys[indices], doc_ids[indices])


def _route_by_key(blocks: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the blocks and their routing hashes. A key's unsalted bucket gets at most three documents per batch.

    Two documents are enough to detect a shared key, so the overflow goes to a single salted bucket.
    """
    keys = blocks["key"].to_numpy()
    indices, is_new_document = _find_repeated_keys(blocks)
    bounds = run_bounds(keys[indices])
    first_idx = np.repeat(bounds[:-1], np.diff(bounds))
    last_idx = np.repeat(bounds[1:] - 1, np.diff(bounds))
    doc_ranks = np.cumsum(is_new_document)
    is_overflow = (doc_ranks - doc_ranks[first_idx] >= 2) & (
        doc_ranks[last_idx] - doc_ranks[first_idx] >= 3
    )
    routing_hashes = hash_integers(keys)
    routing_hashes[indices[is_overflow]] += hash_integers(
        blocks["doc_id"].to_numpy()[indices[last_idx[is_overflow]]]
    )
    return blocks, routing_hashes


def _route_shared_blocks(buckets: Buckets, blocks: pa.Table) -> pa.Table:
    """Pack the blocks whose key occurs in two or more documents into payloads bucketed by ``doc_id``."""
    keys = blocks["key"].to_numpy()
    doc_ids = blocks["doc_id"].to_numpy()
    indices, is_new_document = _find_repeated_keys(blocks)
    bounds = run_bounds(keys[indices])
    is_shared = np.repeat(
        doc_ids[indices[bounds[:-1]]] != doc_ids[indices[bounds[1:] - 1]],
        np.diff(bounds),
    )
    is_new = is_new_document | run_start_mask(blocks["n_needed"].to_numpy()[indices])
    indices = np.sort(indices[is_shared & is_new])
    return buckets.pack(blocks.take(indices), hash_integers(doc_ids[indices]))


def _collect_sketches(blocks: pa.Table) -> pa.Table:
    sketch_cols = ["doc_id", "band", "n_needed"]
    grouped = blocks.group_by(sketch_cols, use_threads=False).aggregate(
        [("key", "distinct")]
    )
    keys = grouped["key_distinct"].combine_chunks()
    has_enough_keys = keys.value_lengths().to_numpy() >= grouped["n_needed"].to_numpy()
    return (
        grouped.select(sketch_cols).append_column("keys", keys).filter(has_enough_keys)
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``group, doc_id, weight`` such that any two similar documents share a group.

    Uses prefix filtering: the rarest key shared by two similar sketches cannot be among the
    ``n_needed - 1`` most frequent keys of either. Keys with the same minimum ``doc_id`` form one group,
    so that a pair sharing hundreds of keys is compared once.
    """
    blocks = sketches.withColumn("key", F.explode("keys")).drop("keys")
    key_counts = blocks.groupBy("key").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("group")
    )
    frequency_window = Window.partitionBy(
        "doc_id", "band", "n_needed", "weight"
    ).orderBy(F.desc("n_holders"), "key")
    shared_blocks = skew_join(blocks, key_counts.filter("n_holders > 1"), "key")
    ranked = shared_blocks.withColumn("rank", F.row_number().over(frequency_window))
    return (
        ranked.filter("rank >= n_needed").select("group", "doc_id", "weight").distinct()
    )


def _build_adjacent_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for a linear-cost first pass: use each document's largest group and pair each chunk with its two neighbors."""
    n_chunks = F.ceil(F.sum("weight") / CHUNK_BYTES).alias("n_chunks")
    groups = members.groupBy("group").agg(F.count("*").alias("n_members"), n_chunks)
    largest_groups = (
        skew_join(members, groups.filter("n_members > 1"), "group")
        .groupBy("doc_id")
        .agg(F.max(F.struct("n_members", "group", "n_chunks")).alias("largest"))
        .select("doc_id", "largest.*")
    )
    chunk = F.pmod(F.xxhash64("doc_id"), "n_chunks")
    assignments = largest_groups.withColumn(
        "place",
        F.explode(F.array_distinct(F.array(chunk, (chunk + 1) % F.col("n_chunks")))),
    )
    return assignments.select(
        F.xxhash64("group", "place").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("component_id"),
    )


def _build_remaining_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a group, except pairs within the group's largest component."""
    component_weights = members.groupBy("group", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "component_id"))["component_id"].alias(
            "main_component"
        ),
        F.ceil((F.sum("weight") - F.max("weight")) / CHUNK_BYTES).alias("n_loose"),
        F.ceil(F.max("weight") / CHUNK_BYTES).alias("n_settled"),
    )
    n_other_chunks = F.col("n_loose")
    n_main_chunks = F.col("n_settled")
    is_outside_main = F.col("component_id") != F.col("main_component")
    doc_hash = F.xxhash64("doc_id")
    chunk = F.when(is_outside_main, F.pmod(doc_hash, n_other_chunks)).otherwise(
        n_other_chunks + F.pmod(doc_hash, n_main_chunks)
    )
    n_paired_chunks = F.when(is_outside_main, n_other_chunks + n_main_chunks).otherwise(
        n_other_chunks
    )
    paired_chunk = F.explode(
        F.array_remove(F.sequence(F.lit(0), n_paired_chunks - 1), chunk)
    )
    assignments = skew_join(
        members, groups.filter(n_other_chunks > 0), "group"
    ).withColumn("partner", paired_chunk)
    tile = F.xxhash64("group", F.least(chunk, "partner"), F.greatest(chunk, "partner"))
    return assignments.select(tile.alias("tile"), "doc_id", "component_id")


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return edges ``a, b`` from each component to the smallest component id reachable through similar texts in a tile."""
    threshold = settings.ratio

    def read_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in split_by_text_size(batches, SHINGLING_BATCH_BYTES):
            shingles, offsets = settings.shingle_sets(batch["text"])
            shingle_sets = np.split(shingles, offsets[1:-1])
            yield from zip(
                batch["tile"].to_pylist(),
                batch["component_id"].to_pylist(),
                shingle_sets,
            )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            zip(*members)
            for _, members in groupby(read_members(batches), itemgetter(0))
        )
        edges = (
            edge
            for _, components, shingle_sets in tiles
            for edge in _find_spanning_edges(
                np.array(components), shingle_sets, threshold
            )
        )
        for edge_batch in batched(edges, EDGES_PER_BATCH):
            yield pa.record_batch(list(np.array(edge_batch).T), ["a", "b"])

    tile_texts = (
        skew_join(tiles, texts.select("doc_id", "text"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tile_texts.mapInArrow(find_tile_edges, "a bigint, b bigint")


def _find_spanning_edges(
    components: np.ndarray, shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> set[tuple[int, int]]:
    def meets_threshold(total_size: np.ndarray, n_different: np.ndarray) -> np.ndarray:
        return threshold.denominator * (
            total_size - n_different
        ) >= threshold.numerator * (total_size + n_different)

    initial_components = components.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    n_words = int(sizes.mean()) * SKETCH_BITS_PER_SHINGLE // 64 + 1
    sketches = np.array([parity_sketch(shingles, n_words) for shingles in shingle_sets])
    for i in range(len(shingle_sets) - 1):
        candidates = i + np.flatnonzero(components[i:] != components[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[meets_threshold(sizes[i] + sizes[candidates], distances)]:
            if components[j] == components[i]:
                continue
            if meets_threshold(
                sizes[i] + sizes[j],
                len(np.setxor1d(shingle_sets[i], shingle_sets[j], assume_unique=True)),
            ):
                smaller_id, larger_id = sorted(components[[i, j]])
                components[components == larger_id] = smaller_id
    return set(
        zip(
            initial_components[initial_components != components],
            components[initial_components != components],
        )
    )


def _assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for each distinct value in the single-column DataFrame ``nodes``."""
    labeled = connected_components(nodes.toDF("node").distinct(), links)
    component_ids = labeled.groupBy("level", "label").agg(
        F.min("node").alias("component_id")
    )
    return skew_join(labeled, component_ids, ["level", "label"]).selectExpr(
        "node AS doc_id", "component_id"
    )
