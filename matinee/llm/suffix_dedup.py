"""Exact substring deduplication using suffix sorting based on prefix-free parsing.

1. Parse texts into phrases and shuffle each phrase, with the trailing bytes its substrings cover, to
   its trigger's bucket. Phrases repeated within a batch are marked as duplicates up front and sent once.
2. In each bucket, combine the dictionary order with the parse suffix order, and mark adjacent equal
   substrings as duplicates.
3. Salt hot triggers across several buckets to limit skew, then compare the distinct substrings of
   those buckets by 128-bit fingerprint.
4. Merge the duplicate spans per document and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.arrays import (
    split_by_text_size,
    find_sorted_indices,
    duplicate_mask,
    to_list_array,
    run_bounds,
    run_start_mask,
    hash_integers,
    get_text_buffers,
)
from matinee.llm.frames import (
    checkpoint_table,
    total_bytes,
    use_small_batches,
    text_or_empty,
)
from matinee.llm.parcels import PAYLOAD_SCHEMA, Buckets
from matinee.llm.phrases import PhraseParser
from matinee.runtime.scaling import skew_join

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
SPAN_COLUMNS = ["owner", "text_hash", "start", "end"]

TEXT_BYTES = 2 << 20
PACKING_BATCH_BYTES = 24 << 20

# Hot triggers are detected from a sample. Missing one can cause skew, but never a missed duplicate.
SAMPLED_SHARE = 1 / 32
MIN_HOT_TRIGGER_COUNT = 8
HOT_BUCKET_SHARE = 0.5


def remove_duplicate_substrings(
    docs: DataFrame, *, length: int = 200, trigger_period: int = 100
) -> DataFrame:
    """Remove duplicate ``length``-byte substrings and return ``doc_id, n_bytes, spans, kept`` for every row.

    Texts are compared as UTF-8 bytes. A byte is removed if it is part of a substring that also occurs
    at another position, including in the same text. All occurrences are removed, and substrings never
    cross text boundaries. ``spans`` lists the maximal removed ranges as byte offsets. ``kept`` is
    binary because a removal can split a multi-byte character.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    searched in full. Ids may be null or non-unique; repeated rows count as duplicates of each other.
    Other columns are ignored, and an empty input returns no rows.
    """
    use_small_batches(docs.sparkSession)
    parser = PhraseParser(length, trigger_period)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("owner"),
        F.hash("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )
    phrase_length = min(trigger_period, (length + 2) / 3)
    buckets = Buckets.holding(
        docs.sparkSession, total_bytes(texts) * (1 + length / phrase_length)
    )
    finder = _DuplicateSpanFinder(
        parser, buckets, *_find_hot_triggers(texts, parser, buckets)
    )

    # Partition keys depend on which rows are batched together, so task retries must see the same row order.
    sorted_texts = texts.drop("doc_id").sortWithinPartitions("owner", "text_hash")
    payloads = sorted_texts.mapInArrow(finder.send_phrases, PAYLOAD_SCHEMA)
    payloads = buckets.apply(payloads, finder.sort_suffixes, PAYLOAD_SCHEMA)
    payloads = buckets.apply(payloads, finder.compare_across_salts, PAYLOAD_SCHEMA)
    spans = checkpoint_table(
        buckets.apply(
            payloads,
            _group_spans_by_text,
            f"owner bigint, text_hash int, spans {SPANS_SCHEMA}",
        )
    )
    joined = skew_join(texts, spans, ["owner", "text_hash"], "left")
    return joined.select(
        "doc_id",
        "text",
        F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
    ).mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_SCHEMA}, kept binary",
    )


def _find_hot_triggers(
    texts: DataFrame, parser: PhraseParser, buckets: Buckets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of triggers frequent enough to skew a bucket, and the salt count for each.

    There are at most ``1 / HOT_BUCKET_SHARE`` hot triggers per bucket.
    """

    def extract_trigger_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, TEXT_BYTES):
            data, offsets = get_text_buffers(batch["text"])
            triggers = [
                np.empty(0, np.int64),
                *(
                    starts + trigger_offsets
                    for starts, _, trigger_offsets in parser.parse(data, offsets)
                ),
            ]
            yield pa.record_batch(
                {
                    "hash": parser.trigger_hashes(data, np.concatenate(triggers)).view(
                        np.int64
                    )
                }
            )

    sample = (
        texts.select("text")
        .sample(SAMPLED_SHARE, seed=0)
        .mapInArrow(extract_trigger_hashes, "hash bigint")
    )
    trigger_counts = checkpoint_table(sample.groupBy("hash").count())
    total_count = trigger_counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(
        MIN_HOT_TRIGGER_COUNT, HOT_BUCKET_SHARE * total_count / buckets.n_buckets
    )
    hot_triggers = (
        trigger_counts.filter(F.col("count") > threshold).toArrow().sort_by("hash")
    )
    return hot_triggers["hash"].to_numpy(), np.ceil(
        2 * hot_triggers["count"].to_numpy() / threshold
    ).astype(np.uint64)


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """Executor-side deduplication steps. They exchange spans, where null ``content`` marks a confirmed duplicate."""

    parser: PhraseParser
    buckets: Buckets
    hot_triggers: np.ndarray
    n_salts: np.ndarray

    def send_phrases(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for phrases in self._phrases(batches):
            buffer.append(phrases)
            n_bytes += phrases.nbytes
            if n_bytes >= PACKING_BATCH_BYTES:
                yield from self._route(
                    pa.concat_tables(buffer).combine_chunks()
                ).to_batches()
                buffer, n_bytes = [], 0
        if buffer:
            yield from self._route(
                pa.concat_tables(buffer).combine_chunks()
            ).to_batches()

    def sort_suffixes(self, records: pa.Table) -> pa.Table:
        """Return payloads of a bucket's duplicate spans and its salted triggers' distinct substring fingerprints."""
        data, offsets = get_text_buffers(records["content"].combine_chunks())
        phrases = np.flatnonzero(np.diff(offsets))
        trigger_offsets = records["lead"].to_numpy().astype(np.int64)
        hashes = self.parser.trigger_hashes(
            data, offsets[phrases] + trigger_offsets[phrases]
        )
        _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_salted = self._salt_counts(hashes) > 1
        is_candidate = is_salted | (counts[codes] > 1)
        phrases = phrases[is_candidate]
        is_salted = is_salted[is_candidate]

        length = self.parser.length
        trigger_offsets = trigger_offsets[phrases]
        triggers = offsets[phrases] + trigger_offsets
        n_substrings = np.diff(offsets)[phrases] - length + 1
        is_duplicate, is_first = self.parser.compare_suffixes(
            data, triggers, trigger_offsets, n_substrings
        )
        text_keys = records.select(["owner", "text_hash"]).take(phrases)
        text_positions = records["start"].to_numpy()[phrases] + trigger_offsets

        rows, bounds = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        rows, min_distances, max_distances = rows[0::2], bounds[0::2], bounds[1::2] - 1
        duplicate_spans = _build_span_table(
            text_keys.take(rows),
            text_positions[rows] - max_distances,
            text_positions[rows] - min_distances + length,
        )

        rows, distances = np.nonzero(is_first[is_salted])
        rows, view = np.flatnonzero(is_salted)[rows], memoryview(data)
        fingerprints = [
            xxhash.xxh3_128_digest(view[start : start + length])
            for start in (triggers[rows] - distances).tolist()
        ]
        substrings = _build_span_table(
            text_keys.take(rows),
            text_positions[rows] - distances,
            text_positions[rows] - distances + length,
        )
        substrings = substrings.append_column(
            "content", pa.array(fingerprints, pa.binary())
        )
        fingerprint_payloads = self.buckets.pack(
            substrings, _split_fingerprints(substrings)[0]
        )
        return pa.concat_tables(
            [
                self._send_home(_filter_confirmed_spans(records), duplicate_spans),
                fingerprint_payloads,
            ]
        )

    def compare_across_salts(self, records: pa.Table) -> pa.Table:
        substrings = records.filter(records["content"].is_valid())
        hash_parts = _split_fingerprints(substrings)
        order = np.lexsort(hash_parts)
        return self._send_home(
            _filter_confirmed_spans(records),
            substrings.take(
                order[duplicate_mask(run_start_mask(*hash_parts[:, order]))]
            ),
        )

    def _phrases(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in split_by_text_size(batches, TEXT_BYTES):
            data, offsets = get_text_buffers(batch["text"])
            raw_bytes, text_keys = data.tobytes(), pa.table(
                batch.select(["owner", "text_hash"])
            )
            for starts, n_substrings, trigger_offsets in self.parser.parse(
                data, offsets
            ):
                ends = starts + n_substrings + self.parser.length - 1
                rows = np.searchsorted(offsets, starts, side="right") - 1
                contents = [
                    raw_bytes[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                spans = _build_span_table(
                    text_keys.take(rows), starts - offsets[rows], ends - offsets[rows]
                )
                spans = spans.append_column("content", pa.array(contents, pa.binary()))
                yield spans.append_column(
                    "lead", pa.array(trigger_offsets.astype(np.int16))
                )

    def _route(self, phrases: pa.Table) -> pa.Table:
        """Deduplicate a batch of phrases and return payloads of the distinct phrases and the duplicate spans."""
        contents = phrases["content"].combine_chunks()
        codes = contents.dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        confirmed_spans = _merge_confirmed_spans(
            phrases.select(SPAN_COLUMNS).filter(counts[codes] > 1)
        )
        confirmed_spans = confirmed_spans.append_column(
            "lead", pa.array(np.zeros(len(confirmed_spans), np.int16))
        )

        data, offsets = get_text_buffers(contents)
        hashes = self.parser.trigger_hashes(
            data, offsets[first_indices] + phrases["lead"].to_numpy()[first_indices]
        )
        distinct = phrases.take(first_indices)
        salt_hashes = hash_integers(
            _text_partition_key(distinct)
            + distinct["start"].to_numpy().astype(np.uint64)
        )
        partition_keys = hashes + salt_hashes % self._salt_counts(hashes)
        return pa.concat_tables(
            [
                self.buckets.pack(distinct, partition_keys),
                self.buckets.pack(
                    confirmed_spans, _text_partition_key(confirmed_spans)
                ),
            ]
        )

    def _salt_counts(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.n_salts, np.uint64(1))[
            find_sorted_indices(hashes.view(np.int64), self.hot_triggers)
        ]

    def _send_home(self, *span_tables: pa.Table) -> pa.Table:
        confirmed_spans = _merge_confirmed_spans(
            pa.concat_tables([table.select(SPAN_COLUMNS) for table in span_tables])
        )
        return self.buckets.pack(confirmed_spans, _text_partition_key(confirmed_spans))


def _build_span_table(
    text_keys: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    columns = [
        text_keys["owner"],
        text_keys["text_hash"],
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.table(columns, SPAN_COLUMNS)


def _text_partition_key(spans: pa.Table) -> np.ndarray:
    """Return partition keys that co-locate all spans of the same text."""
    return hash_integers(spans["owner"].to_numpy() ^ spans["text_hash"].to_numpy())


def _split_fingerprints(substrings: pa.Table) -> np.ndarray:
    return (
        get_text_buffers(substrings["content"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(-1, 2)
        .T
    )


def _filter_confirmed_spans(records: pa.Table) -> pa.Table:
    return records.select(SPAN_COLUMNS).filter(records["content"].is_null())


def _merge_confirmed_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans and return them sorted by text and start, with null content."""
    spans = spans.sort_by([(column, "ascending") for column in SPAN_COLUMNS[:3]])
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    group_offsets = (
        np.cumsum(
            run_start_mask(spans["owner"].to_numpy(), spans["text_hash"].to_numpy())
        )
        << 32
    )
    max_ends = np.maximum.accumulate(ends + group_offsets)
    is_run_start = starts + group_offsets > np.append(0, max_ends)[:-1]
    merged = _build_span_table(
        spans.filter(is_run_start),
        starts[is_run_start],
        (max_ends - group_offsets)[np.roll(is_run_start, -1)],
    )
    return merged.append_column("content", pa.nulls(len(merged), pa.binary()))


def _group_spans_by_text(records: pa.Table) -> pa.Table:
    spans = _merge_confirmed_spans(records)
    bounds = run_bounds(spans["owner"].to_numpy(), spans["text_hash"].to_numpy())
    ranges = pa.StructArray.from_arrays(
        [spans["start"].to_numpy(), spans["end"].to_numpy()], ["start", "end"]
    )
    return (
        spans.select(["owner", "text_hash"])
        .take(bounds[:-1])
        .append_column("spans", to_list_array(ranges, bounds))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches, TEXT_BYTES):
        deduplicated_texts = []
        for text, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            gaps = zip(
                [0, *(span["end"] for span in spans)],
                [*(span["start"] for span in spans), len(text)],
            )
            deduplicated_texts.append(b"".join(text[start:end] for start, end in gaps))
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        columns = [
            batch["doc_id"],
            n_bytes,
            batch["spans"],
            pa.array(deduplicated_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
