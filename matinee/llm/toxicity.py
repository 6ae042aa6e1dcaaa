"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and Bigrams" (2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.once import evaluate_once
from matinee.functions.vectors import sparse_vector
from matinee.llm.arrays import (
    GOLDEN_GAMMA,
    split_by_text_size,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    hash_integers,
    get_text_buffers,
)
from matinee.llm.frames import checkpoint_table, use_small_batches, valid_utf8_text
from matinee.llm.parcels import PAYLOAD_SCHEMA, Buckets
from matinee.runtime.scaling import semi_join

THRESHOLD = 0.7

HASHING_BATCH_BYTES = 256 << 10
COUNTING_BATCH_BYTES = 2 << 20
COUNT_BYTES_PER_TEXT_BYTE = 10
SLOT_BITS = 20


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    The model is fitted on at most ``examples_per_label`` documents per class. Its features are the
    top ``most_features`` n-grams whose association with toxicity has a G statistic of at least
    ``least_evidence``. Classes are weighted equally in the log loss, and ``penalty`` is the L2
    regularization strength. The fitted weights are then shrunk by ``interpolation`` toward their mean
    magnitude, i.e. toward naive Bayes, so that an insult only seen with others also counts on its own.
    """

    gram_lengths: tuple[int, ...] = (4, 5, 6)
    examples_per_label: int = 10_000
    least_evidence: float = 12.0
    most_features: int = 20_000
    smoothing: float = 0.5
    penalty: float = 1.0
    interpolation: float = 0.25
    iterations: int = 40
    seed: int = 42


@dataclass(frozen=True)
class NgramVocabulary:
    """Hashed character n-grams, each mapping to a distinct slot of the lookup table."""

    hashes: np.ndarray
    lengths: tuple[int, ...]

    def find_in(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the sorted vocabulary indices of the n-grams in each text, one batch of texts at a time."""
        lookup_table = np.zeros(1 << SLOT_BITS, np.min_scalar_type(len(self.hashes)))
        lookup_table[_hash_to_slots(self.hashes)] = np.arange(len(self.hashes))
        for batch in split_by_text_size(
            [pa.record_batch({"text": texts})], HASHING_BATCH_BYTES
        ):
            code_points, offsets = _to_code_points(batch["text"])
            row_keys = np.arange(len(batch) + 1) << 32
            char_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))
            matches = []
            for length, hashes in _hash_ngrams(code_points, self.lengths):
                indices = lookup_table.take(_hash_to_slots(hashes))
                starts = np.flatnonzero(self.hashes.take(indices) == hashes)
                starts = starts[
                    char_row_keys[starts] == char_row_keys[starts + length - 1]
                ]
                matches.append(char_row_keys[starts] | indices[starts])
            unique_matches = _deduplicate_sorted(np.concatenate(matches))
            yield to_list_array(
                unique_matches.astype(np.int32),
                np.searchsorted(unique_matches, row_keys),
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary n-gram features. The intercept is the log odds of a text with no known n-grams."""

    grams: NgramVocabulary
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic. No other column is used.

        Scoring is case-insensitive and uses the full text. A null or empty text is scored by the intercept alone.
        """
        if not len(self.weights):
            return F.lit(1 / (1 + exp(-self.intercept)))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            weight_sums = [
                np.bincount(
                    indices.value_parent_indices(),
                    self.weights[indices.values],
                    minlength=len(indices),
                )
                for indices in self.grams.find_in(texts)
            ]
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0, -self.intercept - np.concatenate([[], *weight_sums])
                    )
                )
            )

        return toxicity(valid_utf8_text())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving duplicates and all columns."""
        return docs.filter(self.score() < threshold)


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in the ``doc_id, toxic`` table.

    Null ids, other label values and labels with no matching document are ignored. Examples are
    deduplicated by text, and a text is toxic if any of its labels is 1. Other columns are ignored.
    If no n-grams are selected, e.g. with an empty table or a single class, every text scores the
    smoothed fraction of toxic labels.
    """
    use_small_batches(docs.sparkSession)
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    doc_labels = checkpoint_table(semi_join(doc_labels, docs, "doc_id"))
    sample_order = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"]
    max_examples = settings.examples_per_label
    clean, toxic = (
        doc_labels.filter(f"label = {label}").orderBy(*sample_order).limit(max_examples)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    examples = checkpoint_table(
        sampled.groupBy(valid_utf8_text().alias("text")).agg(
            F.max("label").alias("label")
        )
    )
    totals = examples.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)", "sum(octet_length(text))"
    )
    n_clean, n_toxic, n_bytes = totals.first()
    n_examples = np.array([n_clean, n_toxic])

    counts = _select_ngrams(examples, n_examples, n_bytes or 0, settings)
    vocabulary = NgramVocabulary(
        counts["gram"].to_numpy().view(np.uint64), settings.gram_lengths
    )
    if not len(counts):
        return ToxicityModel(
            vocabulary, np.empty(0), log((n_toxic + 1) / (n_clean + 1))
        )

    frequencies = [
        counts[name].to_numpy() / n_examples[label]
        for label, name in enumerate(["n_clean", "n_toxic"])
    ]
    smoothing = settings.smoothing / n_examples.sum()
    log_ratios = np.log((frequencies[1] + smoothing) / (frequencies[0] + smoothing))
    class_weight = F.when(F.col("label") == 1, n_clean / n_toxic).otherwise(1.0)
    lr_model = LogisticRegression(
        regParam=settings.penalty / (2 * n_clean),
        maxIter=settings.iterations,
        standardization=False,
        weightCol="weight",
    ).fit(
        _feature_vectors(examples, vocabulary, log_ratios).withColumn(
            "weight", class_weight
        )
    )
    coefficients = lr_model.coefficients.toArray()
    weights = coefficients + settings.interpolation * (
        np.abs(coefficients).mean() - coefficients
    )
    return ToxicityModel(vocabulary, weights * log_ratios, lr_model.intercept)


def _select_ngrams(
    examples: DataFrame,
    n_examples: np.ndarray,
    n_bytes: int,
    settings: TrainingSettings,
) -> pa.Table:
    """Select n-grams by G statistic and return their per-class document frequencies (``gram, n_clean, n_toxic``)."""
    buckets = Buckets.holding(
        examples.sparkSession, COUNT_BYTES_PER_TEXT_BYTE * n_bytes
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, COUNTING_BATCH_BYTES):
            for label in (0, 1):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                ngrams, counts = _document_frequencies(texts, settings.gram_lengths)
                partial_counts = pa.table(
                    {
                        "gram": ngrams,
                        "n_clean": counts * (1 - label),
                        "n_toxic": counts * label,
                    }
                )
                yield from buckets.pack(
                    partial_counts, hash_integers(ngrams)
                ).to_batches()

    def score_ngrams(partial_counts: pa.Table) -> pa.Table:
        ngrams, codes = np.unique(
            partial_counts["gram"].to_numpy(), return_inverse=True
        )
        counts = np.array(
            [
                np.bincount(codes, partial_counts[name].to_numpy())
                for name in ("n_clean", "n_toxic")
            ]
        )
        g_scores = _g_statistic(counts, n_examples)
        scored = pa.table(
            [ngrams.view(np.int64), *counts, g_scores],
            ["gram", "n_clean", "n_toxic", "evidence"],
        )
        return scored.filter(g_scores >= settings.least_evidence)

    payloads = examples.mapInArrow(count_ngrams, PAYLOAD_SCHEMA)
    scored = buckets.apply(
        payloads,
        score_ngrams,
        "gram bigint, n_clean double, n_toxic double, evidence double",
    )
    top_ngrams = (
        scored.orderBy(F.desc("evidence"), "gram")
        .limit(settings.most_features)
        .toArrow()
    )
    _, first_in_slot = np.unique(
        _hash_to_slots(top_ngrams["gram"].to_numpy().view(np.uint64)), return_index=True
    )
    return top_ngrams.take(first_in_slot)


def _document_frequencies(
    texts: pa.Array, lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and the number of texts containing each."""
    code_points, offsets = _to_code_points(texts)
    ngrams_per_text = [np.empty(0, np.uint64)]
    for text in np.split(code_points, offsets[1:-1]):
        ngrams_per_text.append(
            _deduplicate_sorted(
                np.concatenate([hashes for _, hashes in _hash_ngrams(text, lengths)])
            )
        )
    ngrams, counts = np.unique(np.concatenate(ngrams_per_text), return_counts=True)
    return ngrams, counts.astype(np.int32)


def _g_statistic(counts: np.ndarray, n_examples: np.ndarray) -> np.ndarray:
    """Return the G statistic of each n-gram's per-class counts, or 0 unless it is overrepresented in toxic texts."""
    totals = n_examples[:, None]
    observed = np.stack([counts, totals - counts])
    expected = observed.sum(axis=1, keepdims=True) * totals / totals.sum()
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    return np.where(
        observed[0, 1] > expected[0, 1],
        2 * (observed * np.log(ratios)).sum(axis=(0, 1)),
        0.0,
    )


def _feature_vectors(
    examples: DataFrame, vocabulary: NgramVocabulary, log_ratios: np.ndarray
) -> DataFrame:
    """Build ``label, features`` rows with a sparse vector of the log-count ratios of each example's n-grams."""

    def extract_ngram_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, COUNTING_BATCH_BYTES):
            indices = pa.concat_arrays(vocabulary.find_in(batch["text"]))
            yield pa.record_batch({"label": batch["label"], "numbers": indices})

    indexed = checkpoint_table(
        examples.mapInArrow(extract_ngram_indices, "label int, numbers array<int>")
    )
    presence = sparse_vector(
        len(log_ratios), F.col("numbers"), F.array_repeat(F.lit(1), F.size("numbers"))
    )
    scaler = ElementwiseProduct(
        scalingVec=DenseVector(log_ratios), inputCol="presence", outputCol="features"
    )
    return scaler.transform(
        indexed.select("label", evaluate_once(presence).alias("presence"))
    )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased, space-padded texts and their offsets."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        get_text_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return np.maximum(code_points, ord(" ")).astype(np.uint64), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def _hash_ngrams(
    code_points: np.ndarray, lengths: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hash of the n-gram starting at every position."""
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(lengths) + 1):
        hashes = hashes[:-1] + code_points[length - 1 :]
        hashes *= GOLDEN_GAMMA
        if length in lengths:
            yield length, hashes


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]
