"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = "key row size score digest length kept ids weight component_id row_no spans bloom_word listing".split()

# Synthetic texts covering unusual whitespace, Unicode scripts, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's  WE'LL go,on.. 12,5 ,x\r\n\n  next   word 　x  ",
    "naïve é ́x ΟΔΟΣ. İ 日本語のテキスト 🙂🙂 a՘b \x00\x1c x",
    "a  <|endoftext|> b<|endoftext|><|startoftext|> <|endof text|>  <x",
    "a" * 1001 + " " + "ab" * 700 + " " * 70 + "." * 99,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples and add the ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def compute_shingles(text: str | None, n_words: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(1, len(words) - n_words + 1))
        if words
    }


def find_components(
    texts: dict[int, str | None], n_words: int, threshold: str
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    shingles, labels = {
        key: compute_shingles(text, n_words) for key, text in texts.items()
    }, {key: key for key in texts}
    for left, right in combinations(texts, 2):
        if labels[left] != labels[right] and (
            n_shared := len(shingles[left] & shingles[right])
        ):
            if n_shared >= Fraction(threshold) * (
                len(shingles[left]) + len(shingles[right]) - n_shared
            ):
                min_label, max_label = sorted((labels[left], labels[right]))
                labels = {
                    key: min_label if label == max_label else label
                    for key, label in labels.items()
                }
    return labels


def find_repeated_spans(texts: list[bytes], length: int) -> list[list[dict[str, int]]]:
    """Return each text's maximal spans covered by ``length``-byte substrings that repeat anywhere in the corpus."""
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    all_spans = []
    for text in texts:
        spans = []
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                span_start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["end"] >= start
                    else start
                )
                spans.append({"start": span_start, "end": start + length})
        all_spans.append(spans)
    return all_spans


def assert_no_python_udfs_or_cross_joins(result: DataFrame) -> None:
    plan = get_physical_plan(result)
    assert not any(
        node in plan
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
