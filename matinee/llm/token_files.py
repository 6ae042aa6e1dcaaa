"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Documents are concatenated in id order, each terminated by an end token, and the resulting stream is
split into sequences. Documents never span files, and only a file's last sequence is padded. Columns:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false on padding;
* ``doc_ids`` and ``doc_starts``: the ids and start offsets of the documents that begin in the sequence.

The files are listed in the Parquet table ``manifest`` in the same folder. Unlisted files are orphans
from failed tasks and are never read.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matinee.llm import pieces
from matinee.llm.arrays import (
    to_binary_array,
    split_by_text_size,
    to_list_array,
    lengths_to_offsets,
)
from matinee.llm.frames import (
    cache_per_worker,
    checkpoint_table,
    add_exclusive_prefix_sum,
    use_small_batches,
    valid_utf8_text,
)
from matinee.runtime.filesystem import SharedPath

TOKENS_PER_FILE = 1 << 27
TEXTS_PER_CALL = 256
SHARDS_PER_STRIPE = 1024

# Split pattern of tokenizers that drop whitespace and keep runs of letters, single digits and runs of symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize texts using a ``tokenizers`` JSON file and write them to a new folder accessible to all executors.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed.
    Null ids sort first, ties are broken by text, and duplicate rows are preserved. Other columns are
    ignored, and an empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    definition = pieces.read_tokenizer(tokenizer)
    uri = target.uri()
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.uint16 if max_token_id < 1 << 16 else np.uint32
    use_small_batches(spark)
    get_encoder = cache_per_worker(spark, _encoder, definition)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        chunks = split_by_text_size(batches, pieces.TEXT_BYTES)
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        for file_no, chunk in enumerate(chunks):
            name = f"tokens-{shard:06d}-{file_no:04d}-{uuid.uuid4().hex}.arrows"
            with fs.open_output_stream(f"{path}/{name}") as sink:
                writer = _SequenceWriter(sink, sequence_length, id_type(end_id))
                while chunk is not None:
                    writer.add(chunk["doc_id"], get_encoder()(chunk["text"]))
                    chunk = (
                        next(chunks, None)
                        if writer.n_tokens < tokens_per_file
                        else None
                    )
                writer.close()
            entry = {
                "file": name,
                "shard": shard,
                "file_no": file_no,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    sorted_texts = texts.repartitionByRange(
        "doc_id", F.left("text", F.lit(32))
    ).sortWithinPartitions("doc_id", "text")
    file_stats = checkpoint_table(
        sorted_texts.mapInArrow(
            write_shard, "file string, shard bigint, file_no bigint, n_tokens bigint"
        )
    )
    striped = file_stats.withColumns(
        {"corpus": F.lit(True), "stripe": F.floor(F.col("shard") / SHARDS_PER_STRIPE)}
    )
    manifest = add_exclusive_prefix_sum(
        striped, "corpus", ["shard", "file_no"], F.col("n_tokens"), "first_token"
    )
    n_sequences = F.ceil(F.col("n_tokens") / sequence_length).alias("n_sequences")
    manifest.select("file", "first_token", "n_tokens", n_sequences).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document, where ``start`` is its global token offset.

    ``ids`` includes the end token. It is an array or, if ``packed``, binary data of little-endian uint32 values.
    """
    uri = SharedPath(spark, folder).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                start = entry["first_token"]
                for doc_ids, ids, offsets in _read_documents(
                    pa.ipc.open_stream(source)
                ):
                    ids = ids.astype("<i4")
                    column = (
                        to_binary_array(ids.view(np.uint8), 4 * offsets)
                        if packed
                        else to_list_array(ids, offsets)
                    )
                    columns = [doc_ids, start + offsets[:-1], np.diff(offsets), column]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += len(ids)

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read_files, schema)


class TokenSequences(Sequence):
    """Random access to the sequences in a local folder, as views of memory-mapped files."""

    def __init__(self, folder: str):
        manifest = pq.read_table(f"{folder}/manifest").sort_by("first_token")
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._first_sequences = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._tables: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return int(self._first_sequences[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        index = range(len(self))[index]
        file_no = int(np.searchsorted(self._first_sequences, index, side="right")) - 1
        if file_no not in self._tables:
            self._tables[file_no] = pa.ipc.open_stream(
                pa.memory_map(self._paths[file_no])
            ).read_all()
        table = self._tables[file_no]
        row = int(index - self._first_sequences[file_no])
        return (
            table["input_ids"][row].values.to_numpy(),
            table["attention_mask"][row].values,
        )


class _SequenceWriter:
    """Packs documents' token ids into fixed-length sequences and writes them to one Arrow stream."""

    def __init__(self, sink: pa.NativeFile, length: int, end_id: np.unsignedinteger):
        self.n_tokens = 0
        self._length, self._end_id = length, end_id
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(end_id.dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._ids = np.empty(0, end_id.dtype)
        self._starts = np.empty(0, int)
        self._doc_ids = pa.array([], pa.int64())

    def add(self, doc_ids: pa.Array, ids: pa.ListArray) -> None:
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(self._end_id.dtype),
            offsets[1:],
            self._end_id,
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.append(
            self._starts, len(self._ids) + offsets[:-1] + np.arange(len(ids))
        )
        self._ids = np.append(self._ids, terminated_ids)
        self.n_tokens += len(terminated_ids)
        self._write(len(self._ids) - len(self._ids) % self._length)

    def close(self) -> None:
        self._write(len(self._ids))
        self._stream.close()

    def _write(self, n_ids: int) -> None:
        """Flush the first ``n_ids`` buffered token ids, padded to a multiple of the sequence length."""
        if not n_ids:
            return
        padding = (0, -n_ids % self._length)
        ids = np.pad(self._ids[:n_ids], padding, constant_values=self._end_id)
        bounds = np.searchsorted(self._starts, np.arange(0, len(ids) + 1, self._length))
        n_docs = bounds[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(n_ids, bool), padding), self._length
            ),
            to_list_array(self._doc_ids[:n_docs], bounds),
            to_list_array(
                (self._starts[:n_docs] % self._length).astype(np.int32), bounds
            ),
        ]
        self._stream.write(pa.record_batch(columns, schema=self._schema))
        self._ids = self._ids[n_ids:]
        self._starts, self._doc_ids = (
            self._starts[n_docs:] - n_ids,
            self._doc_ids[n_docs:],
        )


def _read_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield one file's documents in batches of document ids, flattened token ids and per-document offsets."""
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, np.uint16)
    starts = np.empty(0, int)
    for batch in batches:
        length = batch["input_ids"].type.list_size
        doc_starts = batch["doc_starts"]
        starts_in_batch = (
            doc_starts.value_parent_indices().to_numpy() * length
            + doc_starts.flatten().to_numpy()
        )
        starts = np.append(starts, len(ids) + starts_in_batch)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        ids = np.append(
            ids,
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy(),
        )
        # The last document may continue in the next batch.
        if len(starts) > 1:
            yield doc_ids[:-1], ids[: starts[-1]], starts
            doc_ids = doc_ids[-1:]
            ids = ids[starts[-1] :]
            starts = starts[:1]
    yield doc_ids, ids, np.append(starts, len(ids))


def _encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    if _supports_piece_encoding(config):
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return pieces.PieceEncoder(
            partial(_encode_texts, tokenizer), added_tokens
        ).encode
    return lambda texts: _encode_texts(tokenizer, texts.to_pylist())


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, TEXTS_PER_CALL)
    )
    return pa.array(
        (encoding.ids for encodings in encoded_batches for encoding in encodings),
        pa.list_(pa.int32()),
        size=len(texts),
    )


def _supports_piece_encoding(config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids for piecewise and whole-text encoding."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    preserves_boundaries = all(
        step["type"] in ("NFC", "Lowercase")
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in normalizer.get("normalizers", [normalizer])
    )
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_word_split = (
        first.get("pattern") == {"Regex": WORD_PATTERN}
        and first["invert"]
        and first["behavior"] == "Removed"
    )
    is_byte_level = (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    )
    rest_are_byte_level = all(step["type"] == "ByteLevel" for step in rest)
    return (
        preserves_boundaries
        and (is_word_split or is_byte_level)
        and rest_are_byte_level
        and pieces.supports_added_tokens(config["added_tokens"])
    )
