"""Store a tokenized corpus as binary files that a training loop can memory-map.

A store is a directory of shards, range-partitioned by document ID:

- `<shard>.ids`: token IDs in document ID order, as little-endian uint16, or uint32 if the vocabulary
  requires it.
- `<shard>.index`: a header followed by two Elias-Fano sequences: the document IDs relative to the first, and
  the token offsets of document boundaries. These take about two bytes per document instead of sixteen.
- `manifest`: a Parquet table with one row per shard.

Each task attempt writes to unique file names, and Spark commits the manifest last. Readers therefore see
only complete shards, each exactly once, even if executors fail.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyworks.llm.arrays import lengths_to_offsets, run_offsets
from plyworks.llm.elias_fano import EliasFano
from plyworks.llm.frames import (
    DICTIONARY_BATCH_BYTES,
    Batches,
    map_batches,
    deduplicate_by_id,
    slice_batches,
)
from plyworks.llm.texts import Texts
from plyworks.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from plyworks.sources.files import qualify_path

TOKENS_PER_SHARD = 1 << 27  # 256 MB of uint16 token IDs

_MAGIC = b"PLYTOK01"
_HEADER_FORMAT = "<8sqq"  # magic, bytes per token ID, first document ID
_MANIFEST_SCHEMA = "shard string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint"
_DOCUMENTS_PER_READ = 4096
_TOKENS_PER_READ = 1 << 21


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


class TokenShard:
    """Random-access reader for one shard of the store at `uri`. Documents are indexed from 0 within the shard."""

    def __init__(self, uri: str, shard: str):
        self._files, directory = _resolve_filesystem(uri)
        self._path = f"{directory}/{shard}"
        with self._files.open_input_stream(f"{self._path}.index") as stream:
            index = stream.read()
        magic, bytes_per_token, self._first_doc_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.index is not the index of a token shard")
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._doc_ids, end = EliasFano.from_bytes(
            index, struct.calcsize(_HEADER_FORMAT)
        )
        self._boundaries, _ = EliasFano.from_bytes(index, end)

    def __len__(self) -> int:
        return self._doc_ids.count

    def stretches(self, tokens: int = _TOKENS_PER_READ) -> Iterator[tuple[int, int]]:
        """Yield (start, end) ranges covering the shard, each with under `tokens` tokens before its last document."""
        for start in range(0, len(self), _DOCUMENTS_PER_READ):
            token_offsets = self._boundaries.take(
                np.arange(start, min(start + _DOCUMENTS_PER_READ, len(self)))
            )
            yield from pairwise((start + run_offsets(token_offsets // tokens)).tolist())

    def read(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document IDs, token offsets within the shard and token IDs for documents in [start, end)."""
        doc_ids = (
            self._doc_ids.take(np.arange(start, end)).view(np.int64)
            + self._first_doc_id
        )
        boundaries = self._boundaries.take(np.arange(start, end + 1)).view(np.int64)
        start_byte, end_byte = boundaries[[0, -1]] * self._id_type.itemsize
        with self._files.open_input_file(f"{self._path}.ids") as file:
            token_ids = np.frombuffer(
                file.read_at(end_byte - start_byte, start_byte),
                self._id_type,
                boundaries[-1] - boundaries[0],
            )
        return doc_ids, boundaries, token_ids


def _write_shard(
    batches: Batches,
    uri: str,
    encoder: DocumentEncoder,
    bytes_per_token: int,
    shard_tokens: int,
) -> list:
    """Write batches to a new shard until it is full, and return its manifest row."""
    fs, directory = _resolve_filesystem(uri)
    shard = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    doc_ids = []
    lengths = []
    fs.create_dir(directory)
    with fs.open_output_stream(f"{directory}/{shard}.ids") as stream:
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            stream.write(token_ids.astype(f"<u{bytes_per_token}"))
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            lengths.append(np.diff(offsets))
            if stream.tell() >= shard_tokens * bytes_per_token:
                break

    doc_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    with fs.open_output_stream(f"{directory}/{shard}.index") as stream:
        stream.write(struct.pack(_HEADER_FORMAT, _MAGIC, bytes_per_token, doc_ids[0]))
        stream.write(
            EliasFano.encode(doc_ids - doc_ids[0]).to_bytes()
            + EliasFano.encode(boundaries).to_bytes()
        )
    return [[shard], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], boundaries[-1:]]


def _read_shards(batches: Batches, uri: str) -> Iterator[list]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(uri, entry["shard"])
        for start, end in shard.stretches():
            doc_ids, boundaries, token_ids = shard.read(start, end)
            documents = Texts(
                token_ids.astype(TOKEN_ID_DTYPE).view(np.uint8),
                (boundaries - boundaries[0]) * TOKEN_ID_DTYPE.itemsize,
            )
            yield [
                doc_ids,
                entry["start"] + boundaries[:-1],
                np.diff(boundaries),
                documents.to_arrow(),
            ]


def write_token_store(
    docs_df: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize documents and write them to a new store. Fails if the store already exists.

    A task rolls over to a new shard after the batch that brings the current one to `shard_tokens` tokens, so
    neither memory usage nor file size grows with partition size.

    `path` must be accessible to both Spark and PyArrow. Null or empty text is stored as just the end token,
    and long text is not truncated. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    Other columns are ignored. Empty input produces a store with no shards.
    """
    sorted_df = (
        deduplicate_by_id(docs_df.select("doc_id", "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    uri = qualify_path(docs_df.sparkSession, path)
    bytes_per_token = 2 if encoder.greatest_id < 1 << 16 else 4

    def write_partition(batches: Batches) -> Iterator[list]:
        remaining = slice_batches(batches, "text", DICTIONARY_BATCH_BYTES)
        for first_batch in remaining:
            yield _write_shard(
                chain([first_batch], remaining),
                uri,
                encoder,
                bytes_per_token,
                shard_tokens,
            )

    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # The unpartitioned window is cheap: it covers one row per shard, not per document.
    start_offset = F.sum("tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "tokens"
    )
    shards_df = manifest_df.select("shard", start_offset.alias("start")).repartition(
        max(manifest_df.count(), 1)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        shards_df, partial(_read_shards, uri=qualify_path(spark, path)), schema
    )
