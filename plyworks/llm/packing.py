"""Pack tokenized documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Only documents longer than a sequence are split. Chunks are hash-partitioned into groups, so each group has
the length distribution of the whole corpus. One task packs each group, and it receives no token data.
"""

import math
from bisect import bisect_left, bisect_right, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import lengths_to_offsets, owners, concat_ranges
from plyworks.llm.frames import (
    DICTIONARY_BATCH_BYTES,
    map_text_batches,
    deduplicate_by_id,
)
from plyworks.llm.texts import Texts
from plyworks.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from plyworks.sources.scratch import checkpoint_as_parquet

MAX_SEQUENCE_LENGTH = 2048
CHUNKS_PER_GROUP = 50_000  # Each group leaves about one sequence partially filled


class _RemainingItems:
    """Items that have not been packed yet, indexed by length."""

    def __init__(self, lengths: list[int]):
        self._items, self.lengths = {}, []
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items.setdefault(length, []):
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest item length that fits in `free_space`, or 0 if none does."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_two(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the two items that best fill `free_space`. Ties go to the most balanced pair."""
        best_pair, best_total = (), 0
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, free_space // 2)]
        ):
            longer = self.longest(free_space - shorter)
            if shorter + longer > best_total and (
                longer > shorter or len(self._items[shorter]) > 1
            ):
                best_pair = (longer, shorter)
                best_total = shorter + longer
                if best_total == free_space:
                    break
        return best_pair


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices. A bin is filled greedily, longest item first,
    then its shortest item is swapped for the best remaining pair if that leaves less free space.
    """
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining, bins = _RemainingItems(lengths), []
    while remaining.lengths:
        items, free_space = [], capacity
        while length := remaining.longest(free_space):
            items.append(remaining.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and sum(pair := remaining.best_two(free_space + shortest)) > shortest
        ):
            remaining.put(items.pop(), shortest)
            items.extend(map(remaining.take, pair))
        bins.append(items)
    return bins


def _chunk_batch(
    batch: pa.RecordBatch, encoder: DocumentEncoder, capacity: int
) -> list:
    token_ids, offsets = encoder.encode(batch["text"])
    chunk_counts = -(-np.diff(offsets) // capacity)
    row_indices = owners(lengths_to_offsets(chunk_counts))
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_offsets = np.append(
        offsets[row_indices] + chunk_indices * capacity, len(token_ids)
    )
    chunks = Texts(
        token_ids.view(np.uint8), chunk_offsets * TOKEN_ID_DTYPE.itemsize
    ).to_arrow()
    return [
        batch["doc_id"].take(row_indices),
        chunk_indices,
        chunk_indices * capacity,
        np.diff(chunk_offsets),
        chunks,
    ]


def tokenize_and_chunk(
    docs_df: DataFrame, encoder: DocumentEncoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, splitting only those longer than `capacity` tokens: (doc_id, piece, start, length, ids).

    A null or empty text yields one chunk containing only the end-of-document token. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    docs_df = deduplicate_by_id(docs_df.select("doc_id", "text"))
    chunk_fn = partial(_chunk_batch, encoder=encoder, capacity=capacity)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(docs_df, chunk_fn, schema, size=DICTIONARY_BATCH_BYTES)


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_pieces: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Assign each chunk (doc_id, piece, length) a `sequence_id` and an `offset` in it, contiguous from 0.

    Chunks of equal length are packed in id order, so the result does not depend on partitioning.
    """
    chunks_df = checkpoint_as_parquet(chunks_df.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(chunks_df.count() / group_pieces))

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins = best_two_fit(table["length"].to_pylist(), capacity)
        table = table.take(np.concatenate(bins))
        bin_offsets = lengths_to_offsets(list(map(len, bins)))
        bin_ids = owners(bin_offsets)
        token_offsets = lengths_to_offsets(table["length"].to_numpy())
        sequence_ids = bin_ids * num_groups + key[0].as_py()
        offsets = token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]]
        return pa.table(
            dict(
                doc_id=table["doc_id"],
                piece=table["piece"],
                sequence_id=sequence_ids,
                offset=offsets,
            )
        )

    group_key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_groups)).alias("group")
    keyed_df = chunks_df.select(group_key, "doc_id", "piece", "length")
    assignments_df = keyed_df.groupBy("group").applyInArrow(
        pack_group, "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    )
    return chunks_df.join(assignments_df, ["doc_id", "piece"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into sequences: `sequence_id`, `ids`, and the chunks' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    ).alias("ids")
    columns = [
        token_ids,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    ]
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
