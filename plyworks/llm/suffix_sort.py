"""Exact substring deduplication using a radix sort of the corpus's suffixes, limited to the window length.

Suffixes that are still tied at that depth are exactly those that start a repeated window. The most significant
digit of a suffix is the *minimizer* of its window: the minimum hash over the window's substrings of a shorter
length. Adjacent suffixes usually share a minimizer, so they are shuffled to their bucket as one run of text rather
than one row each. The remaining digits are the window's bytes, so hash collisions do not affect the result.

As in any MSD radix sort, singleton buckets need no further passes. They are identified by counting
minimizers, so their text, which makes up most of a corpus, is never shuffled to a bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import (
    uint64_windows,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    sliding_window_reduce,
)
from plyworks.llm.frames import (
    map_text_batches,
    deduplicate_by_id,
    with_computed_columns,
)
from plyworks.llm.repeats import (
    RUNS_PER_BUCKET,
    SPANS_TYPE,
    group_ranges_by_document,
    find_unique_windows,
    remove_ranges,
    merged,
    to_span_array,
    without,
)
from plyworks.llm.texts import Texts
from plyworks.sources.scratch import Workspace

_MAX_WINDOWS_PER_RUN = (
    256  # Cap the run length, since the minimizer never changes in periodic text
)
_RUNS_SCHEMA = "bucket bigint, run binary, copies bigint, doc_id bigint, start int"


def compute_suffix_ranks(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's zero-based rank, ordered by bucket and then by its first `depth` bytes.

    `suffixes` holds positions in `data`, grouped by bucket. Each pass sorts the remaining ties by their
    next digit, which spans as many bytes as fit in a 64-bit key alongside the rank.
    """
    limbs = uint64_windows(data).astype(np.uint64)
    offsets = run_offsets(buckets)
    ranks = np.repeat(offsets[:-1], np.diff(offsets)).view(np.uint64)
    tied = np.arange(len(suffixes))
    slots = np.arange(len(suffixes), dtype=np.uint64)
    digit_bytes = (64 - len(suffixes).bit_length()) // 8
    for byte_offset in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - byte_offset)
        keys = ranks[tied] << bits | limbs[suffixes[tied] + byte_offset] >> 64 - bits
        order = np.argsort(keys, kind="stable" if byte_offset else None)
        keys, tied = keys[order], tied[order]

        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks[tied] = np.maximum.accumulate(slots * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied, slots = tied[still_tied], slots[still_tied]
    return ranks.view(np.int64)


def _find_minimizer_runs(
    texts: Texts, minimizers: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, data position and window count of each run of windows sharing a minimizer."""
    boundaries = np.union1d(run_offsets(minimizers), texts.offsets)
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    sizes = (
        np.minimum(boundaries[1:], texts.offsets[rows + 1] - length + 1)
        - boundaries[:-1]
    )
    chunk_counts = np.maximum(-(-sizes // _MAX_WINDOWS_PER_RUN), 0)
    chunk_offsets = concat_ranges(0, chunk_counts) * _MAX_WINDOWS_PER_RUN
    sizes = np.minimum(
        np.repeat(sizes, chunk_counts) - chunk_offsets, _MAX_WINDOWS_PER_RUN
    )
    return (
        np.repeat(rows, chunk_counts),
        np.repeat(boundaries[:-1], chunk_counts) + chunk_offsets,
        sizes,
    )


def _list_minimizers(batch: pa.RecordBatch, length: int, slack: int) -> list:
    """Return one row per run, with `sightings` above 1 if its minimizer already repeats within this batch."""
    texts = Texts.of(batch["text"])
    hashes = rolling_hashes(texts.data, length - slack)
    minimizers = sliding_window_reduce(np.minimum, hashes, slack + 1)
    rows, positions, sizes = _find_minimizer_runs(texts, minimizers, length)

    # A substring is a minimizer if and only if its hash equals the largest minimum of the windows containing it.
    selected = np.sort(
        hashes[
            hashes
            == sliding_window_reduce(np.maximum, np.pad(minimizers, slack), slack + 1)[
                : len(hashes)
            ]
        ]
    )
    occurrences = np.searchsorted(
        selected, minimizers[positions], "right"
    ) - np.searchsorted(selected, minimizers[positions])
    starts = positions - texts.offsets[rows]
    return [
        minimizers[positions].view(np.int64),
        occurrences,
        batch["doc_id"].take(rows),
        starts,
        starts + sizes,
    ]


def _split_into_runs(batch: pa.RecordBatch, length: int, slack: int) -> list:
    """Split text segments into runs by minimizer, using substrings `slack` bytes shorter than a window."""
    texts = Texts.of(batch["run"])
    minimizers = sliding_window_reduce(
        np.minimum, rolling_hashes(texts.data, length - slack), slack + 1
    )
    rows, positions, sizes = _find_minimizer_runs(texts, minimizers, length)
    data = texts.data.tobytes()
    starts = batch["start"].to_numpy()[rows] + positions - texts.offsets[rows]
    runs = [
        data[position : position + size + length - 1]
        for position, size in zip(positions.tolist(), sizes.tolist())
    ]
    return [
        minimizers[positions].view(np.int64),
        runs,
        batch["copies"].take(rows),
        batch["doc_id"].take(rows),
        starts,
    ]


def _iter_candidate_ranges(batch: pa.RecordBatch, length: int):
    """Yield each text in the batch with the window ranges that `spans` does not mark as unique."""
    for text, unique_ranges in zip(
        Texts.of(batch["text"]).to_arrow().to_pylist(), batch["spans"].to_pylist()
    ):
        windows = [0], [max(len(text) - length + 1, 0)]
        yield text, *without(windows, unique_ranges["starts"], unique_ranges["ends"])


def _split_candidates_into_runs(batch: pa.RecordBatch, length: int, slack: int) -> list:
    segments = [
        {
            "run": text[start : end + length - 1],
            "copies": 1,
            "doc_id": doc_id,
            "start": start,
        }
        for doc_id, (text, starts, ends) in zip(
            batch["doc_id"].to_pylist(), _iter_candidate_ranges(batch, length)
        )
        for start, end in zip(starts, ends)
    ]
    schema = pa.schema(
        {
            "run": pa.binary(),
            "copies": pa.int64(),
            "doc_id": pa.int64(),
            "start": pa.int64(),
        }
    )
    return _split_into_runs(pa.RecordBatch.from_pylist(segments, schema), length, slack)


def _sort_buckets(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    runs = Texts.of(batch["run"])
    counts = runs.lengths - length + 1
    buckets, copies = (
        np.repeat(batch[name].to_numpy(), counts) for name in ("bucket", "copies")
    )
    ranks = compute_suffix_ranks(
        runs.data, concat_ranges(runs.offsets[:-1], counts), buckets, length
    )
    return counts, np.bincount(ranks, copies)[ranks] == 1


def _align_to_char_boundaries(
    text: bytes, positions: np.ndarray, step: int
) -> np.ndarray:
    data = np.frombuffer(text + b" ", np.uint8)
    for _ in range(3):
        positions = positions + step * (
            (data[positions] & 0xC0 == 0x80) & (positions > 0)
        )
    return positions


def _remove_repeated_spans(
    batch: pa.RecordBatch, length: int, whole_characters: bool
) -> list:
    sizes, spans, deduped_texts = [], [], []
    for text, starts, ends in _iter_candidate_ranges(batch, length):
        ends = ends + length - 1
        if whole_characters and len(starts):
            starts = _align_to_char_boundaries(text, starts, -1)
            ends = _align_to_char_boundaries(text, ends, 1)
        sizes.append(len(text))
        spans.append(merged(starts, ends))
        deduped_texts.append(remove_ranges(text, *spans[-1]))
    return [sizes, to_span_array(spans), deduped_texts]


def _join_unique_ranges(docs_df: DataFrame, unique_ranges_df: DataFrame) -> DataFrame:
    """Left-join each document's unique ranges as `spans`, a column that the final output overwrites anyway."""
    spans_df = unique_ranges_df.select(
        "doc_id", F.struct("starts", "ends").alias("spans")
    )
    joined_df = docs_df.drop("spans").join(spans_df, "doc_id", "left")
    return joined_df.withColumn("spans", F.struct("spans.starts", "spans.ends"))


def remove_repeated_bytes(
    docs_df: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    bucket_runs: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones, and substrings never cross document boundaries.
    `text` is replaced by `n_bytes`, the maximal removed `spans` (start, end) and the remaining bytes, `kept`. With
    `whole_characters`, spans are expanded to character boundaries so that `kept` is valid UTF-8.
    Buckets with more than `bucket_runs` runs are split using longer minimizers, which does not affect the result.

    Null text is treated as empty, and long text is not truncated. Rows with a null ID are dropped, and the rest are
    deduplicated by ID. Other columns are preserved unless an output column has the same name. Empty input
    produces no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    slacks = [length * 2 // 3]
    while slacks[-1]:
        slacks.append(slacks[-1] // 12)

    docs_df = deduplicate_by_id(docs_df)
    texts_df = docs_df.select("doc_id", "text")
    with Workspace(docs_df.sparkSession) as workspace:
        schema = "bucket bigint, sightings bigint, doc_id bigint, start int, end int"
        minimizers_df = map_text_batches(
            texts_df,
            partial(_list_minimizers, length=length, slack=slacks[0]),
            schema,
            size=1 << 16,
        )
        location_aggs = [F.min(name).alias(name) for name in ("doc_id", "start", "end")]
        buckets_df = minimizers_df.groupBy("bucket").agg(
            F.sum("sightings").alias("sightings"), *location_aggs
        )
        singletons_df = workspace.table(
            group_ranges_by_document(buckets_df.filter(F.col("sightings") == 1))
        )

        runs_df = map_text_batches(
            _join_unique_ranges(texts_df, singletons_df),
            partial(_split_candidates_into_runs, length=length, slack=slacks[0]),
            _RUNS_SCHEMA,
        )
        split_fns = [
            partial(_split_into_runs, length=length, slack=slack)
            for slack in slacks[1:]
        ]
        unique_windows_df = find_unique_windows(
            runs_df,
            partial(_sort_buckets, length=length),
            split_fns,
            bucket_runs,
            workspace,
        )
        unique_ranges_df = unique_windows_df.union(
            singletons_df.select("doc_id", F.inline(F.arrays_zip("starts", "ends")))
        )
        unique_ranges_df = workspace.result(group_ranges_by_document(unique_ranges_df))

    remove_spans = partial(
        _remove_repeated_spans, length=length, whole_characters=whole_characters
    )
    schema = f"n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    return with_computed_columns(
        _join_unique_ranges(docs_df, unique_ranges_df),
        remove_spans,
        schema,
        without=["text"],
    )
