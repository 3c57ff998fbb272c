"""Shared helpers for byte- and word-level substring deduplication: bucketing candidate windows and building spans.

A *window* is a fixed number of consecutive bytes or words, identified by its start offset in the document. A
*run* is the text of several consecutive windows, stored once. Its `bucket` depends only on content shared by
all its windows, so identical windows always land in the same bucket.

The output lists unique windows rather than duplicates: a candidate is treated as a duplicate unless it is
reported as unique. A unique window has only one location, so identical runs can be aggregated before the
shuffle, and results never need to be joined back to the millions of occurrences of a common passage.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import lengths_to_offsets, owners, run_offsets
from plyworks.llm.frames import map_groups, map_text_batches, salted_join
from plyworks.sources.scratch import Workspace

RUNS_PER_BUCKET = 1000
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Ranges = tuple[np.ndarray, np.ndarray]
BatchFunction = Callable[[pa.RecordBatch], Sequence]


def find_unique_windows(
    runs_df: DataFrame,
    flag_unique_fn: BatchFunction,
    split_fns: Sequence[BatchFunction],
    max_bucket_runs: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ranges (doc_id, start, end) of the windows in `runs_df` that occur exactly once.

    `runs_df` has `bucket`, `run`, `copies`, `doc_id` and `start`. `flag_unique_fn` takes complete buckets and
    returns the number of windows in each run and a uniqueness flag for each window. A bucket with more than
    `max_bucket_runs` distinct runs is first split into smaller buckets by the next function in `split_fns`.
    The last of these must assign each distinct window its own bucket.
    """
    schema = runs_df.schema.toDDL()
    small_bucket_dfs = []
    key_cols = [
        name for name in runs_df.columns if name not in ("copies", "doc_id", "start")
    ]
    agg_exprs = [
        F.sum("copies").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    ]
    for split_fn in [*split_fns, None]:
        runs_df = workspace.table(runs_df.groupBy(key_cols).agg(*agg_exprs))
        sizes_df = runs_df.groupBy("bucket").agg(F.count("*").alias("size"))
        if (
            not split_fn
            or not (
                oversized_df := workspace.table(
                    sizes_df.filter(F.col("size") > max_bucket_runs)
                )
            ).count()
        ):
            break
        flagged_df = salted_join(runs_df, oversized_df, "bucket", "run", "left")
        small_bucket_dfs.append(flagged_df.filter(F.isnull("size")).drop("size"))
        runs_df = map_text_batches(
            flagged_df.filter(F.isnotnull("size")),
            split_fn,
            schema,
            "run",
            size=1 << 16,
        )

    def extract_unique_ranges(batch: pa.RecordBatch) -> list:
        window_counts, is_unique = flag_unique_fn(batch)
        offsets = lengths_to_offsets(window_counts)
        row_indices = owners(offsets)
        boundaries = run_offsets(row_indices, is_unique)
        starts = boundaries[:-1][is_unique[boundaries[:-1]]]
        ends = boundaries[1:][is_unique[boundaries[:-1]]]
        shifts = (batch["start"].to_numpy() - offsets[:-1])[row_indices[starts]]
        return [
            batch["doc_id"].take(row_indices[starts]),
            starts + shifts,
            ends + shifts,
        ]

    bucketed_df = reduce(DataFrame.unionByName, small_bucket_dfs, runs_df)
    return map_groups(
        bucketed_df,
        "bucket",
        extract_unique_ranges,
        "doc_id bigint, start int, end int",
        "run",
    )


def group_ranges_by_document(ranges_df: DataFrame) -> DataFrame:
    """Collect disjoint ranges into one row of `starts` and `ends` per document, merging adjacent ranges."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    boundaries = [
        F.sort_array(F.array_except(*arrays))
        for arrays in ((starts, ends), (ends, starts))
    ]
    return (
        ranges_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(boundaries[0].alias("starts"), boundaries[1].alias("ends"))
    )


def merged(starts: np.ndarray, ends: np.ndarray) -> Ranges:
    """Merge overlapping or adjacent ranges. Both `starts` and `ends` must be sorted in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def without(
    ranges: Ranges, starts: Sequence[int] | None, ends: Sequence[int] | None
) -> Ranges:
    """Subtract the disjoint subranges given by `starts` and `ends` from the disjoint `ranges` that contain them."""
    new_starts = np.array(sorted([*ranges[0], *(ends or ())]), np.int64)
    new_ends = np.array(sorted([*ranges[1], *(starts or ())]), np.int64)
    return new_starts[new_starts < new_ends], new_ends[new_starts < new_ends]


def remove_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def to_span_array(spans: Sequence[Ranges]) -> pa.Array:
    """Convert per-document ranges to an Arrow array of type `SPANS_TYPE`."""
    structs = pa.StructArray.from_arrays(
        [np.concatenate(boundaries) for boundaries in zip(*spans)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(starts) for starts, _ in spans]), structs
    )
