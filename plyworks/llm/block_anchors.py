"""Remove duplicate word sequences using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a complete block. The blocks are
indexed, and the index is probed with the n-gram at every word position in the corpus. Every occurrence of a
repeated window therefore contains a *hit*. All hits of a block are then extended left and right together and
compared word by word. Overlapping extensions are merged into maximal repeats.

Fingerprints only generate candidate hits, so hash collisions do not affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import (
    DistinctAccumulator,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    sliding_window_reduce,
)
from plyworks.llm.frames import (
    Batches,
    map_batches,
    map_text_batches,
    deduplicate_by_id,
    slice_batches,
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

SHARD_BYTES = 64 << 20  # text bytes per index shard: about half a million blocks
_PACKED_BATCH_BYTES = 4 << 20  # text bytes per batch of packed probes
_FREQUENCY_THRESHOLD = 16  # occurrences per batch at which a probe is a hot key and is spread across all shards

_BLOCKS, _KNOWN_REPEATS, _PROBES = range(3)
_PACKED_SCHEMA = (
    "shard int, kind int, fingerprints binary, doc_ids binary, places binary"
)
_RUNS_SCHEMA = (
    "bucket bigint, run binary, lead int, copies bigint, doc_id bigint, start int"
)
_NO_HIT = np.iinfo(np.int64).max


def _pack_by_shard(shards: np.ndarray, kind: int, *columns: np.ndarray) -> list:
    """Pack the columns into one row of binary values per shard, to avoid the overhead of a Spark row per word."""
    keys = np.sort(shards << 32 | np.arange(len(shards)))
    offsets = run_offsets(keys >> 32)
    order = keys & 0xFFFFFFFF
    packed = [
        Texts(column[order].view(np.uint8), offsets * column.itemsize).to_arrow()
        for column in columns
    ]
    null_columns = [pa.nulls(len(offsets) - 1)] * (3 - len(columns))
    return [
        keys[offsets[:-1]] >> 32,
        np.full(len(offsets) - 1, kind),
        *packed,
        *null_columns,
    ]


def _unpack_column(batch: pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    return Texts.of(batch[name]).data.view(dtype)


def _probe_shard(batches: Batches) -> Iterator[list]:
    """Build an index from a shard's blocks, which must come first, then stream its probes against the index.

    Every block matches its own probe, so a block's first match is buffered and only emitted if there is a second.
    """
    blocks = DistinctAccumulator(np.uint32)
    known_repeats = DistinctAccumulator(np.uint32)
    index = None
    for batch in slice_batches(batches, "fingerprints", 1 << 20):
        known_start, probe_start = np.searchsorted(
            batch["kind"], [_KNOWN_REPEATS, _PROBES]
        )
        if index is None:
            blocks.add(_unpack_column(batch[:probe_start], "fingerprints", np.uint32))
            known_repeats.add(
                _unpack_column(
                    batch[known_start:probe_start], "fingerprints", np.uint32
                )
            )
            if probe_start == len(batch):
                continue
            index = pd.Index(blocks.values())
            hit_counts = 2 * index.isin(known_repeats.values())
            first_hits = np.full((2, len(index)), -1)

        batch = batch[probe_start:]
        block_idx = index.get_indexer(_unpack_column(batch, "fingerprints", np.uint32))
        matched = np.flatnonzero(block_idx >= 0)
        block_idx = block_idx[matched]
        hits = np.stack(
            [
                _unpack_column(batch, "doc_ids", np.int64)[matched],
                _unpack_column(batch, "places", np.int32)[matched],
            ]
        )
        is_first = (hit_counts[block_idx] == 0) & ~pd.Index(block_idx).duplicated()
        first_hits[:, block_idx[is_first]] = hits[:, is_first]
        np.add.at(hit_counts, block_idx, 1)
        yield hits[:, ~is_first]
    if index is not None:
        yield first_hits[:, (hit_counts > 1) & (first_hits[1] >= 0)]


@dataclass(frozen=True)
class _AnchorMatcher:
    """Executor-side batch transforms for matching windows of `window` words."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond a block it contains."""
        return self.window - self.block

    def address(self, batches: Batches, shard_count: int) -> Iterator[list]:
        """Fingerprint the blocks and probes in each text batch and pack them by shard."""
        for batch in slice_batches(batches, "text", _PACKED_BATCH_BYTES):
            words = Texts.of(batch["text"]).words()
            counts = np.where(
                words.counts >= self.window, words.counts - self.block + 1, 0
            )
            hashes = rolling_hashes(words.hashes(), self.block)[
                concat_ranges(words.offsets[:-1], counts)
            ]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            positions = concat_ranges(0, counts).astype(np.int32)
            fingerprints, hash_shards = hashes.astype(np.uint32), (
                (hashes >> 32) * shard_count >> 32
            ).view(np.int64)

            # N-grams that are frequent in this batch are known repeats. Index them like blocks, both in their
            # hash shard and in the shards their probes are spread across, so that every occurrence is a hit.
            sorted_hashes = np.sort(hashes)
            hot_keys = sorted_hashes[_FREQUENCY_THRESHOLD - 1 :][
                sorted_hashes[_FREQUENCY_THRESHOLD - 1 :]
                == sorted_hashes[: 1 - _FREQUENCY_THRESHOLD]
            ]
            is_hot, probe_shards = (
                pd.Index(hashes).isin(np.unique(hot_keys)),
                hash_shards.copy(),
            )
            probe_shards[is_hot] = splitmix64(doc_ids[is_hot]) % shard_count
            known_repeats = np.unique(
                [
                    shards[is_hot] << 32 | fingerprints[is_hot]
                    for shards in (hash_shards, probe_shards)
                ]
            )

            is_block = (positions % self.block == 0) & ~is_hot
            yield _pack_by_shard(hash_shards[is_block], _BLOCKS, fingerprints[is_block])
            yield _pack_by_shard(
                known_repeats >> 32, _KNOWN_REPEATS, known_repeats.astype(np.uint32)
            )
            yield _pack_by_shard(
                probe_shards, _PROBES, fingerprints, doc_ids, positions
            )

    def cut(self, batch: pa.RecordBatch) -> list:
        """Extract each hit with its context as a run of words; `lead` is the number of words before the hit.

        A window with several hits is assigned to the one with the smallest hash, so all its occurrences agree.
        """
        normalized = [
            b" ".join(text.split())
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        words = Texts.of(pa.array(normalized)).words()
        data = b"".join(normalized)
        hits = batch["hits"]
        hashes = rolling_hashes(words.hashes(), self.block)
        hits = (
            np.repeat(words.offsets[:-1], hits.value_lengths())
            + hits.flatten().to_numpy()
        )
        keys = np.full(len(hashes), _NO_HIT)
        keys[hits] = (hashes[hits] >> 34).view(np.int64) << 32 | hits

        windows = concat_ranges(words.offsets[:-1], words.counts - self.window + 1)
        minimizers = sliding_window_reduce(np.minimum, keys, self.reach + 1)[windows]
        windows = windows[minimizers != _NO_HIT]
        minimizers = minimizers[minimizers != _NO_HIT] & 0xFFFFFFFF
        bounds = run_offsets(minimizers)
        first_words = windows[bounds[:-1]]
        last_words = windows[bounds[1:] - 1] + self.window - 1
        anchors = minimizers[bounds[:-1]]

        # Periodic text produces the same few runs many times, so deduplicate them within the batch.
        runs = {}
        spans = zip(
            words.starts[first_words].tolist(),
            words.ends[last_words].tolist(),
            (anchors - first_words).tolist(),
        )
        run_ids = [
            runs.setdefault((data[start:end], lead), len(runs))
            for start, end, lead in spans
        ]
        _, unique_idx, run_counts = np.unique(
            run_ids, return_index=True, return_counts=True
        )
        rows = np.searchsorted(words.offsets, first_words[unique_idx], "right") - 1
        run_columns = [
            hashes[anchors[unique_idx]].view(np.int64),
            [run for run, _ in runs],
            [lead for _, lead in runs],
        ]
        return [
            *run_columns,
            run_counts,
            batch["doc_id"].take(rows),
            first_words[unique_idx] - words.offsets[rows],
        ]

    def split(self, batch: pa.RecordBatch) -> list:
        """Explode the runs of a skewed block into single windows, bucketed by the hash of the full window."""
        words = Texts.of(batch["run"]).words()
        counts = words.counts - self.window + 1
        rows = owners(lengths_to_offsets(counts))
        shifts = concat_ranges(0, counts)
        data = words.texts.data.tobytes()
        first_words = words.offsets[rows] + shifts
        batch = batch.take(rows)
        runs = [
            data[start:end]
            for start, end in zip(
                words.starts[first_words], words.ends[first_words + self.window - 1]
            )
        ]
        buckets = rolling_hashes(words.hashes(), self.window)[first_words].view(
            np.int64
        )
        leads = batch["lead"].to_numpy() - shifts
        starts = batch["start"].to_numpy() + shifts
        return [buckets, runs, leads, batch["copies"], batch["doc_id"], starts]

    def extend(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Extend hits one word at a time, refining equivalence classes to avoid pairwise comparisons."""
        words, offsets = Texts.of(batch["run"]).split()
        vocabulary, word_ids = words.distinct()
        left_lengths = batch["lead"].to_numpy()
        run_counts = batch["copies"].to_numpy()
        anchors = offsets[:-1] + left_lengths
        right_lengths = np.diff(offsets) - left_lengths - self.block

        def refine_classes(classes: np.ndarray, distances: range) -> list[np.ndarray]:
            refinements = [classes]
            for distance in distances:
                next_words = word_ids.take(anchors + distance, mode="clip")
                refinements.append(
                    pd.factorize(refinements[-1] * len(vocabulary) + next_words)[0]
                )
            return refinements

        block_classes = refine_classes(
            np.zeros(len(batch), np.int64), range(self.block)
        )[-1]
        left_classes = refine_classes(block_classes, range(-1, -1 - self.reach, -1))
        right_classes = refine_classes(block_classes, range(self.block, self.window))

        in_bounds, is_unique = np.zeros((2, len(batch), self.reach + 1), bool)
        for n_right in range(self.reach + 1):
            in_bounds[:, n_right] = (left_lengths >= self.reach - n_right) & (
                right_lengths >= n_right
            )
            window_classes = pd.factorize(
                left_classes[self.reach - n_right] * len(batch) + right_classes[n_right]
            )[0]
            is_unique[:, n_right] = (
                np.bincount(window_classes, run_counts * in_bounds[:, n_right])[
                    window_classes
                ]
                == 1
            )
        return in_bounds.sum(axis=1), is_unique[in_bounds]

    def remove(self, batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch["text"])
        spans = []
        cleaned_texts = []
        words = texts.words()
        text_ends = texts.offsets[1:]
        for row, (text, matches) in enumerate(
            zip(texts.to_arrow().to_pylist(), batch["spans"].to_pylist())
        ):
            starts = ends = np.zeros(0, np.int64)
            if matches:
                word_start, word_end = words.offsets[row : row + 2]
                hits = np.sort(matches["hits"])
                candidates = merged(
                    np.maximum(hits - self.reach, 0),
                    np.minimum(hits, word_end - word_start - self.window) + 1,
                )
                starts, ends = without(candidates, matches["starts"], matches["ends"])
                starts, ends = merged(starts, ends + self.window - 1)
                byte_offsets = (
                    np.append(words.starts[word_start:word_end], text_ends[row])
                    - texts.offsets[row]
                )
                text = remove_ranges(text, byte_offsets[starts], byte_offsets[ends])
            spans.append((starts, ends))
            cleaned_texts.append(text)
        return [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            words.counts,
            to_span_array(spans),
        ]


def _find_anchor_hits(texts_df: DataFrame, matcher: _AnchorMatcher) -> DataFrame:
    """Return one row per document with at least one hit, with the word positions in `hits`."""
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_count = max(
        math.ceil(text_bytes / SHARD_BYTES),
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # A probe's shard depends on its batch, so a retried task must see its rows in the same order.
    packed_df = map_batches(
        texts_df.sortWithinPartitions("doc_id"),
        partial(matcher.address, shard_count=shard_count),
        _PACKED_SCHEMA,
    )
    packed_df = packed_df.repartitionById(shard_count, "shard").sortWithinPartitions(
        "kind"
    )
    hits_df = map_batches(packed_df, _probe_shard, "doc_id bigint, place int")
    return (
        hits_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("hits"))
    )


def remove_repeated_words(
    docs_df: DataFrame, window: int = 35, bucket_runs: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including each word's
    trailing whitespace. Each output row has the remaining `text`, the original word count `n_words`, and the
    maximal removed `spans` as (start, end) word offsets. A block with more than `bucket_runs` distinct contexts
    is split across tasks to limit skew, which does not affect the result.

    Null text becomes an empty string, and long texts are not truncated. Rows with a null id are dropped and the rest
    are deduplicated by id. Other columns are preserved unless an output column overwrites them. Empty input
    produces no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    docs_df = deduplicate_by_id(docs_df)
    matcher = _AnchorMatcher(window)
    texts_df = docs_df.select("doc_id", "text")
    with Workspace(docs_df.sparkSession) as workspace:
        hits_df = workspace.table(_find_anchor_hits(texts_df, matcher))
        runs_df = map_text_batches(
            texts_df.join(hits_df, "doc_id"), matcher.cut, _RUNS_SCHEMA
        )
        unique_ranges_df = group_ranges_by_document(
            find_unique_windows(
                runs_df, matcher.extend, [matcher.split], bucket_runs, workspace
            )
        )
        matches_df = hits_df.join(unique_ranges_df, "doc_id", "left")
        matches_df = workspace.result(
            matches_df.select(
                "doc_id", F.struct("hits", "starts", "ends").alias("spans")
            )
        )

    joined_df = docs_df.drop("spans").join(matches_df, "doc_id", "left")
    return with_computed_columns(
        joined_df, matcher.remove, f"text string, n_words bigint, spans {SPANS_TYPE}"
    )
