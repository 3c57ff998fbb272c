"""Shared DataFrame helpers for Arrow batch processing, deduplication and salted joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plyworks.llm.arrays import lengths_to_offsets, run_offsets
from plyworks.operators.joins import LookupJoin

CACHE_BATCH_BYTES = (
    1 << 18
)  # small enough for a text batch's working arrays to fit in the CPU cache
DICTIONARY_BATCH_BYTES = (
    1 << 24
)  # large enough for most words in a text batch to be repeats

Batches = Iterable[pa.RecordBatch]


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null ID and keep one row per ID, the greatest by `order_by`.

    Duplicates are first checked on the ID column alone, so full rows are not shuffled when IDs are unique.
    """
    valid_df = df.withColumn(id_column, F.col(id_column).cast("bigint")).where(
        F.isnotnull(id_column)
    )
    if not valid_df.groupBy(id_column).count().where(F.col("count") > 1).count():
        return valid_df
    return (
        valid_df.groupBy(id_column)
        .agg(F.max_by(F.struct("*"), F.struct(*order_by)).alias("row"))
        .select("row.*")
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_column: str,
    how: str = "inner",
    size: str = "size",
) -> DataFrame:
    """Join each row to its group on `key`, using the row counts in the `size` column of `groups` to salt hot keys."""
    return LookupJoin(groups, key, [salt_column], small=False, weight=size).join(
        df, groups, how
    )


def slice_batches(batches: Batches, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about `size` bytes in `column`."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column].cast(pa.large_binary()))
            .fill_null(0)
            .to_numpy()
        )
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches."""
    buffered = []
    for batch in batches:
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or buffered and buffered[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    column_names = df.columns
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch.rename_columns(column_names) for batch in batches if len(batch)
        ):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Spark reuses the Python worker across tasks, so release the memory cached by Arrow's allocator.
        pa.default_memory_pool().release_unused()

    # Use placeholder column names, since Spark would parse dots in the originals as nested field access.
    return df.toDF(*(f"column_{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column="text",
    size=CACHE_BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches with about `size` bytes in `column`, producing the columns of `schema`."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column, size)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str,
) -> DataFrame:
    """Like `map_text_batches`, but each batch holds complete groups, so many small groups share one call."""
    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned_df,
        lambda batches: map(
            func,
            align_batches_to_groups(
                slice_batches(batches, column, CACHE_BATCH_BYTES), key
            ),
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    size: int = CACHE_BATCH_BYTES,
    without: Sequence[str] = (),
) -> DataFrame:
    """Append the `schema` columns computed by `func`, dropping input columns of the same name or listed in `without`."""
    added_schema = StructType.fromDDL(schema)
    dropped_names = {name.lower() for name in [*added_schema.names, *without]}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_names
    ]

    def append_columns(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, column, size):
            yield [*batch.select(passthrough_indices).columns, *func(batch)]

    return map_batches(
        df,
        append_columns,
        StructType([*(df.schema[i] for i in passthrough_indices), *added_schema]),
    )
