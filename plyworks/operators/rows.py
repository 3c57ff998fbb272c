"""Generic helpers to create, filter, index and rank rows. None of them sorts a whole table in one task."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BUCKETS_PER_PASS = 2048


def report(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_with_index(
    df: DataFrame, array_col: str, index_col: str, element_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with its zero-based index.

    For a plain `posexplode` Spark infers a filter on the array's size, which evaluates an
    expensive array expression twice. `posexplode_outer` avoids the inferred filter.
    """
    return df.select(
        "*", F.posexplode_outer(array_col).alias(index_col, element_col)
    ).where(F.isnotnull(index_col))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark would push a plain filter below the projection, duplicating the expressions and
    evaluating them twice. It does not push down a generator.
    """
    return df.withColumn(
        "_passes", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_passes")


def get_top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows with their one-based rank as `place`. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def select_values_at_ranks(
    df: DataFrame, column: str, ranks: Iterable[int], low: float, high: float
) -> dict[int, float]:
    """Return the exact values at a few zero-based ranks among the finite values from `low` to `high`.

    Each pass builds an equal-width histogram of every unresolved range, and narrows the range to the bucket
    containing its rank. Only bucket aggregates are shuffled, and a search ends once its values are all equal.
    """
    value = F.col(column)

    def assign_bucket(range_index: int, lower: float, upper: float) -> Column:
        scale = 1.0 if math.isfinite(upper - lower) else 0.5
        fraction = (value * scale - lower * scale) / (upper * scale - lower * scale)
        return F.when(
            value.between(lower, upper),
            F.floor((2 * range_index + fraction) * _BUCKETS_PER_PASS),
        )

    searches = {rank: (low, high, rank) for rank in ranks}
    while ranges := {
        (lower, upper) for lower, upper, _ in searches.values() if lower < upper
    }:
        bucket = F.coalesce(
            *(
                assign_bucket(range_index, *bounds)
                for range_index, bounds in enumerate(ranges)
            )
        )
        bucketed_df = df.withColumn("slice", bucket).where(F.isnotnull("slice"))
        histogram = sorted(
            bucketed_df.groupBy("slice")
            .agg(F.min(value), F.max(value), F.count("*"))
            .collect()
        )
        for rank, (lower, upper, offset) in searches.items():
            for _, bucket_min, bucket_max, count in histogram:
                if lower <= bucket_min <= upper:
                    if offset < count:
                        searches[rank] = (bucket_min, bucket_max, offset)
                        break
                    offset -= count
    return {rank: lower for rank, (lower, _, _) in searches.items()}
