"""Store an evaluator network as a table, with one row per tensor row: `tensor`, `row_no` and `weights`."""

from collections.abc import Iterable
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.text import is_finite
from plyworks.kernels.network import EMBEDDING_NAMES, NUM_FEATURES, dense_shapes
from plyworks.session import setting

Network = dict[str, np.ndarray]

DEFAULT_WIDTH = 256
MAX_WIDTH = (
    1024  # 336 MB of weights; this caps the data that training collects or broadcasts
)


class InvalidWeightsError(ValueError):
    """Raised when a weights table does not contain exactly one complete network with finite values."""


def tensor_shapes(width: int) -> dict[str, tuple[int, int]]:
    if not 1 <= width <= MAX_WIDTH:
        raise InvalidWeightsError(
            f"the width must be between 1 and {MAX_WIDTH}, not {width}"
        )
    return dict.fromkeys(EMBEDDING_NAMES, (NUM_FEATURES, width)) | dense_shapes(width)


def init_random_network(width: int = DEFAULT_WIDTH, seed: int = 0) -> Network:
    """Initialize uniform random weights. Embeddings start small so features unseen in training add little noise."""
    rng, network = np.random.default_rng(seed), {}
    for name, shape in tensor_shapes(width).items():
        bound = shape[1] ** -0.5 if name.endswith("weight") else 0.02
        network[name] = rng.random(shape, np.float32)
        network[name] *= 2 * bound
        network[name] -= bound
    return network


def create_weights_table(
    spark: SparkSession, tensors: Network, model_name: str
) -> DataFrame:
    tables = []
    for name, values in tensors.items():
        row_indices = np.arange(len(values) + 1, dtype=np.int32)
        name_cols = {
            "model_name": pa.repeat(model_name, len(values)),
            "tensor": pa.repeat(name, len(values)),
        }
        weight_rows = pa.ListArray.from_arrays(
            row_indices * values.shape[1], values.ravel()
        )
        tables.append(
            pa.table(name_cols | {"row_no": row_indices[:-1], "weights": weight_rows})
        )
    # Drop empty tables: Spark stops reading an Arrow table at its first empty chunk.
    return spark.createDataFrame(pa.concat_tables(filter(len, tables)))


def small_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use smaller file splits. Weights compress so well that Spark would read a network in one task."""
    return setting(spark, "spark.sql.files.openCostInBytes", "64k")


def _validate_row_counts(row_counts: dict[str, int]) -> None:
    if unknown := row_counts.keys() - tensor_shapes(1).keys():
        raise InvalidWeightsError(f"unknown tensors: {unknown}")
    for name, (expected_rows, _) in tensor_shapes(1).items():
        if row_counts.get(name, 0) != expected_rows:
            raise InvalidWeightsError(
                f"{name} has {row_counts.get(name, 0)} rows instead of {expected_rows}"
            )


def extract_tensor(table: pa.Table, name: str, shape: tuple[int, int]) -> np.ndarray:
    """Extract one tensor from an Arrow table, validating its shape and that all values are finite."""
    rows = table.filter(pc.field("tensor") == name).sort_by("row_no")
    if not np.array_equal(rows["row_no"], np.arange(shape[0])):
        raise InvalidWeightsError(
            f"{name} must have the rows 0 to {shape[0] - 1}, each once"
        )
    values = pc.list_flatten(rows["weights"]).to_numpy()
    if (
        pc.list_value_length(rows["weights"]).to_numpy() != shape[1]
    ).any() or not np.isfinite(values).all():
        raise InvalidWeightsError(
            f"every row of {name} must have {shape[1]} finite values"
        )
    return values.reshape(shape)


def collect_tensors(weights: DataFrame, with_embeddings: bool = True) -> Network:
    """Validate a weights table and collect its tensors, or only the dense layers, to the driver.

    To bound driver memory, row counts are validated first and each row is truncated to one value past
    its maximum length, which is enough to detect oversized rows.
    """
    _validate_row_counts(dict(weights.groupBy("tensor").count().collect()))

    def collect_rows(names: Iterable[str], max_length: int) -> pa.Table:
        rows = weights.filter(F.col("tensor").isin(*names))
        return rows.select(
            "tensor", "row_no", F.slice("weights", 1, max_length + 1).alias("weights")
        ).toArrow()

    table = collect_rows(dense_shapes(1), 2 * MAX_WIDTH + 1)
    width = (
        len(
            table.filter(pc.field("tensor") == "dense1_weight")["weights"][0].as_py()
            or ()
        )
        // 2
    )
    shapes = tensor_shapes(width)
    if with_embeddings:
        table = pa.concat_tables([table, collect_rows(EMBEDDING_NAMES, width)])
    collected_shapes = shapes if with_embeddings else dense_shapes(width)
    return {
        name: extract_tensor(table, name, shape)
        for name, shape in collected_shapes.items()
    }


def describe_tensors(weights: DataFrame) -> DataFrame:
    """Summarize size and magnitude per `model_name` and `tensor`, with a `sound` validity flag.

    `sound` is true if the rows are numbered consecutively from 0, have equal length and contain only finite values.
    """
    values, row_count = F.col("weights"), F.count("*")
    sum_of_squares = F.aggregate(
        values.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    row_stats = weights.select(
        "model_name",
        "tensor",
        "row_no",
        F.array_size(values).alias("width"),
        F.array_size(F.array_remove(values, F.lit(0).cast("float"))).alias("nonzero"),
        F.greatest(F.abs(F.array_max(values)), F.abs(F.array_min(values)))
        .cast("double")
        .alias("largest"),
        sum_of_squares.alias("squares"),
    )
    is_contiguous = (
        (F.min("row_no") == 0)
        & (F.max("row_no") == row_count - 1)
        & (F.count_distinct("row_no") == row_count)
    )
    return row_stats.groupBy("model_name", "tensor").agg(
        row_count.alias("n_rows"),
        F.max("width").alias("width"),
        F.sum("width").alias("n_values"),
        F.sum("nonzero").alias("n_nonzero"),
        F.max("largest").alias("max_abs"),
        F.sqrt(F.sum("squares")).alias("l2_norm"),
        (
            is_contiguous
            & (F.min("width") == F.max("width"))
            & (F.count_if(is_finite("squares")) == row_count)
        ).alias("sound"),
    )


def validate_tensor_summary(summaries: list[Row]) -> None:
    """Raise unless a network's `describe_tensors` rows show that it is complete, correctly shaped and valid."""
    _validate_row_counts({summary.tensor: summary.n_rows for summary in summaries})
    shapes = tensor_shapes(
        next(
            summary.width or 0
            for summary in summaries
            if summary.tensor == EMBEDDING_NAMES[0]
        )
    )
    for summary in summaries:
        n_rows, width = shapes[summary.tensor]
        if not summary.sound or summary.width != width:
            raise InvalidWeightsError(
                f"{summary.tensor} must have the rows 0 to {n_rows - 1}, each with {width} finite values"
            )
