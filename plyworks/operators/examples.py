"""Build training examples for the evaluator from labelled positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import fen, halfkp
from plyworks.functions.text import is_finite
from plyworks.operators.rows import filter_without_pushdown
from plyworks.sources.scratch import checkpoint

BATCH_SIZE = 32
EPOCHS = 5
_BUCKET_BITS = 14


def _add_features(boards: DataFrame) -> DataFrame:
    with_pieces = boards.withColumns(
        {
            "pieces": halfkp.piece_squares("squares"),
            "white_king": halfkp.king_square("squares", white=True),
            "black_king": halfkp.king_square("squares", white=False),
        }
    )
    return with_pieces.select(
        *boards.drop("squares").columns,
        halfkp.features("pieces", F.col("white_king"), white=True).alias("white_idx"),
        halfkp.features("pieces", F.col("black_king"), white=False).alias("black_idx"),
    )


def with_features(positions: DataFrame) -> DataFrame:
    """Add `white_idx` and `black_idx`, the HalfKP features of `position`; null if it is malformed."""
    return _add_features(positions.withColumn("squares", fen.squares("position")))


def has_features(squares: Column) -> Column:
    """Check that both feature lists are non-empty, i.e. the board has both kings and at least one other piece."""
    return squares.contains("K") & squares.contains("k") & squares.rlike("[^1Kk]")


def trainable(labelled: DataFrame) -> DataFrame:
    """Filter to rows with a finite label and a valid position with features for both sides, and add `squares`."""
    boards = labelled.filter(is_finite("result")).withColumn(
        "squares", fen.squares("position")
    )
    return filter_without_pushdown(boards, has_features(F.col("squares")))


def build_training_examples(
    labelled: DataFrame, keep_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return `white_idx`, `black_idx` and a single-precision `label` for each `trainable` row."""
    examples = _add_features(trainable(labelled))
    return examples.select(
        *keep_cols,
        "white_idx",
        "black_idx",
        F.col("result").cast("float").alias("label"),
    )


def compute_feature_usage(examples: DataFrame) -> DataFrame:
    """Compute the example count and mean label for each observed side and feature."""
    renamed = examples.withColumnsRenamed({"white_idx": "white", "black_idx": "black"})
    unpivoted = renamed.unpivot("label", ["white", "black"], "side", "features")
    exploded = unpivoted.select("side", F.explode("features").alias("feature"), "label")
    return exploded.groupBy("side", "feature").agg(
        F.count("*").alias("examples"), F.avg("label").alias("mean_label")
    )


def shuffle_key(key: str, seed: int, epoch: Column) -> Column:
    """Return an example's sort key for an epoch. Hashing keeps the order deterministic across task retries."""
    return F.xxhash64(F.lit(seed).cast("bigint"), epoch.cast("bigint"), key)


def assign_epoch_batches(
    examples: DataFrame,
    seed: int = 0,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    key: str = "row_id",
) -> DataFrame:
    """Assign each example a `batch_no` and `slot` from a global random ordering per epoch.

    The leading bits of the sort key split the ordering into 16,384 uniform buckets, whose rows are numbered
    independently. Only the bucket counts are combined, to compute each bucket's starting offset.
    """
    epoch_col = F.explode(F.lit(list(range(1, epochs + 1))))
    epoch_rows = checkpoint(examples.select(key)).withColumn("epoch", epoch_col)
    epoch_rows = epoch_rows.withColumn("draw", shuffle_key(key, seed, F.col("epoch")))
    epoch_rows = epoch_rows.withColumn(
        "bucket", F.shiftright("draw", 64 - _BUCKET_BITS)
    )
    offset = F.sum("count").over(Window.partitionBy("epoch").orderBy("bucket")) - F.col(
        "count"
    )
    buckets = (
        epoch_rows.groupBy("epoch", "bucket")
        .count()
        .select("epoch", "bucket", offset.alias("earlier"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("epoch", "bucket").orderBy("draw", key))
        - 1
    )
    # A sort-merge join shares its shuffle with the window. Without the hint, Spark might broadcast the examples.
    joined = epoch_rows.join(buckets.hint("merge"), ["epoch", "bucket"])
    indexed = joined.withColumn("place", F.col("earlier") + index_in_bucket)
    return indexed.select(
        "epoch",
        key,
        F.call_function("div", F.col("place"), F.lit(batch_size)).alias("batch_no"),
        (F.col("place") % batch_size).cast("int").alias("slot"),
    )
