"""Read and write evaluator weights as Parquet tables of `model_name`, `tensor`, `row_no` and `weights`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.sources.tables import SCHEMAS


def write_weights(weights_df: DataFrame, path: str) -> None:
    weights_df.write.mode("overwrite").parquet(path)


def read_weights(
    spark: SparkSession, *paths: str, model_name: str | None = None
) -> DataFrame:
    """Read the tensor rows at the given paths, optionally filtered by `model_name`."""
    weights_df = spark.read.schema(SCHEMAS["model_weights"]).parquet(*paths)
    return (
        weights_df
        if model_name is None
        else weights_df.filter(F.col("model_name") == model_name)
    )
