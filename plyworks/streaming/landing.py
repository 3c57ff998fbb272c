"""Stream Parquet files as they arrive in a landing directory."""

from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


class StreamJob(Protocol):
    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter: ...

    def read(self) -> DataFrame: ...


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType | str, batch_bytes: int = 0
) -> DataFrame:
    """Stream a directory's files in arrival order. A nonzero `batch_bytes` limits the micro-batch size."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill_from_table(
    job: StreamJob,
    df: DataFrame,
    arrival_col: str,
    landing_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Backfill a new streaming job from an existing table and return the job's output.

    Rows are written unchanged to the initially empty `landing_dir` in `arrival_col` order, in batches of
    roughly equal size; rows with the same `arrival_col` value go in the same batch. The job resumes from its
    checkpoint for each batch, and can then continue with any new files in that directory.
    """
    arrival = F.col(arrival_col)
    boundaries = set()
    if quantiles := [i / num_batches for i in range(1, num_batches)]:
        boundaries.update(
            df.agg(F.percentile_approx(arrival, quantiles)).first()[0] or ()
        )
    cumulative_filters = [
        F.lit(False),
        *(arrival <= boundary for boundary in sorted(boundaries)),
        F.lit(True),
    ]
    writer = None
    for previous_filter, current_filter in pairwise(cumulative_filters):
        df.filter(current_filter & ~previous_filter).write.mode("append").parquet(
            landing_dir
        )
        writer = writer or job.writer(
            read_landing_stream(df.sparkSession, landing_dir, df.schema)
        )
        run_available_now(writer)
    return job.read()
