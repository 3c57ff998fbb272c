"""Helpers for paths, writes and commit markers (JSON files that record a completed unit of work).

Data is written before its marker, and readers only use data that has a marker. This makes it safe
to interrupt a job at any point.
"""

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme and a trailing slash."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def validate_no_input_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ValueError if the output path equals or contains an input path, which an overwrite would destroy."""
    if overlapping_paths := [
        path
        for path in input_paths
        if qualify_path(spark, path).startswith(qualify_path(spark, output_path))
    ]:
        raise ValueError(
            f"overwriting {output_path} would destroy the input {overlapping_paths[0]}"
        )


def write_marker(spark: SparkSession, path: str, metadata: dict) -> None:
    """Atomically create a commit marker. An existing marker is never overwritten."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already created {path}")


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Return a commit marker's metadata, or None if the marker does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_folder(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted entry names that fully match a regex, or an empty list if the directory does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if re.fullmatch(pattern, name))


def observe_metrics(
    df: DataFrame, action: Callable[[DataFrame], object], *metrics: Column
) -> dict:
    """Run an action, usually a write, and collect aggregate metrics in the same pass."""
    observation = Observation()
    action(df.observe(observation, *metrics))
    return observation.get


def observe_row_count(df: DataFrame, action: Callable[[DataFrame], object]) -> int:
    return observe_metrics(df, action, F.count("*").alias("rows")).get("rows", 0)


def overwrite_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, "overwrite", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
