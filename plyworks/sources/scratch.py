"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever is put there outlives any executor. A `Workspace` removes its own tables. All else stays, since a
returned DataFrame may read it at any time: give the folder a retention rule.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from plyworks.session import setting
from plyworks.sources.files import get_fs_and_path, overwrite_table


def _get_scratch_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="plyworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse or to truncate its lineage in a loop."""
    _get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(
    df: DataFrame, partition_by: list[str] | None = None
) -> DataFrame:
    """Like `checkpoint`, but write Parquet to enable column pruning and accurate size statistics."""
    return overwrite_table(df, new_folder(df.sparkSession, "table"), partition_by)


class Workspace:
    """Context manager for a job's temporary tables, stored in a new directory that is deleted on exit.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak shuffle disk usage
    depends on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "workspace")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def table(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Materialize a DataFrame as a temporary table, readable until the `with` block exits."""
        return self._write(df, f"{self._folder}/{uuid.uuid4().hex}", partition_by)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that persists after the `with` block exits."""
        return self._write(df, new_folder(self._spark, "table"))

    def _write(
        self, df: DataFrame, path: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        with setting(
            self._spark,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            return overwrite_table(df, path, partition_by)
