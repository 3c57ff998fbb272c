"""Read downloaded files into the landing table schemas, one row per file.

A file's modification time is used as its arrival time, and the hash of its path as its ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_whole_files(spark: SparkSession, path_glob: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(path_glob)
    return files_df.withColumns(
        {
            "id": F.xxhash64("path"),
            "text": F.make_valid_utf8(F.col("content").cast("string")),
        }
    )


def _path_segment(index_from_end: int) -> Column:
    return F.split_part("path", F.lit("/"), F.lit(-index_from_end))


def read_title_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read `title_lists` from responses saved as `folder/<title>/<any name>.json`."""
    files_df = _read_whole_files(spark, f"{folder}/*/*.json").select(
        "id", _path_segment(2), "modificationTime", "text"
    )
    return files_df.toDF("list_id", "title", "fetched_at", "payload")


def read_player_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read `player_archives` from responses saved as `folder/<YYYY-MM>/<username>/<any name>.json`."""
    files_df = _read_whole_files(spark, f"{folder}/*/*/*.json")
    archives_df = files_df.select(
        "id", _path_segment(2), _path_segment(3), "modificationTime", "text"
    )
    return archives_df.toDF(
        "fetch_id", "username", "month_key", "fetched_at", "payload"
    )


def read_labelled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `labelled_files` from `folder/<any name>.csv`."""
    files_df = _read_whole_files(spark, f"{folder}/*.csv").select(
        "id", _path_segment(1), "text"
    )
    return files_df.toDF("file_id", "file_name", "content")


READERS = {
    "title_lists": read_title_lists,
    "player_archives": read_player_archives,
    "labelled_files": read_labelled_files,
}
