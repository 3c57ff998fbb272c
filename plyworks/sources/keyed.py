"""A Parquet table with atomic, exactly-once upserts."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.joins import fits_broadcast
from plyworks.sources.files import (
    observe_row_count,
    list_folder,
    read_marker,
    write_marker,
)

MAX_PARTS = 256


class KeyedTable:
    """A merge-on-read table keyed by its first column. The `merge` function combines rows with the same key.

    Rewriting a large table for every small upsert would be too expensive, so an upsert normally writes
    only a delta part, and readers apply `merge`. Once the deltas hold as many rows as the base part, or
    the part count reaches `MAX_PARTS`, the upsert compacts the table instead.

    Each upsert writes a new directory and then a versioned commit marker listing the active parts, so an
    interrupted upsert is either fully applied or not at all. `superseded` directories are retained
    because readers may still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schema = schema
        self._merge = merge
        self._version = int(
            max(list_folder(spark, f"{self.root}/versions", "[0-9]+"), default=0)
        )

    def _marker(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}"

    def _latest(self) -> dict:
        while read_marker(self.spark, self._marker(self._version + 1)):
            self._version += 1
        return read_marker(self.spark, self._marker(self._version)) or {
            "version": 0,
            "parts": {},
            "applied": {},
        }

    def _stored(self, spark: SparkSession, parts: Iterable[str]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            *(f"{self.root}/{part}" for part in parts)
        )

    def applied(self) -> dict[str, int]:
        """Return the highest committed sequence number for each source."""
        return self._latest()["applied"]

    def read(self) -> DataFrame:
        """Return the merged table. If the delta keys fit in a broadcast, rows with other keys are not shuffled."""
        parts = list(self._latest()["parts"])
        base_df = self._stored(self.spark, parts[:1])
        delta_df = self._stored(self.spark, parts[1:])
        if len(parts) <= 1:
            return base_df
        delta_keys_df = delta_df.select(delta_df[0].alias("changed_key"))
        if not fits_broadcast(delta_keys_df):
            return self._merge(base_df.union(delta_df))
        join_condition = base_df[0].eqNullSafe(F.col("changed_key"))
        changed_df, unchanged_df = (
            base_df.join(F.broadcast(delta_keys_df), join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(self._merge(changed_df.union(delta_df)))

    def superseded(self) -> list[str]:
        """Return the obsolete part directories. They can be deleted once readers of older versions have finished."""
        latest_commit = self._latest()
        all_parts = list_folder(self.spark, self.root, "part-[0-9]+-.*")
        unreferenced_parts = (
            part for part in all_parts if part not in latest_commit["parts"]
        )
        return [
            f"{self.root}/{part}"
            for part in unreferenced_parts
            if int(part.split("-")[1]) <= latest_commit["version"]
        ]

    def upsert(self, updates_df: DataFrame, source: str, sequence: int = 0) -> bool:
        """Merge rows into the table, unless `source` has already committed this `sequence` or a later one."""
        latest_commit = self._latest()
        spark = updates_df.sparkSession
        if latest_commit["applied"].get(source, -1) >= sequence:
            return False
        parts = latest_commit["parts"]
        base_row_count, *delta_row_counts = parts.values() or [0]
        if sum(delta_row_counts) >= base_row_count or len(parts) >= MAX_PARTS:
            updates_df = self._merge(self._stored(spark, parts).unionByName(updates_df))
            parts = {}

        version = latest_commit["version"] + 1
        part = f"part-{version:010d}-{uuid.uuid4().hex}"
        row_count = observe_row_count(
            updates_df, lambda df: df.write.parquet(f"{self.root}/{part}")
        )
        metadata = {
            "version": version,
            "parts": parts | {part: row_count},
            "applied": latest_commit["applied"] | {source: sequence},
        }
        write_marker(spark, self._marker(version), metadata)
        return True
