"""Tables partitioned by month (`year=2025/month=03`) so that each month can be reprocessed independently."""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks.sources.csv_files import GAMES_CSV_OPTIONS, GAMES_SCHEMA
from plyworks.sources.files import (
    list_folder,
    observe_metrics,
    read_marker,
    write_marker,
)

MONTHS_PER_TASK = 12  # Above this, rebalance by month first so tasks do not each write a file to every partition

_FINISHED = "_FINISHED"


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the distinct months in chronological order. Raise ValueError if any is not in YYYY-MM format."""
    months = set(months)
    if malformed := [
        month
        for month in months
        if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", str(month))
    ]:
        raise ValueError(f"months must be written YYYY-MM, not {malformed}")
    return sorted(months)


def month_key(year: int | str, month: int | str) -> str:
    return validate_months([f"{int(year):04d}-{int(month):02d}"])[0]


def collect_month_keys(df: DataFrame) -> list[str]:
    """Return the sorted distinct `month_key` values. Their cardinality is low, so collecting them is safe."""
    return validate_months(
        row.month_key for row in df.select("month_key").distinct().collect()
    )


def split_month_key(df: DataFrame) -> DataFrame:
    """Replace `month_key` with the partition columns `year` and `month`."""
    partition_cols = {
        "year": F.substring("month_key", 1, 4),
        "month": F.substring("month_key", 6, 2),
    }
    return df.withColumns(partition_cols).drop("month_key")


def join_month_key(df: DataFrame) -> DataFrame:
    return df.select(F.concat_ws("-", "year", "month").alias("month_key"), "*").drop(
        "year", "month"
    )


class MonthlyTable:
    """A month-partitioned table. A partition is finished, and visible to `read`, only once it has a commit marker."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self._schema = schema
        self._format = file_format
        self._options = options

    def folder(self, month: str) -> str:
        return f"{self.root}/year={month[:4]}/month={month[5:]}"

    def _started(self) -> list[str]:
        return [
            f"{year[5:]}-{month[6:]}"
            for year in list_folder(self.spark, self.root, "year=[0-9]{4}")
            for month in list_folder(
                self.spark, f"{self.root}/{year}", "month=[0-9]{2}"
            )
        ]

    def unfinished(self) -> list[str]:
        """Return the months whose write is in progress or was interrupted."""
        return sorted(set(self._started()) - self.finished().keys())

    def check_finished(self, months: Collection[str] | None = None) -> None:
        """Raise if any of `months` (default: all) is unfinished, since downstream output would be incomplete."""
        if unfinished_months := [
            month for month in self.unfinished() if months is None or month in months
        ]:
            raise RuntimeError(
                f"{self.root} has the unfinished months {unfinished_months}; complete the stopped job first"
            )

    def finished(self, months: Iterable[str] | None = None) -> dict[str, dict]:
        """Return the commit metadata for each finished month in `months` (default: all)."""
        months = self._started() if months is None else months
        metadata_by_month = {
            month: read_marker(self.spark, f"{self.folder(month)}/{_FINISHED}")
            for month in validate_months(months)
        }
        return {
            month: metadata
            for month, metadata in metadata_by_month.items()
            if metadata is not None
        }

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the finished months, with `month_key` as the first column. Files in other partitions are not listed."""
        reader = self.spark.read.schema(
            f"{self._schema}, year string, month string"
        ).options(**self._options)
        partition_paths = [self.folder(month) for month in self.finished(months)]
        return join_month_key(
            (reader.option("basePath", self.root) if partition_paths else reader).load(
                partition_paths, self._format
            )
        )

    def write_files(self, df: DataFrame, months: Iterable[str]) -> dict[str, int]:
        """Overwrite the given partitions in one job without committing them, and return the row count per month."""
        if not (months := validate_months(months)):
            return {}
        output_df = df.filter(F.col("month_key").isin(months)).select(
            "month_key", *StructType.fromDDL(self._schema).names
        )
        if len(months) > MONTHS_PER_TASK:
            output_df = output_df.hint("rebalance", "month_key")

        def write_partitions(observed_df: DataFrame) -> None:
            writer = split_month_key(observed_df).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.save(
                self.root, self._format, "overwrite", ["year", "month"], **self._options
            )

        metrics = observe_metrics(
            output_df,
            write_partitions,
            *(F.expr(f"count_if(month_key = '{key}') AS `{key}`") for key in months),
        )
        row_counts = {month: metrics.get(month, 0) for month in months}
        # Dynamic partition overwrite skips months with no rows, so clear those explicitly.
        for month in months:
            if not row_counts[month]:
                empty_df = output_df.drop("month_key").limit(0)
                empty_df.write.save(
                    self.folder(month), self._format, "overwrite", **self._options
                )
        return row_counts

    def overwrite(
        self, df: DataFrame, months: Iterable[str], **metadata: object
    ) -> dict[str, int]:
        """Overwrite and commit only the given partitions, and return the row count per month."""
        row_counts = self.write_files(df, months)
        for month, row_count in row_counts.items():
            write_marker(
                self.spark,
                f"{self.folder(month)}/{_FINISHED}",
                {"rows": row_count, **metadata},
            )
        return row_counts


class GameFiles(MonthlyTable):
    """Collected games stored as CSV, with non-null `uuid` and `pgn` columns."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, GAMES_SCHEMA, "csv", **GAMES_CSV_OPTIONS)

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        return super().read(months).fillna("", ["uuid", "pgn"])


class GameStore(MonthlyTable):
    """Games stored as Parquet, with a SHA-256 `digest` so they can be compared without reading the PGN text."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{GAMES_SCHEMA}, digest binary")

    @staticmethod
    def with_digest(games: DataFrame) -> DataFrame:
        return games.withColumn("digest", F.unhex(F.sha2("pgn", 256)))

    def write_files(self, df: DataFrame, months: Iterable[str]) -> dict[str, int]:
        return super().write_files(self.with_digest(df), months)
