"""Merge monthly statistics into a single table without replaying any games."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.outcomes import pooled_stats_aggs
from plyworks.functions.text import pack_short_string, unpack_short_string
from plyworks.operators.statistics import (
    STATS_SCHEMA,
    merge_stats_with_month_count,
    merge_stats,
)
from plyworks.sources.files import overwrite_table
from plyworks.sources.keyed import KeyedTable
from plyworks.sources.monthly import MonthlyTable, validate_months

log = logging.getLogger(__name__)


def merge_all_months(store: MonthlyTable, path: str) -> DataFrame:
    """Overwrite a table with all months merged and return it. Raise if any month is incomplete."""
    store.check_finished()
    return overwrite_table(merge_stats(store.read()), path)


def merge_months(
    store: MonthlyTable, months: Sequence[str], path: str
) -> tuple[DataFrame, list[str]]:
    """Overwrite a table with the given months merged, counting each once. Return it and the missing months."""
    store.check_finished(months)
    finished_months = store.finished(months)
    if missing_months := [
        month for month in validate_months(months) if month not in finished_months
    ]:
        log.warning("%s has no statistics for %s", store.root, missing_months)
    return (
        overwrite_table(
            merge_stats_with_month_count(store.read(finished_months)), path
        ),
        missing_months,
    )


def open_cumulative_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the cumulative statistics table, which tracks the `last_month` that contributed to each position."""

    def merge_by_position(df: DataFrame) -> DataFrame:
        last_month = unpack_short_string(F.max(pack_short_string("last_month")))
        return df.groupBy("position").agg(
            *pooled_stats_aggs(), last_month.alias("last_month")
        )

    return KeyedTable(
        spark, root, f"{STATS_SCHEMA}, last_month string", merge_by_position
    )


def merge_incremental(
    table: KeyedTable, monthly_stats: DataFrame, batch_id: str
) -> bool:
    """Upsert statistics with a `month_key` into the cumulative table, unless `batch_id` was already applied."""
    updates = monthly_stats.select(
        "position", "total", "result", F.col("month_key").alias("last_month")
    )
    applied = table.upsert(updates, batch_id)
    log.info("%s %s", "applied" if applied else "skipped the already applied", batch_id)
    return applied


def merge_month_incremental(table: KeyedTable, store: MonthlyTable, month: str) -> bool:
    """Run `merge_incremental` for one stored month. Raise if it is incomplete, so it is not recorded as applied."""
    if not store.finished([month]):
        raise ValueError(f"{store.root} has no finished statistics for {month}")
    return merge_incremental(table, store.read([month]), month)
