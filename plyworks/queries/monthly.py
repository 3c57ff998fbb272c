"""Queries that build, rebuild and merge the monthly statistics."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.outcomes import outcome_sum
from plyworks.operators.games import filter_valid_games
from plyworks.operators.roster import DEFAULT_TITLES
from plyworks.operators.rows import report
from plyworks.operators.statistics import monthly_stats
from plyworks.plans import merging, monthly
from plyworks.sources.monthly import GameFiles, MonthlyTable, collect_month_keys
from plyworks.sources.scratch import new_folder, checkpoint_as_parquet
from plyworks.sources.tables import read_table

# Default months to merge. Neither the order nor the duplicate month affects the result.
SELECTED_MONTHS = (
    "2024-08",
    "2024-07",
    "2024-06",
    "2024-05",
    "2024-04",
    "2024-03",
    "2024-02",
    "2024-01",
    "2024-08",
)

# Default schedule as (month, run time) pairs. The last run has no cutoff, so it sees all landed data.
RUNS = (
    ("2025-03", datetime(2025, 4, 1, tzinfo=UTC)),
    ("2025-04", datetime(2025, 5, 1, tzinfo=UTC)),
    ("2025-03", None),
)


def _create_stats_store(spark: SparkSession) -> MonthlyTable:
    return monthly.open_stats_store(spark, new_folder(spark, "monthly-stats"))


def _build_history_store(spark: SparkSession, data_dir: str) -> MonthlyTable:
    history_df = read_table(spark, data_dir, "stats_history")
    store = _create_stats_store(spark)
    store.overwrite(history_df, collect_month_keys(history_df))
    return store


def monthly_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: compute each position's occurrence count and mean result from the monthly game files.

    Columns: month_key, position, total, result.
    """
    raw_games_df = read_table(spark, data_dir, "raw_games")
    months = collect_month_keys(raw_games_df)
    game_files = GameFiles(spark, new_folder(spark, "games"))
    game_files.overwrite(filter_valid_games(raw_games_df), months)
    store = _create_stats_store(spark)
    quarantine = monthly.open_quarantine_store(spark, new_folder(spark, "quarantine"))
    monthly.build_months(game_files.read(months), months, store, quarantine)
    return store.read()


def roster_to_monthly_stats(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = DEFAULT_TITLES
) -> DataFrame:
    """Build the roster, games and monthly statistics for the given titles in one restartable pipeline run.

    Columns: month_key, position, total, result.
    """
    output_dir = new_folder(spark, "run")
    months = collect_month_keys(read_table(spark, data_dir, "player_archives"))
    monthly.run_monthly_stats_pipeline(spark, data_dir, output_dir, months, titles)
    return monthly.open_stats_store(spark, f"{output_dir}/stats").read()


def run_month_after_month(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[str, datetime | None]] = RUNS,
) -> DataFrame:
    """Simulate scheduled runs into one output directory, and return a full statistics snapshot after each run.

    Each run sees only the responses fetched before its run time.

    Columns: run_no, month_key, position, total, result.
    """
    landing_dir = new_folder(spark, "landing")
    output_dir = new_folder(spark, "run")
    store = monthly.open_stats_store(spark, f"{output_dir}/stats")
    is_landed = F.lit(False)
    snapshots = []
    for run_no, (month, run_time) in enumerate(runs, 1):
        was_landed = is_landed
        is_landed = F.col("fetched_at") < run_time if run_time else F.lit(True)
        for table_name in ("title_lists", "player_archives"):
            new_rows_df = read_table(spark, data_dir, table_name).filter(
                is_landed & ~was_landed
            )
            new_rows_df.write.parquet(f"{landing_dir}/{table_name}.parquet", "append")
        monthly.run_monthly_stats_pipeline(spark, landing_dir, output_dir, [month])
        snapshots.append(
            checkpoint_as_parquet(
                store.read().select(F.lit(run_no).alias("run_no"), "*")
            )
        )
    return reduce(DataFrame.union, snapshots)


def rebuild_one_month(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 3
) -> DataFrame:
    """Build each month from games landed by month end, then rebuild one month to include late-arriving games.

    Columns: month_key, position, total, result.
    """
    raw_games_df = read_table(spark, data_dir, "raw_games")
    store = _create_stats_store(spark)
    month_end = (
        F.unix_date(F.add_months(F.col("month_key").cast("date"), 1)).cast("bigint")
        * 86_400
    )
    monthly.build_months(
        raw_games_df.filter(F.unix_seconds("landed_at") < month_end),
        collect_month_keys(raw_games_df),
        store,
    )
    monthly.rebuild_month(raw_games_df, year, month, store)
    return store.read()


def resume_monthly_backfill(
    spark: SparkSession, data_dir: str, stop_after: int = 3
) -> DataFrame:
    """Simulate a backfill that is interrupted while processing a month, resume it, and summarize each month.

    Columns: month_key, positions, occurrences, outcome_sum, finished_in_run.
    """
    raw_games_df = read_table(spark, data_dir, "raw_games")
    store = _create_stats_store(spark)
    months = collect_month_keys(raw_games_df)
    monthly.backfill(raw_games_df, months[:stop_after], store)
    interrupted_months = months[stop_after : stop_after + 1]
    store.write_files(
        monthly_stats(monthly.replay_months(raw_games_df, interrupted_months)),
        interrupted_months,
    )
    monthly.backfill(raw_games_df, months, store)

    runs = [(month, metadata["run"]) for month, metadata in store.finished().items()]
    by_month = store.read().groupBy("month_key")
    totals_df = by_month.agg(
        F.count("*").alias("positions"),
        F.sum("total").alias("occurrences"),
        F.sum(F.rint(outcome_sum()).cast("bigint")).alias("outcome_sum"),
    )
    return totals_df.join(
        report(spark, runs, "month_key string, finished_in_run int"),
        "month_key",
        "right",
    ).fillna(0)


def merge_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical statistics partitioned by month, then merge all months into one table.

    Columns: position, total, result.
    """
    return merging.merge_all_months(
        _build_history_store(spark, data_dir), new_folder(spark, "merged-stats")
    )


def merge_selected_months(
    spark: SparkSession, data_dir: str, months: Sequence[str] = SELECTED_MONTHS
) -> DataFrame:
    """Write the historical statistics partitioned by month, then merge the selected months.

    Duplicate months are counted once, and other partitions are not read.

    Columns: position, total, result, months.
    """
    merged_df, _ = merging.merge_months(
        _build_history_store(spark, data_dir), months, new_folder(spark, "merged-stats")
    )
    return merged_df


def upsert_merged_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each new month into the merged historical statistics.

    The last month is submitted twice; the merge is idempotent, so it is counted once.

    Columns: position, total, result, last_month.
    """
    cumulative_table = merging.open_cumulative_table(
        spark, new_folder(spark, "merged-stats")
    )
    merging.merge_incremental(
        cumulative_table, read_table(spark, data_dir, "stats_history"), "history"
    )
    raw_games_df = read_table(spark, data_dir, "raw_games")
    store = _create_stats_store(spark)
    months = collect_month_keys(raw_games_df)
    monthly.build_months(raw_games_df, months, store)
    for month in months + months[-1:]:
        merging.merge_month_incremental(cumulative_table, store, month)
    return cumulative_table.read()
