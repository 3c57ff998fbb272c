"""Streaming queries. Each backfills from a stored table in several batches, restarting the job for each batch."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.queries.inputs import load_roster, load_stored_evaluator
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table
from plyworks.streaming.archives import CollectGamesJob
from plyworks.streaming.games import (
    DailyResultsJob,
    DeduplicateGamesJob,
    PlayerSessionsJob,
    PositionStatsJob,
)
from plyworks.streaming.landing import StreamJob, backfill_from_table
from plyworks.streaming.scoring import ScoreFilesJob
from plyworks.streaming.statistics import MergeStatsJob

# The column that defines row arrival order in each table.
ARRIVAL_COLUMNS = {
    "player_archives": "fetched_at",
    "raw_games": "landed_at",
    "stats_history": "batch_id",
    "labelled_files": "file_id",
}


def _run_stream_job(
    spark: SparkSession, data_dir: str, table_name: str, job: StreamJob
) -> DataFrame:
    return backfill_from_table(
        job,
        read_table(spark, data_dir, table_name),
        ARRIVAL_COLUMNS[table_name],
        new_folder(spark, "landing"),
    )


def stream_collect_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the roster players' rated games as archive responses arrive.

    Columns: fetch_id, game_no, month_key, uuid, pgn.
    """
    job = CollectGamesJob(
        load_roster(spark, data_dir), new_folder(spark, "collected-games")
    )
    return _run_stream_job(spark, data_dir, "player_archives", job)


def stream_dedup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate games, emitting each one as soon as its first record arrives.

    Columns: uuid, pgn, month_key, landed_at.
    """
    return _run_stream_job(
        spark,
        data_dir,
        "raw_games",
        DeduplicateGamesJob(spark, new_folder(spark, "distinct-games")),
    )


def stream_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the position statistics as games arrive.

    Columns: position, total, result.
    """
    return _run_stream_job(
        spark,
        data_dir,
        "raw_games",
        PositionStatsJob(spark, new_folder(spark, "position-stats")),
    )


def stream_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games, outcomes and late arrivals by game end date to monitor ingestion.

    Columns: end_date, games, white_wins, draws, black_wins, late_games.
    """
    return _run_stream_job(
        spark,
        data_dir,
        "raw_games",
        DailyResultsJob(spark, new_folder(spark, "daily-results")),
    )


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's games as they arrive, handling out-of-order events.

    Columns: player, first_end, last_end, games, wins, losses.
    """
    return _run_stream_job(
        spark,
        data_dir,
        "raw_games",
        PlayerSessionsJob(spark, new_folder(spark, "player-sessions")),
    )


def stream_merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming statistics, recording the batch in which each position becomes frequent enough to train on.

    Columns: position, total, result, frequent_since_batch.
    """
    return _run_stream_job(
        spark,
        data_dir,
        "stats_history",
        MergeStatsJob(spark, new_folder(spark, "merged-stats")),
    )


def stream_score_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled files as they arrive and store each record's prediction error.

    Columns: file_id, record_no, score, error.
    """
    job = ScoreFilesJob(
        spark, load_stored_evaluator(spark, data_dir), new_folder(spark, "scores")
    )
    return _run_stream_job(spark, data_dir, "labelled_files", job)
