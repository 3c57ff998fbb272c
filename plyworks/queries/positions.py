"""Position-level queries over new games and the historical statistics."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import history, sketches, statistics
from plyworks.queries.inputs import load_replayed_games
from plyworks.sources.files import overwrite_table
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table


def _read_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stats_history")


def position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occurrence counts, distinct game counts and outcomes by position across all games.

    Columns: position, total, games, white_wins, draws, black_wins, result.
    """
    return statistics.position_stats(load_replayed_games(spark, data_dir))


def position_stats_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the results of frequent positions by rating band.

    Columns: position, rating_band, total, result.
    """
    return statistics.compute_stats_by_rating(load_replayed_games(spark, data_dir))


def top_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent positions as a preview of the merged historical statistics.

    Columns: place, position, total, result.
    """
    return statistics.get_top_positions(
        statistics.merge_stats(_read_stats_history(spark, data_dir))
    )


def material_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the historical statistics by material to show how imbalances and endgames score.

    Columns: white_men, black_men, positions, total, result.
    """
    return statistics.aggregate_by_material(_read_stats_history(spark, data_dir))


def position_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly popularity and result trends for each frequent position.

    Columns: position, month_key, total, result, share, running_total, running_result.
    """
    return history.compute_position_trends(_read_stats_history(spark, data_dir))


def position_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly growth in distinct positions and in positions frequent enough for training.

    Columns: month_key, positions, new_positions, known_positions, frequent_positions.
    """
    return history.compute_position_growth(_read_stats_history(spark, data_dir))


def position_result_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each frequent position's mean result between the historical statistics and new games.

    Columns: position, old_total, old_result, new_total, new_result, drift.
    """
    return history.compute_result_drift(
        load_replayed_games(spark, data_dir), _read_stats_history(spark, data_dir)
    )


def history_coverage_by_ply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, by ply, how well the historical statistics cover new games and predict their outcomes.

    Columns: ply, occurrences, known, frequent, mse.
    """
    return history.compute_coverage_by_ply(
        load_replayed_games(spark, data_dir), _read_stats_history(spark, data_dir)
    )


def game_novelties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first position in each new game that is absent from the historical statistics.

    Columns: uuid, novelty_ply, position, move, known_boards.
    """
    return history.find_game_novelties(
        load_replayed_games(spark, data_dir), _read_stats_history(spark, data_dir)
    )


def approx_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cardinality sketch per month, and use the sketches to estimate the growth of the merged table.

    Columns: month_key, stat_rows, positions, known_positions.
    """
    sketches_df = sketches.monthly_summaries(_read_stats_history(spark, data_dir))
    return sketches.estimate_position_growth(
        overwrite_table(sketches_df, new_folder(spark, "monthly-summaries"))
    )


def approx_frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter positions (at least 0.1% of all occurrences) without counting the rare ones.

    Columns: position, estimated_total, occurrences.
    """
    return sketches.find_heavy_hitter_positions(load_replayed_games(spark, data_dir))


def approx_position_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct player count of each frequent position, to detect labels dominated by one player.

    Columns: position, total, players.
    """
    return sketches.estimate_players_per_position(load_replayed_games(spark, data_dir))
