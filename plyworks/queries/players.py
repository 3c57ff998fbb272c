"""Player-level queries over the collected games: results, openings, titles and ratings."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import baselines, players
from plyworks.operators.games import extract_game_metadata
from plyworks.operators.roster import TITLES, extract_title_holders
from plyworks.queries.inputs import distinct_games
from plyworks.sources.tables import read_table


def _load_game_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_game_metadata(distinct_games(spark, data_dir), ["uuid", "month_key"])


def player_monthly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game counts, results and rating range by player and month.

    Columns: player, month_key, games, white_games, wins, draws, losses, min_elo, max_elo,
    mean_opponent_elo.
    """
    return players.aggregate_monthly_results(_load_game_metadata(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the head-to-head record of every pair of players who have played each other.

    Columns: player_a, player_b, games, a_wins, draws, b_wins, a_white_games.
    """
    return players.aggregate_head_to_head(_load_game_metadata(spark, data_dir))


def player_repertoire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's three most played openings per colour, with their scores.

    Columns: player, colour, place, position, games, score.
    """
    return players.build_repertoires(distinct_games(spark, data_dir))


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry model to estimate player strength from results alone, adjusting for opponent strength.

    Columns: player, games, points, strength.
    """
    return players.fit_bradley_terry(
        players.aggregate_head_to_head(_load_game_metadata(spark, data_dir))
    )


def title_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game outcomes by the titles of the White and Black players.

    Columns: white_title, black_title, games, white_wins, draws, black_wins.
    """
    title_holders_df = extract_title_holders(
        read_table(spark, data_dir, "title_lists"), TITLES
    )
    return players.aggregate_title_matchups(
        _load_game_metadata(spark, data_dir), title_holders_df
    )


def rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected outcomes by rating gap, which is a source of bias in the position labels.

    Columns: gap_band, games, draws, result, expected_result.
    """
    return players.summarize_rating_gap_outcomes(_load_game_metadata(spark, data_dir))


def fit_outcome_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit White's win probability as a function of the rating gap. The intercept is the first-move advantage.

    Columns: games, intercept, slope, log_loss.
    """
    return baselines.fit_outcome_from_ratings(_load_game_metadata(spark, data_dir))
