"""Queries that build the move tree and opening books from the collected games."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import graph, openings
from plyworks.queries.inputs import load_replayed_games
from plyworks.sources.files import overwrite_table
from plyworks.sources.scratch import new_folder


def opening_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play counts and outcomes for each move played from each position.

    Columns: position, next_position, move, plays, white_wins, draws, black_wins, share.
    """
    return openings.build_opening_explorer(load_replayed_games(spark, data_dir))


def best_move_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an opening book of each position's best-scoring move that meets the minimum play count.

    Columns: position, move, next_position, plays, mover_score, candidates.
    """
    return overwrite_table(
        openings.build_best_move_book(load_replayed_games(spark, data_dir)),
        new_folder(spark, "book"),
    )


def transpositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that games reach through different move orders.

    Columns: position, games, routes, min_ply, max_ply.
    """
    return openings.find_transpositions(load_replayed_games(spark, data_dir))


def book_minimax_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimax value of each frequent position, using only moves that meet the minimum play count.

    Columns: position, result, children, minimax_value.
    """
    return graph.compute_minimax_values(
        openings.build_opening_tree(load_replayed_games(spark, data_dir))
    )


def book_main_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each frequent position's main line, following the most played moves that meet the minimum play count.

    Columns: position, line, plies, end_position.
    """
    return graph.build_book_main_lines(
        openings.build_opening_tree(load_replayed_games(spark, data_dir))
    )


def position_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length to each position, in plies, over the graph of observed moves.

    Columns: position, depth, min_ply.
    """
    return graph.compute_position_depths(load_replayed_games(spark, data_dir))
