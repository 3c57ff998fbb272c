"""Build the opening tree: the moves played from each position and their outcomes.

Plays are pre-aggregated before any grouping by position. Each position then has at most one row per
legal move (a few hundred at most), regardless of how many games reach it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import fen
from plyworks.functions.outcomes import FREQUENCY_THRESHOLD, outcome_count_aggs
from plyworks.functions.text import pack_short_string, unpack_short_string
from plyworks.operators.replay import occurrences, explode_position_visits


def _count_continuations(replayed: DataFrame) -> DataFrame:
    """Count plays and outcomes by `position` and `next_position`, which is null where the game ended."""
    canonical_move = unpack_short_string(
        F.min(pack_short_string(F.btrim("move", F.lit("+#"))))
    )
    grouped = occurrences(replayed).groupBy("position", "next_position")
    return grouped.agg(
        canonical_move.alias("move"), F.count("*").alias("plays"), *outcome_count_aggs()
    )


def aggregate_played_moves(replayed: DataFrame) -> DataFrame:
    """Aggregate `replay_games` output to one row per position and move, merging notation variants."""
    return _count_continuations(replayed).filter(F.isnotnull("next_position"))


def build_opening_explorer(replayed: DataFrame) -> DataFrame:
    """Return `aggregate_played_moves` with each move's `share` of the plays from its position."""
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("position"))
    return aggregate_played_moves(replayed).withColumn("share", share)


def build_best_move_book(
    replayed: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Select each position's best-scoring move for the side to move, among those played over `threshold` times."""
    score = (
        (F.col("white_wins") - F.col("black_wins"))
        * fen.side_to_move_sign("position")
        / F.col("plays")
    )
    candidates = (
        aggregate_played_moves(replayed)
        .filter(F.col("plays") > threshold)
        .withColumn("mover_score", score)
    )
    sort_key = F.struct(-F.col("mover_score"), -F.col("plays"), "next_position")
    best_moves = candidates.groupBy("position").agg(
        F.min_by(
            F.struct("move", "next_position", "plays", "mover_score"), sort_key
        ).alias("best"),
        F.count("*").alias("candidates"),
    )
    return best_moves.select("position", "best.*", "candidates")


def build_opening_tree(
    replayed: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return one row per frequent position, with its statistics and an array of its `played` moves."""
    move = F.when(
        F.isnotnull("next_position"), F.struct("plays", "next_position", "move")
    )
    counts = _count_continuations(replayed).withColumn(
        "total", F.sum("plays").over(Window.partitionBy("position"))
    )
    return (
        counts.filter(F.col("total") > threshold)
        .groupBy("position", "total")
        .agg(
            (F.sum(F.col("white_wins") - F.col("black_wins")) / F.col("total")).alias(
                "result"
            ),
            F.collect_list(move).alias("played"),
        )
    )


def find_transpositions(replayed: DataFrame) -> DataFrame:
    """Find the positions in `replay_games` output that games first reach by at least two distinct routes.

    A route is the sequence of positions leading to a position. It is shuffled as a 64-bit hash, and is
    only compared with other routes to the same position.
    """
    hashed = replayed.withColumn(
        "digests", F.transform("positions", lambda position: F.xxhash64(position))
    )
    first_visits = explode_position_visits(hashed, ["digests"]).filter("first_visit")
    routes = first_visits.groupBy(
        "position", F.xxhash64(F.slice("digests", 1, F.col("ply") + 1))
    ).agg(F.count("*").alias("games"), F.min("ply").alias("ply"))
    route_counts = routes.groupBy("position").agg(
        F.sum("games").alias("games"),
        F.count("*").alias("routes"),
        F.min("ply").alias("min_ply"),
        F.max("ply").alias("max_ply"),
    )
    return route_counts.filter(F.col("routes") > 1)
