"""Analyze historical position statistics and compare new games against them.

`history` holds statistics with a `month_key`, and may have several rows per position and month. Rows are
aggregated by month before any window function, so a window partition has at most one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.outcomes import (
    FREQUENCY_THRESHOLD,
    outcome_sum,
    subtotal_aggs,
    outcome_count_aggs,
)
from plyworks.operators.joins import KeyBloomFilter
from plyworks.operators.replay import occurrences
from plyworks.operators.statistics import merge_stats

# A history row is common if it accounts for more than 1 / COMMON_POSITION_DIVISOR of all occurrences. The
# divisor therefore bounds the number of common rows, and those of typical length fit in a 50 MB broadcast.
COMMON_POSITION_DIVISOR = 500_000
MAX_POSITION_BYTES = 100


def _by_month(history: DataFrame) -> DataFrame:
    return history.groupBy("position", "month_key").agg(*subtotal_aggs())


def compute_position_trends(
    history: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Compute monthly statistics, share of the monthly total and running values for each frequent position."""
    position_window = Window.partitionBy("position").orderBy("month_key")
    all_months = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequent = (
        _by_month(history)
        .withColumn("overall", F.sum("total").over(all_months))
        .filter(F.col("overall") > threshold)
    )
    # Safe to broadcast: there is only one row per month.
    month_totals = F.broadcast(
        history.groupBy("month_key").agg(F.sum("total").alias("month_total"))
    )
    return frequent.join(month_totals, "month_key").select(
        "position",
        "month_key",
        "total",
        F.try_divide("outcome_sum", "total").alias("result"),
        F.try_divide("total", "month_total").alias("share"),
        F.sum("total").over(position_window).alias("running_total"),
        F.try_divide(
            F.sum("outcome_sum").over(position_window),
            F.sum("total").over(position_window),
        ).alias("running_result"),
    )


def compute_position_growth(
    history: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Count distinct and new positions per month, with cumulative counts of known and frequent positions."""
    position_window = Window.partitionBy("position").orderBy("month_key")
    running_totals = _by_month(history).withColumns(
        {
            "so_far": F.sum("total").over(position_window),
            "is_new": F.row_number().over(position_window) == 1,
        }
    )
    monthly_counts = running_totals.groupBy("month_key").agg(
        F.count("*").alias("positions"),
        F.count_if("is_new").alias("new_positions"),
        (
            F.count_if(F.col("so_far") > threshold)
            - F.count_if(F.col("so_far") - F.col("total") > threshold)
        ).alias("gained"),
    )
    month_window = Window.orderBy("month_key")
    return monthly_counts.select(
        "month_key",
        "positions",
        "new_positions",
        F.sum("new_positions").over(month_window).alias("known_positions"),
        F.sum("gained").over(month_window).alias("frequent_positions"),
    )


def compute_result_drift(
    replayed: DataFrame, history: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Compare historical and new statistics for positions that are frequent in either dataset.

    The inputs are unioned and aggregated once, which avoids two aggregations and an outer join.
    """
    old = history.select("position", "total", outcome_sum().alias("outcome_sum"))
    new = occurrences(replayed).select("position", F.col("result").alias("outcome"))
    grouped = old.unionByName(new, allowMissingColumns=True).groupBy("position")
    stats = grouped.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("old_total"),
        F.try_divide(F.sum("outcome_sum"), F.sum("total")).alias("old_result"),
        F.count("outcome").alias("new_total"),
        F.avg("outcome").alias("new_result"),
    )
    frequent = stats.filter(F.greatest("old_total", "new_total") > threshold)
    return frequent.withColumn("drift", F.col("new_result") - F.col("old_result"))


def compute_coverage_by_ply(
    replayed: DataFrame, history: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Count, per ply, the new boards found in the history, and compute the prediction MSE of the frequent ones.

    Boards are pre-aggregated before the join, so even the start position contributes only one row per ply.
    """
    counts = (
        occurrences(replayed)
        .groupBy("position", "ply")
        .agg(F.count("*").alias("boards"), *outcome_count_aggs())
    )
    expected = F.col("result")
    board_count = F.col("boards")
    is_frequent = F.col("total") > threshold
    squared_errors = (
        F.col("white_wins") * (expected - 1) ** 2
        + F.col("draws") * expected**2
        + F.col("black_wins") * (expected + 1) ** 2
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        counts.join(merge_stats(history), "position", "left")
        .groupBy("ply")
        .agg(
            F.sum(board_count).alias("occurrences"),
            sum_if(F.isnotnull("total"), board_count).alias("known"),
            sum_if(is_frequent, board_count).alias("frequent"),
            F.try_divide(
                sum_if(is_frequent, squared_errors), sum_if(is_frequent, board_count)
            ).alias("mse"),
        )
    )


def _find_common_positions(history: DataFrame) -> DataFrame:
    total_occurrences = history.agg(F.sum(F.abs("total"))).first()[0] or 0
    common = history.filter(
        F.col("total")
        > max(total_occurrences // COMMON_POSITION_DIVISOR, FREQUENCY_THRESHOLD)
    )
    return common.select("position").filter(
        F.octet_length("position") <= MAX_POSITION_BYTES
    )


def find_game_novelties(replayed: DataFrame, history: DataFrame) -> DataFrame:
    """Find each game's first board that is missing from the history, and count its boards that are present.

    A Bloom filter of the history separates candidates, which may be known, from definitely unknown boards.
    The latter are kept only if they start a game or are adjacent to a run of candidates: these include the
    first one, and their plies give the run lengths. A sentinel row with a null position ends the last run.

    Two anti-joins on the full position text then leave only the unknown boards. The first broadcasts the
    common positions, so hot keys never reach a shuffle. The second handles the rest; both its sides are
    plain shuffles, which lets adaptive query execution split any partition that is still skewed.
    """
    with_sentinel = F.when(
        F.size("positions") > 0, F.array_append("positions", F.lit(None).cast("string"))
    )
    flagged = KeyBloomFilter(history.select("position")).mark(
        occurrences(replayed.withColumn("positions", with_sentinel)),
        candidate=F.col("position"),
        follows=F.col("last_position"),
        precedes=F.col("next_position"),
    )
    ply, candidate, follows, precedes = map(
        F.col, ("ply", "candidate", "follows", "precedes")
    )
    # The two boundary rows of a run sum to its length, and each false positive subtracts one.
    known_delta = F.when(candidate, -1).otherwise(
        follows.cast("int") * ply - precedes.cast("int") * (ply + 1)
    )
    boards = flagged.filter(candidate | follows | precedes | (ply == 0))
    boards = boards.select(
        "uuid", "ply", "position", "last_move", known_delta.alias("share")
    )
    # Null keys would all land in one partition, so salt the sentinel rows with a second join key.
    boards = boards.withColumn(
        "spread",
        F.when(F.isnull("position"), F.hash("uuid")).otherwise(F.hash("position")),
    )
    known = history.select("position", F.hash("position").alias("spread"))
    uncommon = boards.join(
        F.broadcast(_find_common_positions(history)), "position", "left_anti"
    )
    unknown = uncommon.join(known, ["position", "spread"], "left_anti")
    novelty = F.struct(
        ply.alias("novelty_ply"), "position", F.col("last_move").alias("move")
    )
    games = unknown.groupBy("uuid").agg(
        F.min(F.when(F.isnotnull("position"), novelty)).alias("first"),
        F.sum("share").alias("known_boards"),
    )
    return games.select("uuid", "first.*", "known_boards")
