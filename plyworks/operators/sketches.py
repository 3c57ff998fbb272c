"""Approximate counts from fixed-size, mergeable sketches, for cases where exact counts are too expensive.

`replayed_df` is always the output of `replay_games`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import pgn
from plyworks.functions.outcomes import FREQUENCY_THRESHOLD
from plyworks.functions.text import normalize_player_name
from plyworks.operators.replay import occurrences

# HyperLogLog precision (lgConfigK): 14 uses 16 KB for about 0.8% error, and 13 uses 8 KB for 1.2%.
MONTH_BITS, PLAYER_BITS = 14, 13
MERGE_GROUPS = 256


def monthly_summaries(history: DataFrame) -> DataFrame:
    """Return each month's row count and a HyperLogLog sketch of its positions as `summary`."""
    # The sketch ignores empty strings, so every position gets a prefix.
    sketch = F.hll_sketch_agg(F.concat(F.lit(":"), "position"), MONTH_BITS)
    return history.groupBy("month_key").agg(
        F.count("*").alias("stat_rows"), sketch.alias("summary")
    )


def estimate_distinct_positions(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct `positions` across any subset of `monthly_summaries` rows."""
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("positions")
    )


def estimate_position_growth(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct position counts from `monthly_summaries`."""
    return sketches.select(
        "month_key",
        "stat_rows",
        F.hll_sketch_estimate("summary").alias("positions"),
        F.hll_sketch_estimate(
            F.hll_union_agg("summary").over(Window.orderBy("month_key"))
        ).alias("known_positions"),
    )


def find_heavy_hitter_positions(
    replayed_df: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find positions that account for at least 1 / `inverse_support` of all N occurrences.

    Each task builds one frequent-items sketch, and these are merged in two stages, so no position rows are
    shuffled. The count error is below N / (4 * inverse_support), so filtering at 75% of the threshold
    returns every position above the threshold and none below half of it.
    """
    max_items_tracked = F.lit(12 * inverse_support)
    partial_sketches = (
        occurrences(replayed_df)
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("position"), max_items_tracked
            ).alias("summary"),
            F.count("*").alias("occurrences"),
        )
    )
    merged_df = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("summary"), max_items_tracked
        ).alias("summary"),
        F.sum("occurrences").alias("occurrences"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(2 * inverse_support)
    )
    estimates = merged_df.select(
        F.inline(top_k).alias("position", "estimated_total"), "occurrences"
    )
    return estimates.filter(
        F.col("estimated_total") >= 0.75 * F.col("occurrences") / inverse_support
    )


def estimate_players_per_position(
    replayed_df: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Estimate the number of distinct `players` for each frequent position.

    A low-cardinality sketch takes only a few bytes, so all positions are sketched in the same pass that
    counts them. This avoids a join, and avoids collecting a position's full player list in one task.
    """
    player_cols = {
        colour: normalize_player_name(pgn.tag("header", colour.title()))
        for colour in ("white", "black")
    }
    occurrences_df = occurrences(
        replayed_df.withColumns(player_cols), list(player_cols)
    )
    player_sketch = F.hll_union(
        F.hll_sketch_agg("white", PLAYER_BITS), F.hll_sketch_agg("black", PLAYER_BITS)
    )
    counts_df = occurrences_df.groupBy("position").agg(
        F.count("*").alias("total"),
        F.when(F.count("*") > threshold, F.hll_sketch_estimate(player_sketch)).alias(
            "players"
        ),
    )
    return counts_df.filter(F.col("total") > threshold)
