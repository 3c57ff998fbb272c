"""Position statistics: `position`, its occurrence count as `total`, and its mean outcome as `result`.

The data is skewed, since a few opening positions occur in most games. Everything here is a plain
aggregate, so partial aggregation reduces each hot key to one row per task before the shuffle.

`replayed_df` is always the output of `replay_games`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import fen, pgn
from plyworks.functions.outcomes import (
    FREQUENCY_THRESHOLD,
    pooled_stats_aggs,
    subtotal_aggs,
    outcome_count_aggs,
)
from plyworks.operators.replay import (
    occurrences,
    reject_detail_columns,
    is_replay_rejected,
    explode_position_visits,
)
from plyworks.operators.rows import filter_without_pushdown, get_top_n_rows

STATS_SCHEMA = "position string, total bigint, result double"


def aggregate_position_stats(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and mean `result`, grouped by `group_cols` and `position`."""
    return df.groupBy(*group_cols, "position").agg(
        F.count("*").alias("total"), F.avg("result").alias("result")
    )


def monthly_stats(replayed_df: DataFrame) -> DataFrame:
    """Compute position statistics for each `month_key`."""
    return aggregate_position_stats(
        occurrences(replayed_df, ["month_key"]), ["month_key"]
    )


def compute_monthly_stats_and_rejects(replayed_df: DataFrame) -> DataFrame:
    """Compute `monthly_stats` and, in the same pass, a row per rejected or truncated game, detailed in `rejected`."""
    positions = F.when(
        is_replay_rejected(), F.array_append("positions", None)
    ).otherwise(F.col("positions"))
    reject_details = F.when(
        F.isnull("position"), F.struct("uuid", "pgn", *reject_detail_columns())
    )
    exploded_df = replayed_df.withColumn("position", F.explode(positions)).withColumn(
        "rejected", reject_details
    )
    return aggregate_position_stats(exploded_df, ["month_key", "rejected"])


def position_stats(replayed_df: DataFrame) -> DataFrame:
    """Compute position statistics, including the distinct game count and the count of each outcome."""
    count_aggs = [
        F.count("*").alias("total"),
        F.count_if("first_visit").alias("games"),
        *outcome_count_aggs(),
    ]
    counts_df = (
        explode_position_visits(replayed_df, keep=())
        .groupBy("position")
        .agg(*count_aggs)
    )
    return counts_df.withColumn(
        "result", (F.col("white_wins") - F.col("black_wins")) / F.col("total")
    )


def compute_stats_by_rating(
    replayed_df: DataFrame, band_width: int = 200, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Compute statistics for frequent positions, bucketed by the players' mean rating (-1 if unknown)."""
    rating = pgn.mean_rating(
        pgn.rating("header", "WhiteElo"), pgn.rating("header", "BlackElo")
    )
    band = F.coalesce(
        (F.floor(rating / band_width) * band_width).cast("int"), F.lit(-1)
    )
    band_stats = aggregate_position_stats(
        occurrences(replayed_df.withColumn("rating_band", band), ["rating_band"]),
        ["rating_band"],
    )
    with_totals_df = band_stats.withColumn(
        "overall", F.sum("total").over(Window.partitionBy("position"))
    )
    return with_totals_df.filter(F.col("overall") > threshold).select(
        "position", "rating_band", "total", "result"
    )


def union_stats(*tables: DataFrame) -> DataFrame:
    """Union statistics tables by column name, keeping all rows."""
    return reduce(
        DataFrame.unionByName,
        (table.select("position", "total", "result") for table in tables),
    )


def merge_stats(*tables: DataFrame) -> DataFrame:
    """Merge tables into one row per position, summing `total` and averaging `result` weighted by `total`."""
    return union_stats(*tables).groupBy("position").agg(*pooled_stats_aggs())


def merge_stats_with_month_count(monthly_df: DataFrame) -> DataFrame:
    """Merge like `merge_stats`, adding the number of distinct `months` in which each position appears."""
    subtotals_df = monthly_df.groupBy("position", "month_key").agg(*subtotal_aggs())
    return subtotals_df.groupBy("position").agg(
        *pooled_stats_aggs(from_subtotals=True),
        F.count("*").cast("int").alias("months")
    )


def frequent_positions(
    stats: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `total` exceeds `threshold`.

    Apply this after merging: a position can be rare in every month and frequent overall.
    """
    return stats.filter(F.col("total") > threshold)


def get_top_positions(stats: DataFrame, n: int = 5) -> DataFrame:
    return get_top_n_rows(stats, n, F.desc("total"), "position")


def aggregate_by_material(stats: DataFrame) -> DataFrame:
    """Roll up statistics by each side's material. Each position is parsed once, however many rows it has."""
    subtotals_df = stats.groupBy("position").agg(*subtotal_aggs())
    valid_df = filter_without_pushdown(
        subtotals_df, fen.is_valid("position")
    ).withColumn("board", fen.extract_placement("position"))
    material_cols = [
        fen.men("board", white=True).alias("white_men"),
        fen.men("board", white=False).alias("black_men"),
    ]
    return valid_df.groupBy(*material_cols).agg(
        F.count("*").alias("positions"), *pooled_stats_aggs(from_subtotals=True)
    )
