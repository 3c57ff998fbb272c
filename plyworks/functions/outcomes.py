"""Aggregations over game outcomes, always from White's perspective: 1 for a win, -1 for a loss, 0 otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FREQUENCY_THRESHOLD = 10  # a position or move needs more occurrences than this for its mean to be reliable


def outcome_count_aggs(
    outcome_col: str = "result",
    aliases: tuple[str, str, str] = ("white_wins", "draws", "black_wins"),
) -> list[Column]:
    """Return aggregations that count the rows with outcome 1, 0 and -1."""
    return [
        F.count_if(F.col(outcome_col) == value).alias(alias)
        for alias, value in zip(aliases, (1, 0, -1))
    ]


def outcome_sum() -> Column:
    """Recover the sum of outcomes from a statistics row's mean and count."""
    return F.col("result") * F.col("total")


def subtotal_aggs() -> list[Column]:
    """Return the partial aggregates `total` and `outcome_sum` over statistics rows, for further aggregation."""
    return [F.sum("total").alias("total"), F.sum(outcome_sum()).alias("outcome_sum")]


def pooled_stats_aggs(from_subtotals: bool = False) -> list[Column]:
    """Return `total` and the weighted mean `result` over statistics rows; `result` is null if the total is 0."""
    summed_outcomes = F.sum("outcome_sum" if from_subtotals else outcome_sum())
    return [
        F.sum("total").alias("total"),
        F.try_divide(summed_outcomes, F.sum("total")).alias("result"),
    ]
