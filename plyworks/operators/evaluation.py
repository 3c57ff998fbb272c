"""Assess an evaluator on held-out labels, score changes within games, and move selection.

A *sample* is a labelled row with a valid position and a finite `result`. Errors are never weighted by
`total`, and repeated positions are not deduplicated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import fen, moves
from plyworks.functions.text import is_finite
from plyworks.operators.rows import filter_without_pushdown, get_top_n_rows
from plyworks.operators.scoring import Evaluator


def _error_metric_aggs(error: Column) -> list[Column]:
    return [F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae")]


def _prediction_error(score: Column) -> Column:
    """Return score minus label, or null if the row is not a valid sample."""
    return F.when(is_finite("result"), score - F.col("result"))


def with_scores(positions_df: DataFrame, evaluator: Evaluator) -> DataFrame:
    return positions_df.withColumn("score", evaluator.score("position"))


def _filter_valid_samples(scored_df: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        scored_df.withColumn("error", _prediction_error(F.col("score"))),
        F.isnotnull("error"),
    )


def summarize_errors(scored_df: DataFrame) -> DataFrame:
    """Compute valid and invalid row counts, MSE and MAE from `with_scores` output."""
    error = _prediction_error(F.col("score"))
    count_aggs = [
        F.count(error).alias("samples"),
        F.count_if(error.isNull()).alias("bad_rows"),
    ]
    return scored_df.agg(*count_aggs, *_error_metric_aggs(error))


def summarize_errors_by_piece_count(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics from `with_scores` output, grouped by piece count as a proxy for game phase."""
    by_piece_count = _filter_valid_samples(scored_df).groupBy(
        fen.piece_count("position").alias("pieces")
    )
    return by_piece_count.agg(
        F.count("*").alias("samples"),
        F.avg("error").alias("bias"),
        *_error_metric_aggs(F.col("error"))
    )


def compute_calibration_curve(
    scored_df: DataFrame, bins_per_point: int = 10
) -> DataFrame:
    """Compute the mean score and mean label per score bin from `with_scores` output."""
    by_score_bin = _filter_valid_samples(scored_df).groupBy(
        F.floor(F.col("score") * bins_per_point).cast("int").alias("score_bin")
    )
    return by_score_bin.agg(
        F.count("*").alias("samples"),
        F.avg("score").alias("mean_score"),
        F.avg("result").alias("mean_result"),
    )


def find_worst_predictions(scored_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the `limit` samples with the largest absolute error from `with_scores` output."""
    errors_df = _filter_valid_samples(scored_df).select(
        "row_id", "position", "result", "score", F.abs("error").alias("abs_error")
    )
    return get_top_n_rows(errors_df, limit, F.desc("abs_error"), "row_id")


def compare_evaluators(
    labelled_df: DataFrame, evaluators: Mapping[str, Evaluator]
) -> DataFrame:
    """Compute each evaluator's error metrics in one pass. `closer` counts rows where its error is strictly lowest."""
    errors = F.array(
        *(
            F.abs(_prediction_error(evaluator.score("position")))
            for evaluator in evaluators.values()
        )
    )
    errors_df = labelled_df.select(errors.alias("errors"))
    min_error = F.array_min("errors")
    has_unique_min = F.size(F.array_remove("errors", min_error)) == len(evaluators) - 1

    def summarize_model(index: int, name: str) -> Column:
        error = F.get("errors", index)
        win_count = F.count_if(has_unique_min & (error == min_error)).alias("closer")
        return F.struct(
            F.lit(name).alias("model_name"),
            F.count(error).alias("samples"),
            *_error_metric_aggs(error),
            win_count
        )

    summaries_df = errors_df.agg(
        F.array(*(summarize_model(*model) for model in enumerate(evaluators))).alias(
            "models"
        )
    )
    return summaries_df.select(F.inline("models"))


def find_largest_score_swings(
    replayed_df: DataFrame, evaluator: Evaluator
) -> DataFrame:
    """Find the move with the largest absolute score change per game in `replay_games` output, earliest on ties.

    Each game's positions stay in a single row, which avoids a shuffle.
    """
    scored_df = replayed_df.select(
        "uuid", "moves", "result", evaluator.score_each("positions").alias("scores")
    )
    swings = F.zip_with(
        "scores",
        F.slice("scores", 2, F.size("scores")),
        lambda before, after: F.abs(after - before),
    )
    games_df = filter_without_pushdown(scored_df, F.size("scores") > 1).withColumn(
        "swings", swings
    )
    ply = F.col("ply")
    return games_df.withColumn(
        "ply", F.array_position("swings", F.array_max("swings")).cast("int")
    ).select(
        "uuid",
        "ply",
        F.get("moves", ply - 1).alias("move"),
        F.get("scores", ply - 1).alias("score_before"),
        F.get("scores", ply).alias("score_after"),
        F.element_at("scores", -1).alias("final_score"),
        "result",
    )


def find_best_scoring_moves(tree_df: DataFrame, evaluator: Evaluator) -> DataFrame:
    """Return the best-scoring legal move and its play count for each position in `build_opening_tree` output."""
    candidates_df = tree_df.withColumn("options", moves.next_positions("position"))
    scored_df = candidates_df.filter(F.size("options") > 0).withColumn(
        "scores", evaluator.score_each("options")
    )

    def build_candidate(score: Column, next_position: Column) -> Column:
        sort_key = -score * fen.side_to_move_sign("position")
        return F.struct(
            sort_key.alias("regret"),
            next_position.alias("next_position"),
            score.alias("score"),
        )

    def sum_plays(played_moves: Column) -> Column:
        return F.aggregate(
            played_moves["plays"],
            F.lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        )

    return scored_df.withColumn(
        "best", F.array_min(F.zip_with("scores", "options", build_candidate))
    ).select(
        "position",
        F.size("options").alias("legal_moves"),
        "best.next_position",
        "best.score",
        sum_plays(
            F.filter(
                "played",
                lambda move: move["next_position"] == F.col("best.next_position"),
            )
        ).alias("plays"),
        sum_plays(F.col("played")).alias("all_plays"),
    )
