"""Queries that run batch inference with the stored evaluators and measure their performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import evaluation
from plyworks.operators.openings import build_opening_tree
from plyworks.plans.training import audit_checkpoints
from plyworks.queries.inputs import (
    load_replayed_games,
    round_trip_csv,
    load_stored_evaluator,
)
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table


def _score_test_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_scores(
        read_table(spark, data_dir, "test_positions"),
        load_stored_evaluator(spark, data_dir),
    )


def score_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test position with the evaluator.

    Columns: row_id, position, score.
    """
    return _score_test_positions(spark, data_dir).select("row_id", "position", "score")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evaluator's MSE and MAE on the test file, and count the invalid rows.

    Columns: samples, bad_rows, mse, mae.
    """
    test_df = round_trip_csv(spark, data_dir, "test_positions")
    return evaluation.summarize_errors(
        evaluation.with_scores(test_df, load_stored_evaluator(spark, data_dir))
    )


def model_error_by_piece_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evaluator's error metrics by piece count, a proxy for game phase.

    Columns: pieces, samples, bias, mse, mae.
    """
    return evaluation.summarize_errors_by_piece_count(
        _score_test_positions(spark, data_dir)
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evaluator's calibration curve: mean score versus mean observed result per score bin.

    Columns: score_bin, samples, mean_score, mean_result.
    """
    return evaluation.compute_calibration_curve(_score_test_positions(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 test positions with the largest absolute prediction error.

    Columns: place, row_id, position, result, score, abs_error.
    """
    return evaluation.find_worst_predictions(_score_test_positions(spark, data_dir))


def compare_checkpoints(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] = ("main", "slim")
) -> DataFrame:
    """Compare the stored evaluators on the same test positions.

    Columns: model_name, samples, mse, mae, closer.
    """
    evaluators = {
        name: load_stored_evaluator(spark, data_dir, name) for name in model_names
    }
    return evaluation.compare_evaluators(
        read_table(spark, data_dir, "test_positions"), evaluators
    )


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model checkpoint, validate that it is complete, and report per-tensor statistics.

    Columns: model_name, tensor, n_rows, width, n_values, n_nonzero, max_abs, l2_norm.
    """
    return audit_checkpoints(
        read_table(spark, data_dir, "model_weights"), new_folder(spark, "networks")
    )


def game_score_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the move in each game with the largest change in the evaluator's score.

    Columns: uuid, ply, move, score_before, score_after, final_score, result.
    """
    return evaluation.find_largest_score_swings(
        load_replayed_games(spark, data_dir), load_stored_evaluator(spark, data_dir)
    )


def model_move_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the evaluator's best-scoring move in each frequent position, and count how often it was played.

    Columns: position, legal_moves, next_position, score, plays, all_plays.
    """
    return evaluation.find_best_scoring_moves(
        build_opening_tree(load_replayed_games(spark, data_dir)),
        load_stored_evaluator(spark, data_dir),
    )
