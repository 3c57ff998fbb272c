"""Queries that train the evaluator and its baseline models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import baselines
from plyworks.operators.evaluation import summarize_errors
from plyworks.operators.rows import report
from plyworks.operators.training import Settings, Trainer
from plyworks.plans import training
from plyworks.plans.datasets import build_examples_from_games
from plyworks.queries.inputs import load_model_weights
from plyworks.queries.labels import training_examples
from plyworks.sources.files import overwrite_table
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table

log = logging.getLogger(__name__)


def train_evaluator(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train and save a full-size evaluator, and return its loss before training and after each epoch.

    Columns: epoch, examples, loss.
    """
    trainer = Trainer(training_examples(spark, data_dir), Settings(seed))
    weights_path = new_folder(spark, "weights")
    losses = training.train_network(trainer, weights_path)
    training.verify_saved_loss(trainer, weights_path, losses[-1])
    rows = [(epoch, trainer.count, loss) for epoch, loss in enumerate(losses)]
    return report(spark, rows, "epoch int, examples bigint, loss double")


def resume_training(
    spark: SparkSession, data_dir: str, seed: int = 0, stop_after: int = 2
) -> DataFrame:
    """Continue training the slim evaluator in two runs, resuming the second from the first run's checkpoint.

    Columns: epoch, run_no, examples, start_loss, loss.
    """
    examples_df = training_examples(spark, data_dir)
    slim_weights = load_model_weights(spark, data_dir, "slim")
    checkpoint_dir = new_folder(spark, "training")
    training.continue_training(
        Trainer(examples_df, Settings(seed, epochs=stop_after)),
        slim_weights,
        checkpoint_dir,
        "slim",
    )
    trainer = Trainer(examples_df, Settings(seed))
    history = training.continue_training(trainer, slim_weights, checkpoint_dir, "slim")
    rows = [
        (entry["epoch"], entry["run"], trainer.count, history[0]["loss"], entry["loss"])
        for entry in history
    ]
    return report(
        spark,
        rows,
        "epoch int, run_no int, examples bigint, start_loss double, loss double",
    )


def compare_network_widths(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (4, 32, 256),
    seed: int = 0,
) -> DataFrame:
    """Train the evaluator at several widths and select the one with the lowest held-out error.

    Columns: width, n_weights, examples, samples, initial_loss, final_loss, test_mse, chosen.
    """
    trainer = Trainer(training_examples(spark, data_dir), Settings(seed))
    test_df = read_table(spark, data_dir, "test_positions")
    return training.compare_widths(
        trainer, test_df, widths, new_folder(spark, "widths")
    )


def games_to_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of training examples from the raw games and historical statistics.

    Columns: position, total, white_idx, black_idx, label.
    """
    raw_games_df = read_table(spark, data_dir, "raw_games")
    history_df = read_table(spark, data_dir, "stats_history")
    examples_df, _ = build_examples_from_games(
        raw_games_df, history_df, new_folder(spark, "examples")
    )
    return examples_df


def games_to_evaluated_model(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train on frequent positions from the historical statistics and test on those from newly collected games.

    Columns: train_examples, test_samples, baseline_mse, initial_loss, final_loss, test_mse, test_mae.
    """
    raw_games_df = read_table(spark, data_dir, "raw_games")
    history_df = read_table(spark, data_dir, "stats_history")
    return training.run_training_pipeline(
        history_df, raw_games_df, new_folder(spark, "model"), settings=Settings(seed)
    )


def fit_piece_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the simplest baseline, one value per piece type, to the training labels.

    Columns: term, coefficient, examples, train_mse.
    """
    return baselines.fit_piece_values(read_table(spark, data_dir, "train_positions"))


def train_linear_evaluator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear piece-square model, then use it to score the held-out positions.

    Columns: row_id, score.
    """
    piece_squares_df = baselines.fit_piece_squares(
        read_table(spark, data_dir, "train_positions")
    )
    score = baselines.piece_square_score(
        overwrite_table(piece_squares_df, new_folder(spark, "piece-squares")),
        "position",
    )
    scored_df = read_table(spark, data_dir, "test_positions").withColumn("score", score)
    log.info(
        "piece-square model on the held-out positions: %s",
        summarize_errors(scored_df).first().asDict(),
    )
    return scored_df.select("row_id", "score")
