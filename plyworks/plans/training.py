"""Jobs that train evaluator networks, save them and evaluate the saved models."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import takewhile
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.evaluation import summarize_errors, with_scores
from plyworks.operators.games import dedup_games
from plyworks.operators.replay import occurrences, replay_games
from plyworks.operators.rows import report
from plyworks.operators.scoring import Evaluator
from plyworks.operators.statistics import aggregate_position_stats, merge_stats
from plyworks.operators.training import Settings, TrainingState, Trainer
from plyworks.operators.weights import (
    DEFAULT_WIDTH,
    Network,
    validate_tensor_summary,
    collect_tensors,
    describe_tensors,
    init_random_network,
    small_file_splits,
    extract_tensor,
    tensor_shapes,
    create_weights_table,
)
from plyworks.plans.datasets import export_frequent, write_examples
from plyworks.plans.stages import Stages
from plyworks.plans.together import run_concurrently
from plyworks.sources.csv_files import read_labelled
from plyworks.sources.networks import read_weights, write_weights

log = logging.getLogger(__name__)


def load_evaluator(
    spark: SparkSession, path: str, model_name: str | None = None
) -> Evaluator:
    """Load a saved network, raising if a tensor is missing or has the wrong shape."""
    return Evaluator.from_table(read_weights(spark, path, model_name=model_name))


def evaluate_stored(
    labelled: DataFrame, path: str, model_name: str | None = None
) -> Row:
    """Return the `summarize_errors` metrics of a saved network on labelled positions."""
    with load_evaluator(labelled.sparkSession, path, model_name) as evaluator:
        return summarize_errors(with_scores(labelled, evaluator)).first()


def _save_network(
    spark: SparkSession, tensors: Network, model_name: str, path: str
) -> None:
    write_weights(create_weights_table(spark, tensors, model_name), path)


def train_network(
    trainer: Trainer,
    path: str,
    width: int = DEFAULT_WIDTH,
    model_name: str = "main",
    every_loss: bool = True,
) -> list[float | None]:
    """Train a network from seeded random weights and save it.

    Returns the loss before training and after each epoch. This costs an extra pass over the examples per
    epoch; if `every_loss` is false, only the initial and final losses are computed.
    """
    spark = trainer.examples.sparkSession
    initial_network = init_random_network(width, trainer.settings.seed)
    state, losses = trainer.start(initial_network), []

    def record_loss() -> None:
        if every_loss or state.epoch in (0, trainer.settings.epochs):
            losses.append(trainer.loss_in(state))
            log.info("%s, epoch %d: loss %s", model_name, state.epoch, losses[-1])

    while state.epoch < trainer.settings.epochs:
        _, state = run_concurrently(
            spark, record_loss, partial(trainer.run_epoch, state)
        )
    run_concurrently(
        spark,
        record_loss,
        partial(
            _save_network, spark, state.applied_to(initial_network), model_name, path
        ),
    )
    return losses


def verify_saved_loss(trainer: Trainer, path: str, loss: float | None) -> None:
    """Reload a saved network and raise unless it reproduces the final training loss."""
    with load_evaluator(trainer.examples.sparkSession, path) as evaluator:
        reloaded_loss = trainer.loss(evaluator)
    if reloaded_loss != loss and not math.isclose(
        reloaded_loss, loss, rel_tol=1e-9, abs_tol=1e-12
    ):
        raise RuntimeError(
            f"the weights in {path} give a loss of {reloaded_loss}, not {loss}"
        )


def _restore_checkpoint(
    trainer: Trainer, checkpoint_dir: str, epoch: int, steps: int
) -> tuple[Network, TrainingState]:
    spark = trainer.examples.sparkSession
    network = collect_tensors(
        read_weights(spark, f"{checkpoint_dir}/epoch-{epoch}/weights")
    )
    state = trainer.start(network)
    optimiser_table = read_weights(
        spark, f"{checkpoint_dir}/epoch-{epoch}/optimiser"
    ).toArrow()
    for name, moments in state.optimiser().items():
        moments[:] = extract_tensor(optimiser_table, name, moments.shape)
    return network, replace(state, epoch=epoch, steps=steps)


def continue_training(
    trainer: Trainer, weights: DataFrame, checkpoint_dir: str, model_name: str = "main"
) -> list[dict]:
    """Continue training from saved weights up to the configured number of epochs, checkpointing after each.

    `checkpoint_dir/epoch-N` holds the `weights` and the `optimiser` state. A rerun resumes from the last
    complete checkpoint and produces exactly the same result as an uninterrupted run.
    Returns the `epoch`, `loss` and `run` number for every epoch, starting from 0.
    """
    spark = weights.sparkSession
    epochs = trainer.settings.epochs
    fixed_settings = asdict(trainer.settings) | {
        "epochs": None,
        "examples": trainer.count,
    }
    stages = Stages(spark, checkpoint_dir, **fixed_settings)

    history = list(
        takewhile(
            bool, (stages.report(f"epoch-{epoch}") for epoch in range(epochs + 1))
        )
    )
    last_checkpoint = history[-1] if history else {"epoch": 0, "run": 0}
    if last_checkpoint["epoch"]:
        initial_network, state = _restore_checkpoint(
            trainer, checkpoint_dir, last_checkpoint["epoch"], last_checkpoint["steps"]
        )
    else:
        initial_network = collect_tensors(weights)
        state = trainer.start(initial_network)

    for epoch in range(len(history), epochs + 1):
        write_jobs = []
        if epoch:
            state = trainer.run_epoch(state)
            for name, tensors in (
                ("weights", state.applied_to(initial_network)),
                ("optimiser", state.optimiser()),
            ):
                write_jobs.append(
                    partial(
                        _save_network,
                        spark,
                        tensors,
                        model_name,
                        f"{checkpoint_dir}/epoch-{epoch}/{name}",
                    )
                )
        loss, *_ = run_concurrently(spark, partial(trainer.loss_in, state), *write_jobs)
        history.append(
            {
                "epoch": epoch,
                "steps": state.steps,
                "loss": loss,
                "run": last_checkpoint["run"] + 1,
            }
        )
        stages.finish(f"epoch-{epoch}", history[-1])
        log.info("checkpoint in %s: %s", checkpoint_dir, history[-1])
    return history


def compare_widths(
    trainer: Trainer, held_out: DataFrame, widths: Sequence[int], output_dir: str
) -> DataFrame:
    """Train and save one network per width, and flag the one with the lowest held-out MSE as `chosen`."""

    def run_trial(width: int) -> tuple:
        model_name = f"width-{width}"
        losses = train_network(
            trainer, f"{output_dir}/{model_name}", width, model_name, every_loss=False
        )
        metrics = evaluate_stored(held_out, f"{output_dir}/{model_name}")
        n_weights = sum(map(math.prod, tensor_shapes(width).values()))
        return (
            width,
            n_weights,
            trainer.count,
            metrics.samples,
            losses[0],
            losses[-1],
            metrics.mse,
        )

    results = run_concurrently(
        held_out.sparkSession,
        *(partial(run_trial, width) for width in sorted(set(widths))),
    )
    best = min(results, key=lambda result: result[-1] or 0)
    return report(
        held_out.sparkSession,
        [(*result, result is best) for result in results],
        "width int, n_weights bigint, examples bigint, samples bigint,"
        " initial_loss double, final_loss double, test_mse double, chosen boolean",
    )


def run_training_pipeline(
    history: DataFrame,
    copies: DataFrame,
    output_dir: str,
    width: int = DEFAULT_WIDTH,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on the frequent positions in the history and test on those in newly collected games.

    Writes `train`, `test`, `examples` and `weights` under `output_dir`. Rerunning an interrupted job resumes
    from the first incomplete stage; rerunning a completed job starts a new run. The baseline always
    predicts the mean training label.
    """
    spark = history.sparkSession
    stages = Stages.of_run(
        spark, output_dir, "evaluate", width=width, **asdict(settings)
    )

    def export_test_set() -> int:
        return export_frequent(
            aggregate_position_stats(occurrences(replay_games(dedup_games(copies)))),
            f"{output_dir}/test",
        )

    def train() -> dict:
        examples, _ = write_examples(
            read_labelled(spark, f"{output_dir}/train"),
            f"{output_dir}/examples",
            "position",
        )
        trainer = Trainer(examples, settings, "position")
        losses = train_network(
            trainer, f"{output_dir}/weights", width, every_loss=False
        )
        return {
            "examples": trainer.count,
            "mean_label": examples.agg(F.avg("label")).first()[0],
            "losses": losses,
        }

    def evaluate() -> list[float]:
        test_set = read_labelled(spark, f"{output_dir}/test")
        baseline = summarize_errors(
            test_set.withColumn("score", F.lit(train_result["mean_label"]))
        ).first()
        test_metrics = evaluate_stored(test_set, f"{output_dir}/weights")
        return [
            baseline.mse,
            train_result["losses"][0],
            train_result["losses"][-1],
            test_metrics.mse,
            test_metrics.mae,
        ]

    stages.once(
        "training-set",
        lambda: export_frequent(merge_stats(history), f"{output_dir}/train"),
    )
    independent_stages = partial(stages.once, "test-set", export_test_set), partial(
        stages.once, "train", train
    )
    test_count, train_result = run_concurrently(spark, *independent_stages)
    metrics = (
        stages.once("evaluate", evaluate)
        if test_count and train_result["examples"]
        else [None] * 5
    )
    return report(
        spark,
        [(train_result["examples"], test_count, *metrics)],
        "train_examples bigint, test_samples bigint, baseline_mse double,"
        " initial_loss double, final_loss double, test_mse double, test_mae double",
    )


def audit_checkpoints(weights: DataFrame, output_dir: str) -> DataFrame:
    """Write each network in a weights table to its own directory, then read back, validate and summarize them."""
    spark = weights.sparkSession
    model_names = [
        row.model_name for row in weights.select("model_name").distinct().collect()
    ]
    paths = {name: f"{output_dir}/model-{quote(name, safe='')}" for name in model_names}
    with small_file_splits(spark):
        for name, path in paths.items():
            write_weights(weights.filter(F.col("model_name") == name), path)
    summary = describe_tensors(read_weights(spark, *paths.values()))
    summary_rows = summary.collect()
    for name in model_names:
        validate_tensor_summary([row for row in summary_rows if row.model_name == name])
    return report(spark, summary_rows, summary.schema.toDDL()).drop("sound")
