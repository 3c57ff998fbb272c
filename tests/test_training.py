"""Tests for the evaluation network: numerical correctness, weight storage, sharded training and crash recovery."""

import random
import tracemalloc
from statistics import fmean, pvariance

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plyworks.kernels import network
from plyworks.operators.examples import assign_epoch_batches
from plyworks.operators.rows import report
from plyworks.operators.scoring import Evaluator
from plyworks.operators.training import Settings, Trainer
from plyworks.operators.weights import (
    InvalidWeightsError,
    validate_tensor_summary,
    collect_tensors,
    describe_tensors,
    init_random_network,
    create_weights_table,
)
from plyworks.plans import training
from plyworks.plans.datasets import write_examples
from plyworks.sources.files import overwrite_table
from plyworks.sources.networks import read_weights
from plyworks.sources.scratch import new_folder
from tests.brute_force import forward_pass
from tests.compare import assert_same_rows, to_tuples
from tests.plain_chess import Board, features, replay
from tests.stops import SimulatedCrash, get_file_mtimes, stop_at
from tests.traffic import shuffle_write_bytes, stages_run

WIDTH = 8


def make_pawn_endgames(spark, count, seed):
    """Generate random pawn endgames labelled by White's pawn advantage."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        pawns = {
            (rng.randrange(8), rng.randrange(3, 5)): rng.choice("Pp") for _ in range(5)
        }
        position = Board(
            pawns | {(4, 0): "K", (4, 7): "k"}, True, frozenset(), None, 0, 1
        ).position()
        rows.append(
            (
                row_id,
                position,
                sum(0.2 if pawn == "P" else -0.2 for pawn in pawns.values()),
            )
        )
    return report(spark, rows, "row_id bigint, position string, result double")


@pytest.fixture(scope="module")
def examples(spark):
    return write_examples(
        make_pawn_endgames(spark, 2000, seed=0), new_folder(spark, "examples")
    )[0]


@pytest.fixture(scope="module")
def stored(spark):
    return overwrite_table(
        create_weights_table(spark, init_random_network(WIDTH), "tiny"),
        new_folder(spark, "weights"),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    embed = rng.normal(size=(6, 3))
    feature_mask = rng.integers(0, 2, (8, 6))
    labels = rng.normal(size=4)
    dense = rng.normal(size=sum(map(np.prod, network.dense_shapes(3).values()))) / 3

    def compute_loss():
        tensors = {"white_embed": embed, "black_embed": embed} | network.split_dense(
            dense, 3
        )
        scores = [
            forward_pass(tensors, *map(np.flatnonzero, side_masks))
            for side_masks in feature_mask.reshape(4, 2, 6)
        ]
        return np.mean((scores - labels) ** 2)

    for params, gradient in zip(
        (embed.ravel(), dense),
        network.compute_gradients(embed, dense, feature_mask, labels),
    ):
        for i, value in enumerate(params.copy()):
            params[i] = value + 1e-6
            loss_plus = compute_loss()
            params[i] = value - 1e-6
            assert (loss_plus - compute_loss()) / 2e-6 == pytest.approx(
                gradient.flat[i], abs=1e-6
            )
            params[i] = value


def test_adam_step_matches_published_formulas():
    state, (params, moment1, moment2) = np.zeros((3, 5)), np.zeros((3, 5))
    for step, gradient in enumerate(np.random.default_rng(0).normal(size=(20, 5)), 1):
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        params = params - 0.001 * (moment1 / (1 - 0.9**step)) / (
            np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
        )
        network.adam_step(state, gradient.copy(), step, 0.001)
    assert state == pytest.approx(np.array([params, moment1, moment2]))


def test_rebatch_preserves_all_rows_including_final_partial_batch():
    batches = [
        pa.record_batch({"n": np.arange(start, end)})
        for start, end in ((0, 3), (3, 3), (3, 70))
    ]
    assert [batch["n"].to_pylist() for batch in network.rebatch(iter(batches), 32)] == [
        list(range(start, end)) for start, end in ((0, 32), (32, 64), (64, 70))
    ]


def test_load_state_blocks_does_not_allocate_full_copy():
    expected = np.random.default_rng(0).random((3, 6400, 64), np.float32)
    block_slots = np.split(np.arange(6400), 50)
    states = [expected[:, slots].tobytes() for slots in block_slots]
    blocks = pa.record_batch(
        {
            "block": range(50),
            "slots": [slots.tobytes() for slots in block_slots],
            "state": states,
        }
    )
    embed = np.zeros_like(expected)
    tracemalloc.start()
    try:
        network.load_state_blocks(blocks, embed, np.zeros(0))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(embed, expected) and peak_bytes < expected.nbytes / 10


def test_stored_weights_round_trip_and_match_reference_scores(spark, stored):
    original = init_random_network(WIDTH)
    loaded = collect_tensors(stored)
    assert all(np.array_equal(original[name], loaded[name]) for name in original)
    positions = make_pawn_endgames(spark, 50, seed=1)
    duplicated = positions.union(positions.orderBy(F.desc("row_id")))
    scores = set(
        to_tuples(
            duplicated.select(
                "position", Evaluator.from_table(stored).score("position")
            )
        )
    )
    expected = {
        (row.position, forward_pass(original, *features(row.position)))
        for row in positions.collect()
    }
    assert_same_rows(scores, expected)


def make_row_mutator(tensor, column, value):
    return lambda df: df.withColumn(
        column, F.expr(f"if(tensor = '{tensor}' AND row_no = 0, {value}, {column})")
    )


@pytest.mark.parametrize(
    "tensor, damage",
    [
        ("dense2_bias", lambda df: df.filter("tensor <> 'dense2_bias'")),
        ("black_embed", make_row_mutator("black_embed", "row_no", "1")),
        (
            "white_embed",
            make_row_mutator("white_embed", "weights", "slice(weights, 1, 3)"),
        ),
        (
            "white_embed",
            make_row_mutator(
                "white_embed", "weights", "array_repeat(float('NaN'), size(weights))"
            ),
        ),
        ("dense2_weight", make_row_mutator("dense2_weight", "row_no", "32")),
        (
            "dense3_bias",
            make_row_mutator("dense3_bias", "weights", "array(float(NULL))"),
        ),
    ],
)
def test_corrupt_weights_are_rejected(stored, tensor, damage):
    with pytest.raises(InvalidWeightsError, match=tensor):
        Evaluator.from_table(damage(stored))
    with pytest.raises(InvalidWeightsError, match=tensor):
        validate_tensor_summary(describe_tensors(damage(stored)).collect())


@pytest.mark.parametrize("steps_per_leg, legs", [(2000, 1), (2, 2), (1, 4)])
def test_epoch_matches_local_shard_training_averaged_after_each_leg(
    examples, steps_per_leg, legs
):
    trainer = Trainer(
        examples.filter("row_id < 300"),
        Settings(seed=3, shards=3, steps_per_leg=steps_per_leg),
    )
    initial, assignments = trainer.start(init_random_network(WIDTH)), trainer.deal(
        1
    ).toArrow().sort_by("draw")
    assignments = [
        assignments.filter(assignments["leg"].to_numpy() == leg)
        for leg in range(trainer.legs)
    ]
    assert len(assignments) == legs
    assert sorted(
        row_id for leg_rows in assignments for row_id in leg_rows["row_id"].to_pylist()
    ) == list(range(300))

    slots = np.searchsorted(initial.rows, np.arange(2 * network.NUM_FEATURES))
    embed = initial.embed
    dense = initial.dense
    for leg, leg_rows in enumerate(assignments):
        shard_embeds = np.stack([embed] * 3)
        shard_dense = np.stack([dense] * 3)
        updated = np.zeros((3, 1, len(initial.rows), 1))
        for shard in range(3):
            shard_rows = leg_rows.filter(
                leg_rows["shard"].to_numpy() == shard
            ).combine_chunks()
            for step, batch in enumerate(
                shard_rows.to_batches(32), leg * steps_per_leg + 1
            ):
                updated[
                    shard,
                    0,
                    network.train_on_batch(
                        shard_embeds[shard],
                        shard_dense[shard],
                        slots,
                        batch,
                        step,
                        0.001,
                    ),
                ] = 1
        embed = (
            embed + (shard_embeds - embed).sum(axis=0) / updated.sum(axis=0).clip(1)
        ).astype(np.float32)
        dense = shard_dense.mean(axis=0)
    state = trainer.run_epoch(initial)
    assert state.embed == pytest.approx(
        embed, abs=1e-7
    ) and state.dense == pytest.approx(dense, abs=1e-7)


def test_shards_train_in_parallel_without_shuffling_averaged_state_per_shard(
    spark, examples
):
    trainer = Trainer(examples, Settings(steps_per_leg=4))
    initial = trainer.start(init_random_network(256))
    with stages_run(spark) as stages:
        trainer.run_epoch(initial)
    emitted_bytes = (
        trainer.legs * trainer.shards * (initial.embed.nbytes + initial.dense.nbytes)
    )
    assert trainer.legs == 4 and shuffle_write_bytes(stages) < 1.3 * emitted_bytes
    training_stages = sorted(stages, key=lambda stage: stage.shuffleWriteBytes())[
        -trainer.legs :
    ]
    assert all(stage.numTasks() >= trainer.shards for stage in training_stages)


def test_single_shard_shuffles_each_state_row_at_most_once_per_leg(spark, examples):
    trainer = Trainer(examples, Settings(shards=1, steps_per_leg=21))
    initial = trainer.start(init_random_network(256))
    with stages_run(spark) as stages:
        trainer.run_epoch(initial)
    assert trainer.legs == 3 and shuffle_write_bytes(stages) < 1.1 * trainer.legs * (
        initial.embed.nbytes + initial.dense.nbytes
    )


def test_trained_network_generalizes_to_held_out_positions(spark, examples, tmp_path):
    trainer = Trainer(examples, Settings(epochs=3, learning_rate=0.01))
    held_out = make_pawn_endgames(spark, 300, seed=1)
    losses = training.train_network(trainer, str(tmp_path), WIDTH)
    variance = pvariance(row.result for row in held_out.collect())
    assert training.evaluate_stored(held_out, str(tmp_path)).mse < variance / 10
    saved_weights = collect_tensors(read_weights(spark, str(tmp_path)))
    errors = [
        forward_pass(saved_weights, row.white_idx, row.black_idx) - row.label
        for row in examples.collect()
    ]
    assert losses[-1] == pytest.approx(fmean(error**2 for error in errors))
    with pytest.raises(RuntimeError, match="give a loss of"):
        training.verify_saved_loss(trainer, str(tmp_path), losses[0])


def test_resumed_training_matches_uninterrupted_training(
    spark, examples, stored, tmp_path, monkeypatch
):
    config = Settings(epochs=2)
    uninterrupted = training.continue_training(
        Trainer(examples, config), stored, f"{tmp_path}/whole"
    )
    with stop_at(monkeypatch, training, "write_weights", call=4), pytest.raises(
        SimulatedCrash
    ):
        training.continue_training(
            Trainer(examples, config), stored, f"{tmp_path}/stopped"
        )
    resumed = training.continue_training(
        Trainer(examples.repartition(3), config), stored, f"{tmp_path}/stopped"
    )

    assert [epoch["run"] for epoch in resumed] == [1, 1, 2]
    assert [epoch["loss"] for epoch in resumed] == [
        epoch["loss"] for epoch in uninterrupted
    ]
    final_weights = [
        collect_tensors(read_weights(spark, f"{tmp_path}/{run}/epoch-2/weights"))
        for run in ("whole", "stopped")
    ]
    assert all(
        np.array_equal(final_weights[0][name], final_weights[1][name])
        for name in final_weights[0]
    )


def test_restarted_training_pipeline_does_not_retrain(spark, tmp_path, monkeypatch):
    history = make_pawn_endgames(spark, 50, seed=0).withColumn("total", F.lit(11))
    raw_games = spark.range(11).selectExpr(
        "string(id) AS uuid", "'1. e4 1-0' AS pgn", "'2025-03' AS month_key"
    )
    args = history, raw_games, str(tmp_path), WIDTH, Settings(epochs=1)
    with stop_at(monkeypatch, training, "evaluate_stored"), pytest.raises(
        SimulatedCrash
    ):
        training.run_training_pipeline(*args)
    mtimes_before = get_file_mtimes(tmp_path)
    result = training.run_training_pipeline(*args).first()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    saved_weights = collect_tensors(read_weights(spark, f"{tmp_path}/weights"))
    errors = [
        forward_pass(saved_weights, *features(board.position())) - 1
        for board in replay("1. e4")
    ]
    assert (result.test_samples, result.test_mae) == (
        2,
        pytest.approx(fmean(map(abs, errors))),
    )


def test_batch_assignment_depends_on_seed_but_not_partitioning(examples):
    assignments = to_tuples(assign_epoch_batches(examples, seed=1, epochs=2))
    assert_same_rows(
        assign_epoch_batches(examples.repartition(5), seed=1, epochs=2), assignments
    )
    assert set(to_tuples(assign_epoch_batches(examples, seed=2, epochs=2))) != set(
        assignments
    )
