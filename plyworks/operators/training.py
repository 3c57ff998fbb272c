"""Data-parallel training of the evaluator by model averaging (Zinkevich et al., 2010).

Each epoch shuffles the examples into averaging rounds (the `leg` column), and each round into shards. A shard
streams its examples through Adam in mini-batches and emits the rows it updated. A second shuffle, keyed by row
block, averages each row over the shards that updated it, before they diverge too far. The averages are
materialized once, and each shard of the next round reads them along with its examples. They are collected to
the driver once per epoch.

Embedding rows are updated lazily, only in the steps that use them, as is usual for sparse inputs. All
ordering derives from the seed, so a retried task produces identical weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.kernels.network import (
    DENSE_BLOCK_ID,
    EMBEDDING_NAMES,
    NUM_FEATURES,
    dense_shapes,
    iter_rows,
    load_state_blocks,
    rebatch,
    split_dense,
    train_on_batch,
)
from plyworks.operators.examples import BATCH_SIZE, EPOCHS, shuffle_key
from plyworks.operators.rows import report
from plyworks.operators.scoring import Evaluator
from plyworks.operators.weights import Network
from plyworks.session import setting
from plyworks.sources.scratch import Workspace

_BLOCK_ROWS = 128
_BLOCK_SCHEMA = "block long, slots binary, state binary"
_EXAMPLE_COLUMNS = ["white_idx", "black_idx", "label"]
_SHARD_KEY_COLUMNS = ["leg", "shard"]


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters.

    `shards` is the number of parallel training tasks. More shards finish an epoch sooner, in fewer
    steps. `steps_per_leg` is the approximate maximum number of batches per shard in an averaging round.
    """

    seed: int = 0
    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    learning_rate: float = 0.001
    shards: int = 4
    steps_per_leg: int = 2000


@dataclass(frozen=True)
class TrainingState:
    """Model and optimizer state. Axis 0 of `embed` and `dense` holds the weights and Adam's two moment estimates."""

    rows: np.ndarray  # indices of the stacked embedding rows used by the examples
    embed: np.ndarray  # shape (3, len(rows), width)
    dense: (
        np.ndarray
    )  # shape (3, total size of the flattened, concatenated dense tensors)
    epoch: int = 0
    steps: int = 0

    def applied_to(self, network: Network) -> Network:
        """Return a copy of `network` updated with the trained weights."""
        stacked = np.concatenate([network[name] for name in EMBEDDING_NAMES])
        stacked[self.rows] = self.embed[0]
        return dict(zip(EMBEDDING_NAMES, np.split(stacked, 2))) | split_dense(
            self.dense[0], stacked.shape[1]
        )

    def optimiser(self) -> dict[str, np.ndarray]:
        """Return Adam's moment estimates as 2-D views."""
        return {
            "embed_mean": self.embed[1],
            "embed_square": self.embed[2],
            "dense_mean_and_square": self.dense[1:],
        }


def _train_shard(
    inputs: DataFrame,
    shard: int,
    initial_state: Broadcast,
    steps: int,
    settings: Settings,
) -> DataFrame:
    """Train one shard for a round and emit its updated rows by `block`, with `slots` and `state` as raw arrays.

    `inputs` is a single partition: first the blocks updated since `initial_state`, then the examples.
    Each of those blocks is owned by one shard, which forwards the rows it did not update with a null `shard`.
    """
    batch_size = settings.batch_size
    learning_rate = settings.learning_rate
    num_shards = settings.shards

    def serialize_block(
        block_id: int, source_shard: int | None, slots: np.ndarray, state: np.ndarray
    ) -> pa.RecordBatch:
        shard_ids = pa.array([source_shard], pa.int64())
        return pa.record_batch(
            dict(
                block=[block_id],
                shard=shard_ids,
                slots=[slots.tobytes()],
                state=[state.tobytes()],
            )
        )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_ids, embed, dense = initial_state.value
        embed, dense = embed.copy(), dense.copy()
        is_averaged, is_updated = np.zeros((2, len(row_ids)), bool)
        row_to_slot = np.searchsorted(row_ids, np.arange(2 * NUM_FEATURES))

        def iter_examples() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                num_blocks = batch["label"].null_count
                is_averaged[load_state_blocks(batch[:num_blocks], embed, dense)] = True
                yield batch[num_blocks:].select(_EXAMPLE_COLUMNS)

        for step, batch in enumerate(rebatch(iter_examples(), batch_size), steps + 1):
            is_updated[
                train_on_batch(embed, dense, row_to_slot, batch, step, learning_rate)
            ] = True
        if is_updated.any() or shard == DENSE_BLOCK_ID % num_shards:
            yield serialize_block(
                DENSE_BLOCK_ID, shard if is_updated.any() else None, np.arange(1), dense
            )
        is_forwarded = (
            is_averaged
            & ~is_updated
            & (np.arange(len(row_ids)) // _BLOCK_ROWS % num_shards == shard)
        )
        for source_shard, mask in ((shard, is_updated), (None, is_forwarded)):
            for block_start in range(0, len(row_ids), _BLOCK_ROWS):
                if len(
                    slots := block_start
                    + np.flatnonzero(mask[block_start : block_start + _BLOCK_ROWS])
                ):
                    yield serialize_block(
                        block_start // _BLOCK_ROWS,
                        source_shard,
                        slots,
                        embed.take(slots, axis=1),
                    )

    return inputs.mapInArrow(
        train_shard, "block long, shard long, slots binary, state binary"
    )


def _average_blocks(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Average each row over the shards that updated it. Shards are summed one at a time, in a deterministic order.

    A block with a null `shard` holds previous averages, which are retained for rows that no shard updated.
    """

    def average_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        updates = (update for batch in batches for update in iter_rows(batch))
        for block_id, block_updates in groupby(updates, lambda update: update["block"]):
            sums = None
            counts = np.zeros(_BLOCK_ROWS, np.float32)
            for update in block_updates:
                offsets = np.frombuffer(update["slots"], np.int64) % _BLOCK_ROWS
                state = np.frombuffer(update["state"], np.float32).reshape(
                    3, len(offsets), -1
                )
                if sums is None:
                    sums = np.zeros(
                        (
                            3,
                            1 if block_id == DENSE_BLOCK_ID else _BLOCK_ROWS,
                            state.shape[2],
                        ),
                        np.float32,
                    )
                if update["shard"] is None:
                    offsets, state = (
                        offsets[counts[offsets] == 0],
                        state[:, counts[offsets] == 0],
                    )
                sums[:, offsets] += state
                counts[offsets] += 1
            offsets = np.flatnonzero(counts)
            slots = block_id * _BLOCK_ROWS + offsets
            mean = sums.take(offsets, axis=1) / counts[offsets, None]
            yield pa.record_batch(
                dict(block=[block_id], slots=[slots.tobytes()], state=[mean.tobytes()])
            )

    sorted_df = blocks.repartition(num_partitions, "block").sortWithinPartitions(
        "block", F.asc_nulls_last("shard")
    )
    return sorted_df.mapInArrow(average_partition, _BLOCK_SCHEMA)


class Trainer:
    """Train on the output of `build_training_examples`.

    The examples are read several times, so they should be materialized. `key` is their unique ID column.
    """

    def __init__(
        self, examples: DataFrame, settings: Settings = Settings(), key: str = "row_id"
    ):
        self.examples = examples
        self.settings = settings
        self._key = key
        self.count = examples.count()
        self.shards = settings.shards
        self.legs = max(
            1,
            math.ceil(
                self.count
                / (self.shards * settings.batch_size * settings.steps_per_leg)
            ),
        )
        white_rows, black_rows = (
            examples.select(F.explode(side).alias("row"))
            for side in ("white_idx", "black_idx")
        )
        used_rows = white_rows.union(
            black_rows.select(F.col("row") + NUM_FEATURES)
        ).distinct()
        self._rows = np.sort(used_rows.toArrow()["row"].to_numpy())

    def start(self, network: Network) -> TrainingState:
        """Build the initial training state from `network`."""
        embed = np.concatenate([network[name] for name in EMBEDDING_NAMES])[self._rows]
        dense = np.concatenate(
            [network[name].ravel() for name in dense_shapes(embed.shape[1])]
        )
        state = TrainingState(
            self._rows,
            np.zeros((3, *embed.shape), np.float32),
            np.zeros((3, *dense.shape), np.float32),
        )
        state.embed[0], state.dense[0] = embed, dense
        return state

    def run_epoch(self, state: TrainingState) -> TrainingState:
        """Train on every example once, in an order determined by the seed and the epoch number."""
        spark = self.examples.sparkSession
        steps = state.steps
        updates = report(spark, [], _BLOCK_SCHEMA)
        initial_state = spark.sparkContext.broadcast(
            (state.rows, state.embed, state.dense)
        )
        try:
            # By default Spark would run a union of single partitions, and therefore all shards, in one task.
            with Workspace(spark) as workspace, setting(
                spark, "spark.sql.unionOutputPartitioning", "false"
            ):
                sharded_df = workspace.table(
                    self.deal(state.epoch + 1).hint("rebalance", *_SHARD_KEY_COLUMNS),
                    partition_by=_SHARD_KEY_COLUMNS,
                )
                for round_index in range(self.legs):
                    previous_updates = (
                        workspace.table(updates) if round_index else updates
                    )
                    updates = self._run_leg(
                        sharded_df.filter(F.col("leg") == round_index),
                        initial_state,
                        previous_updates,
                        steps,
                    )
                    steps += math.ceil(
                        self.count
                        / (self.legs * self.shards * self.settings.batch_size)
                    )
                updates = updates.toArrow()
        finally:
            initial_state.destroy()
        embed = state.embed.copy()
        dense = state.dense.copy()
        load_state_blocks(updates, embed, dense)
        return replace(
            state, embed=embed, dense=dense, epoch=state.epoch + 1, steps=steps
        )

    def deal(self, epoch: int) -> DataFrame:
        """Assign each example a round (`leg`), a `shard` and a sort key within the shard (`draw`) for an epoch."""
        bucket = F.pmod("draw", F.lit(self.shards * self.legs))
        keyed_df = self.examples.withColumn(
            "draw", shuffle_key(self._key, self.settings.seed, F.lit(epoch))
        )
        return keyed_df.withColumns(
            {
                "leg": F.floor(bucket / self.shards),
                "shard": (bucket % self.shards).cast("int"),
            }
        )

    def _run_leg(
        self,
        round_df: DataFrame,
        initial_state: Broadcast,
        updates: DataFrame,
        steps: int,
    ) -> DataFrame:
        """Run one round on top of the previous `updates`, and return all blocks updated since `initial_state`."""

        def run_shard(shard: int) -> DataFrame:
            shard_df = (
                round_df.filter(F.col("shard") == shard)
                .unionByName(updates, allowMissingColumns=True)
                .coalesce(1)
            )
            inputs = shard_df.sortWithinPartitions(
                F.asc_nulls_first("draw"), self._key
            ).select(*_EXAMPLE_COLUMNS, *updates.columns)
            return _train_shard(inputs, shard, initial_state, steps, self.settings)

        return _average_blocks(
            reduce(DataFrame.unionByName, map(run_shard, range(self.shards))),
            self.shards,
        )

    def loss(self, evaluator: Evaluator) -> float | None:
        """Return the mean squared error over all examples. Summing as decimals makes it independent of task order."""
        error = evaluator.score_features("white_idx", "black_idx") - F.col("label")
        total = self.examples.agg(F.sum((error**2).cast("decimal(38, 18)"))).first()[0]
        return None if total is None else float(total) / self.count

    def loss_in(self, state: TrainingState) -> float | None:
        """Compute `loss` using the weights in `state`."""
        dense = split_dense(state.dense[0], state.embed.shape[2])
        with Evaluator.from_rows(
            self.examples.sparkSession, dense, state.rows, state.embed[0]
        ) as evaluator:
            return self.loss(evaluator)
