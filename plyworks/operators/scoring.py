"""Score positions with an evaluator network."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from plyworks.functions import fen
from plyworks.kernels.network import (
    EMBEDDING_NAMES,
    NUM_FEATURES,
    HIDDEN_SIZE,
    score_features,
    score_placements,
)
from plyworks.operators.weights import (
    InvalidWeightsError,
    Network,
    collect_tensors,
    small_file_splits,
)


def _split_first_layer_by_side(network: Network) -> np.ndarray:
    return network["dense1_weight"].astype(np.float64).T.reshape(2, -1, HIDDEN_SIZE)


class Evaluator:
    """A broadcast network that scores columns in double precision.

    There is no activation between the embeddings and the first dense layer, so their product is
    precomputed (`folded`). The broadcast is then 21 MB regardless of network width, and scoring a
    position costs one 32-element vector addition per piece and side.
    """

    def __init__(self, spark: SparkSession, dense: Network, folded: np.ndarray):
        model = {
            name: dense[name].astype(np.float64)
            for name in dense.keys() - {*EMBEDDING_NAMES, "dense1_weight"}
        }
        self._model = spark.sparkContext.broadcast(model | {"folded": folded})

    @classmethod
    def from_rows(
        cls,
        spark: SparkSession,
        dense: Network,
        row_ids: np.ndarray,
        values: np.ndarray,
    ) -> "Evaluator":
        """Build an evaluator during training from a subset of the stacked embedding rows. Other rows are zero."""
        folded = np.zeros((2, NUM_FEATURES, HIDDEN_SIZE))
        for side, layer in enumerate(_split_first_layer_by_side(dense)):
            side_mask = row_ids // NUM_FEATURES == side
            folded[side, row_ids[side_mask] % NUM_FEATURES] = values[side_mask] @ layer
        return cls(spark, dense, folded)

    @classmethod
    def from_table(cls, weights: DataFrame) -> "Evaluator":
        """Load one network from a weights table. Raise `InvalidWeightsError` unless it is complete and finite."""
        dense = collect_tensors(weights, with_embeddings=False)
        layers = _split_first_layer_by_side(dense)
        width = layers.shape[1]

        def project_embeddings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for side, name in enumerate(EMBEDDING_NAMES):
                    has_expected_width = pc.equal(
                        batch["weights"].value_lengths(), width
                    )
                    rows = batch.filter(
                        pc.and_(pc.equal(batch["tensor"], name), has_expected_width)
                    )
                    values = (
                        np.asarray(rows["weights"].flatten()).reshape(-1, width)
                        @ layers[side]
                    )
                    block = dict(
                        side=[side],
                        rows=[rows["row_no"].to_numpy().tobytes()],
                        values=[values.tobytes()],
                    )
                    yield pa.record_batch(block)

        embeddings = weights.filter(
            F.col("tensor").isin(*EMBEDDING_NAMES)
            & F.col("row_no").between(0, NUM_FEATURES - 1)
        )
        embeddings = embeddings.select("tensor", "row_no", "weights")
        with small_file_splits(weights.sparkSession):
            blocks = embeddings.mapInArrow(
                project_embeddings, "side long, rows binary, values binary"
            ).toArrow()
        folded = np.full((2, NUM_FEATURES, HIDDEN_SIZE), np.nan)
        for block in blocks.to_pylist():
            row_ids = np.frombuffer(block["rows"], np.int32)
            folded[block["side"], row_ids] = np.frombuffer(block["values"]).reshape(
                -1, HIDDEN_SIZE
            )
        for name, table in zip(EMBEDDING_NAMES, folded):
            if not np.isfinite(table).all():
                raise InvalidWeightsError(
                    f"{name} must have the rows 0 to {NUM_FEATURES - 1}, each with {width} finite values"
                )
        return cls(weights.sparkSession, dense, folded)

    def score(self, position: Column | str) -> Column:
        """Score a FEN from White's perspective. Return null if the FEN is malformed."""
        model = self._model

        def score(placements: pa.Array) -> pa.Array:
            is_valid = np.asarray(placements.is_valid())
            scores = np.zeros(len(placements))
            scores[is_valid] = score_placements(model.value, placements.drop_null())
            return pa.array(scores, mask=~is_valid)

        return F.arrow_udf(score, DoubleType())(
            F.when(fen.is_valid(position), fen.extract_placement(position))
        )

    def score_each(self, positions: Column | str) -> Column:
        """Score each element of an array of positions produced by a replay."""
        model = self._model

        def score_each(position_lists: pa.Array) -> pa.Array:
            placements = pc.list_element(
                pc.split_pattern(position_lists.values, " ", max_splits=1), 0
            )
            return pa.ListArray.from_arrays(
                position_lists.offsets, score_placements(model.value, placements)
            )

        return F.arrow_udf(score_each, ArrayType(DoubleType()))(positions)

    def score_features(
        self, white_idx: Column | str, black_idx: Column | str
    ) -> Column:
        """Score a training example from its feature indices."""
        model = self._model

        def score_example(
            white_features: pa.Array, black_features: pa.Array
        ) -> pa.Array:
            return pa.array(score_features(model.value, white_features, black_features))

        return F.arrow_udf(score_example, DoubleType())(white_idx, black_idx)

    def __enter__(self) -> "Evaluator":
        return self

    def __exit__(self, *exc_info: object) -> None:
        """Destroy the broadcast immediately. Columns built from this evaluator cannot be computed afterwards."""
        self._model.destroy()
