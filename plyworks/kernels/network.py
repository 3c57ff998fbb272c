"""Inference and training kernels for the evaluator, operating on one batch of rows.

Each side's features select rows of that side's embedding table, which are summed. The two sums pass
through three dense layers, with a ReLU after the first two. Here the two embedding tables are stacked,
so Black's feature f is row NUM_FEATURES + f.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from plyworks.kernels.notation import read_squares
from plyworks.kernels.rules import KING, PROMOTED, piece

NUM_FEATURES = 40_960
HIDDEN_SIZE = 32
EMBEDDING_NAMES = ("white_embed", "black_embed")
DENSE_BLOCK_ID = (
    -1
)  # id of the serialized training state block that holds the dense layers

# Default hyperparameters of the Adam optimizer (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


def dense_shapes(width: int) -> dict[str, tuple[int, int]]:
    return {
        "dense1_weight": (HIDDEN_SIZE, 2 * width),
        "dense1_bias": (1, HIDDEN_SIZE),
        "dense2_weight": (HIDDEN_SIZE, HIDDEN_SIZE),
        "dense2_bias": (1, HIDDEN_SIZE),
        "dense3_weight": (1, HIDDEN_SIZE),
        "dense3_bias": (1, 1),
    }


def split_dense(vector: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Return the dense tensors as views into a flat parameter vector."""
    tensors, offset = {}, 0
    for name, (rows, columns) in dense_shapes(width).items():
        tensors[name] = vector[offset : offset + rows * columns].reshape(rows, columns)
        offset += rows * columns
    return tensors


def _score(model, sides):
    """Run the forward pass of a folded model, given each side's (features, offsets, lengths) for all boards.

    Unlike a BLAS product, `einsum` sums a row in the same order regardless of its index in the batch, so
    identical boards get identical scores.
    """
    hidden = np.tile(model["dense1_bias"], (len(sides[0][1]), 1))
    for table, (features, offsets, lengths) in zip(model["folded"], sides):
        longest_first = np.argsort(-lengths)
        offsets = offsets[longest_first]
        sums = np.zeros_like(hidden)
        for slot in range(lengths.max(initial=0)):
            num_active = np.count_nonzero(lengths > slot)
            sums[:num_active] += table.take(
                features[offsets[:num_active] + slot], axis=0
            )
        hidden[longest_first] += sums
    for layer in ("dense2", "dense3"):
        hidden = (
            np.einsum("ni,oi->no", np.maximum(hidden, 0), model[f"{layer}_weight"])
            + model[f"{layer}_bias"]
        )
    return hidden[:, 0]


def score_features(model, white: pa.Array, black: pa.Array) -> np.ndarray:
    sides = [
        (side.values, side.offsets[:-1], side.value_lengths())
        for side in (white, black)
    ]
    return _score(model, [[array.to_numpy() for array in side] for side in sides])


def score_placements(model, placements: pa.Array, batch_size: int = 2048) -> np.ndarray:
    """Score well-formed placements. HalfKP features are computed here because they are larger than the input strings."""
    scores = np.empty(len(placements))
    for start in range(0, len(placements), batch_size):
        squares = read_squares(placements[start : start + batch_size]) & (PROMOTED - 1)
        piece_indices = np.flatnonzero(
            squares & ~(piece(KING, 0) | piece(KING, 1)) != 0
        )
        board_ids = piece_indices >> 6
        piece_bit = np.bitwise_count(squares.take(piece_indices) - 1).astype(int)
        piece_square = (piece_bit % 6 * 2 + piece_bit // 6) * 64 + (piece_indices & 63)
        lengths = np.bincount(board_ids, minlength=len(squares))
        sides = []
        for side, perspective_mask in enumerate((0, 64 | 56)):
            is_king = squares[:, ::-1] == piece(KING, side)
            features = (63 - is_king.argmax(axis=1))[board_ids] * 640 + (
                piece_square ^ perspective_mask
            )
            sides.append(
                (features, np.cumsum(lengths) - lengths, lengths * is_king.any(axis=1))
            )
        scores[start : start + batch_size] = _score(model, sides)
    return scores


def compute_gradients(embed, dense, multi_hot, labels):
    """Compute the gradients of the mean squared error with respect to `embed` and `dense`.

    `multi_hot` has two rows per example, White's and Black's, with a 1 for each row of `embed` to sum.
    """
    weight1, bias1, weight2, bias2, weight3, bias3 = split_dense(
        dense, embed.shape[1]
    ).values()
    sums = (multi_hot @ embed).reshape(len(labels), -1)
    hidden1 = np.maximum(sums @ weight1.T + bias1, 0)
    hidden2 = np.maximum(hidden1 @ weight2.T + bias2, 0)
    grad_score = (hidden2 @ weight3.T + bias3 - labels[:, None]) * (2 / len(labels))
    grad_hidden2 = grad_score @ weight3 * (hidden2 > 0)
    grad_hidden1 = grad_hidden2 @ weight2 * (hidden1 > 0)
    grad_dense = []
    for grad_output, inputs in (
        (grad_hidden1, sums),
        (grad_hidden2, hidden1),
        (grad_score, hidden2),
    ):
        grad_dense += [(grad_output.T @ inputs).ravel(), grad_output.sum(axis=0)]
    return multi_hot.T @ (grad_hidden1 @ weight1).reshape(
        len(multi_hot), -1
    ), np.concatenate(grad_dense)


def adam_step(state, gradient, step: int, learning_rate: float) -> None:
    """Apply an Adam update in place to `state` (parameters, first moments, second moments). Overwrites `gradient`."""
    params, first_moment, second_moment = state
    gradient *= 1 - MEAN_DECAY
    first_moment *= MEAN_DECAY
    first_moment += gradient
    gradient *= gradient
    gradient *= (1 - SQUARE_DECAY) / (1 - MEAN_DECAY) ** 2
    second_moment *= SQUARE_DECAY
    second_moment += gradient
    bias_correction = (1 - SQUARE_DECAY**step) ** 0.5
    update = np.sqrt(second_moment, out=gradient)
    update += EPSILON * bias_correction
    np.divide(first_moment, update, out=update)
    update *= learning_rate * bias_correction / (1 - MEAN_DECAY**step)
    params -= update


def train_on_batch(
    embed, dense, slots, batch: pa.RecordBatch, step: int, learning_rate: float
) -> np.ndarray:
    """Run one Adam step on the dense layers and the active embedding rows, and return those rows' indices in `embed`.

    `slots` maps each row of the stacked embedding tables to its index in `embed`.
    """
    white = batch["white_idx"]
    black = batch["black_idx"]
    feature_rows = np.concatenate(
        [white.flatten().to_numpy(), black.flatten().to_numpy() + NUM_FEATURES]
    )
    active_slots, column_indices = np.unique(slots[feature_rows], return_inverse=True)
    lengths = np.concatenate([white.value_lengths(), black.value_lengths()])
    multi_hot = np.zeros((2 * len(batch), len(active_slots)), np.float32)
    multi_hot[
        np.arange(len(multi_hot)).reshape(-1, 2).T.repeat(lengths), column_indices
    ] = 1
    active_embed = embed.take(active_slots, axis=1)
    grad_embed, grad_dense = compute_gradients(
        active_embed[0], dense[0], multi_hot, batch["label"].to_numpy()
    )
    adam_step(active_embed, grad_embed, step, learning_rate)
    adam_step(dense, grad_dense, step, learning_rate)
    embed[:, active_slots] = active_embed
    return active_slots


def iter_rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as Python dicts one at a time, to avoid copying many large rows at once."""
    for index in range(len(table)):
        yield from table.slice(index, 1).to_pylist()


def load_state_blocks(
    blocks: pa.Table | pa.RecordBatch, embed: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Load rows of `block`, `slots` and `state` (the last two as raw array bytes) into the training state in place.

    Returns a boolean mask of the `embed` slots that were written.
    """
    written_mask = np.zeros(embed.shape[1], bool)
    for block in iter_rows(blocks.select(["block", "slots", "state"])):
        values = np.frombuffer(block["state"], np.float32)
        if block["block"] == DENSE_BLOCK_ID:
            dense[:] = values.reshape(dense.shape)
        else:
            slots = np.frombuffer(block["slots"], np.int64)
            embed[:, slots], written_mask[slots] = (
                values.reshape(3, -1, embed.shape[2]),
                True,
            )
    return written_mask


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `batch_size`. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        aligned_length = len(batch) - len(batch) % batch_size
        yield from (
            batch.slice(start, batch_size)
            for start in range(0, aligned_length, batch_size)
        )
        remainder = [batch.slice(aligned_length)]
    yield from filter(len, remainder)
