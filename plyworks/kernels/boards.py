"""Implementations of the Arrow UDFs that need the move rules. Each maps a batch of columns to one column."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from plyworks.kernels.notation import read_moves, read_positions, write_positions
from plyworks.kernels.rules import (
    PIECE_TYPES,
    concatenate,
    in_check,
    legal_moves,
    play,
    take,
)

# Process data in chunks that fit in the CPU cache, regardless of Spark's batch size.
REPLAY_BATCH_SIZE = 3000
EXPANSION_BATCH_SIZE = 500
# A replay keeps all its boards in memory until the last game ends, so this determines worker memory usage.
BOARDS_REPLAYED_AT_ONCE = 120_000


def _group_into_lists(values, group_ids, length):
    """Group values into `length` lists by group id, preserving their order within each list."""
    offsets = np.append(0, np.cumsum(np.bincount(group_ids, minlength=length)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.take(np.argsort(group_ids, kind="stable"))
    )


def _replay(starts, lines, describe, drops=False):
    """Replay all games in lockstep, one ply at a time, and return `describe(boards)` grouped by game.

    A game stops at its first token that does not match exactly one legal move. A null start position
    yields an empty list.
    """
    moves, move_indices = read_moves(lines.flatten(), drops)
    length = lines.value_lengths().fill_null(0).to_numpy()
    token_offsets = np.cumsum(length) - length
    game_ids = np.flatnonzero(starts.is_valid())
    boards = read_positions(starts.drop_null())
    buffer, game_id_chunks, output_chunks = [], [], []
    for ply in count():
        buffer.append((game_ids, boards))
        active = np.flatnonzero(length[game_ids] > ply)
        if not len(active) or len(buffer) * len(game_ids) >= REPLAY_BATCH_SIZE:
            buffered_ids, buffered_boards = concatenate(buffer)
            game_id_chunks.append(buffered_ids)
            output_chunks.append(describe(buffered_boards))
            buffer = []
        if not len(active):
            return _group_into_lists(
                pa.concat_arrays(output_chunks),
                np.concatenate(game_id_chunks),
                len(starts),
            )
        game_ids = game_ids[active]
        source_rows, boards = play(
            take(boards, active),
            take(moves, move_indices[token_offsets[game_ids] + ply]),
        )
        unambiguous = np.flatnonzero(np.bincount(source_rows)[source_rows] == 1)
        if len(unambiguous) < len(source_rows):
            source_rows = source_rows[unambiguous]
            boards = take(boards, unambiguous)
        game_ids = game_ids[source_rows]


def with_chunked_output(replay: Callable[[pa.Array, pa.Array], pa.Array]) -> Callable:
    """Wrap a replay kernel as a batch iterator that yields chunks of similar board count, never splitting a game."""

    def replay_in_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for starts, lines in batches:
            board_counts = lines.value_lengths().fill_null(0).to_numpy() + 1
            _, chunk_offsets = np.unique(
                (np.cumsum(board_counts) - board_counts) // BOARDS_REPLAYED_AT_ONCE,
                return_index=True,
            )
            for begin, end in pairwise([*chunk_offsets, len(starts)]):
                yield replay(starts[begin:end], lines[begin:end])

    return replay_in_chunks


def replay_positions(starts: pa.Array, lines: pa.Array) -> pa.Array:
    return _replay(starts, lines, write_positions)


def replay_with_clocks(starts: pa.Array, lines: pa.Array) -> pa.Array:
    def describe(boards):
        return pa.StructArray.from_arrays(
            [write_positions(boards), boards.quiet], ["position", "quiet"]
        )

    return _replay(starts, lines, describe)


def replay_with_drops(starts: pa.Array, lines: pa.Array) -> pa.Array:
    def describe(boards):
        columns = [
            write_positions(boards, mark_promoted=True),
            in_check(boards.squares, boards.side),
        ]
        return pa.StructArray.from_arrays(columns, ["position", "check"])

    return _replay(starts, lines, describe, drops=True)


def next_positions(positions: pa.Array) -> pa.Array:
    """Return the successors of each position, one per legal move."""
    output_chunks = []
    for offset in range(0, len(positions) or 1, EXPANSION_BATCH_SIZE):
        chunk = positions.slice(offset, EXPANSION_BATCH_SIZE)
        boards = read_positions(chunk.drop_null())
        source_rows, successors = concatenate(
            [legal_moves(boards, piece_type) for piece_type in PIECE_TYPES]
        )
        output_chunks.append(
            _group_into_lists(
                write_positions(successors),
                np.flatnonzero(chunk.is_valid())[source_rows],
                len(chunk),
            )
        )
    return pa.concat_arrays(output_chunks)


def endings(positions: pa.Array) -> pa.Array:
    """Classify positions as `checkmate`, `stalemate` or `open`. A board is pruned once a legal move is found."""
    candidate_rows = np.flatnonzero(positions.is_valid())
    boards = read_positions(positions.drop_null())
    for piece_type in PIECE_TYPES:
        remaining = np.setdiff1d(
            np.arange(len(candidate_rows)), legal_moves(boards, piece_type)[0]
        )
        candidate_rows = candidate_rows[remaining]
        boards = take(boards, remaining)
    ending_codes = np.zeros(len(positions), int)
    ending_codes[candidate_rows] = 1 + in_check(boards.squares, boards.side)
    return pa.array(["open", "stalemate", "checkmate"]).take(
        pa.array(ending_codes, mask=np.asarray(positions.is_null()))
    )
