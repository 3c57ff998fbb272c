"""Test the move rules against published perft counts, worked examples and the reference implementation."""

import random

import pyarrow as pa
import pytest

from plyworks.kernels import boards
from tests.plain_chess import FILES, START, Board

START_POSITION = START.removesuffix(" 0 1")

# Published perft counts (legal move sequences at each depth) for well-known test positions.
PERFT_COUNTS = {
    START_POSITION: [20, 400, 8_902, 197_281],
    "r3k2r/p1ppqpb1/bn2pnp1/3PN3/1p2P3/2N2Q1p/PPPBBPPP/R3K2R w KQkq -": [
        48,
        2_039,
        97_862,
    ],
    "8/2p5/3p4/KP5r/1R3p1k/8/4P1P1/8 w - -": [14, 191, 2_812, 43_238],
    "r3k2r/Pppp1ppp/1b3nbN/nP6/BBP1P3/q4N2/Pp1P2PP/R2Q1RK1 w kq -": [6, 264, 9_467],
    "rnbq1k1r/pp1Pbppp/2p5/8/2B5/8/PPP1NnPP/RNBQK2R w KQ -": [44, 1_486, 62_379],
    "bqnb1rkr/pp3ppp/3ppn2/2p5/5P2/P2P4/NPP1P1PP/BQ1BNRKR w HFhf -": [21, 528, 12_189],
}


def replay(start, line):
    return boards.replay_positions(
        pa.array([start]), pa.array([line.split()], pa.list_(pa.string()))
    )[0].as_py()


@pytest.mark.parametrize("position", PERFT_COUNTS)
def test_perft_counts(position):
    frontier = pa.array([position])
    for count in PERFT_COUNTS[position]:
        frontier = boards.next_positions(frontier).flatten()
        assert len(frontier) == count


@pytest.mark.parametrize(
    "start, line, last",
    [
        (
            START_POSITION,
            "e4",
            "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b KQkq -",
        ),
        (
            START_POSITION,
            "e4 a6 e5 d5",
            "rnbqkbnr/1pp1pppp/p7/3pP3/8/8/PPPP1PPP/RNBQKBNR w KQkq d6",
        ),
        (START_POSITION, "Nxf3+ Ng8f6# Ng1 Ng8", START_POSITION),
        ("8/2p5/8/KP5r/8/8/8/7k b - -", "c5", "8/8/8/KPp4r/8/8/8/7k w - -"),
        (
            "1r2k1r1/8/8/8/8/8/6P1/1R2K1R1 w GBgb -",
            "O-O 0-0-0",
            "2kr2r1/8/8/8/8/8/6P1/1R3RK1 w - -",
        ),
        ("4k3/8/8/8/8/8/7R/4K1R1 w K -", "Rhh1", "4k3/8/8/8/8/8/8/4K1RR b G -"),
        ("4k3/8/8/8/8/8/8/6KR w H -", "O-O", "4k3/8/8/8/8/8/8/5RK1 b - -"),
        ("r3k2r/1P6/8/8/8/8/8/4K3 w KQkq -", "bxa8=N", "N3k2r/8/8/8/8/8/8/4K3 b k -"),
    ],
)
def test_replay_reaches_expected_position(start, line, last):
    positions = replay(start, line)
    assert (len(positions), positions[-1]) == (len(line.split()) + 1, last)


@pytest.mark.parametrize(
    "start, word",
    [
        *(
            (START_POSITION, token)
            for token in (
                "e5",
                "e4=Q",
                "Nd2",
                "nf3",
                "e2-e4",
                "--",
                "O-O",
                "P@e4",
                "+",
                "é",
            )
        ),
        ("4k3/8/8/3p4/4P3/8/8/4K3 w - -", "d5"),
        ("4k3/8/8/8/8/8/8/N1N1K3 w - -", "Nb3"),
        ("4k3/P7/8/8/8/8/8/4K3 w - -", "a8=K"),
        ("4kr2/8/8/8/8/8/8/4K2R w K -", "O-O"),
        ("4k3/8/8/8/8/8/8/4K2R w K -", "Kg1"),
        ("4k3/8/8/8/8/8/8/rRK5 w B -", "O-O-O"),
        ("4k3/4R3/8/8/8/8/8/4K3 w - -", "Rxe8"),
    ],
)
def test_replay_stops_at_invalid_move(start, word):
    assert len(replay(start, f"{word} Kd8")) == 1


def random_position(rng):
    """Generate a position with back-rank kings and rooks, scattered pieces, and random castling and en passant fields."""
    pieces = {
        (rng.randrange(8), rng.randrange(8)): rng.choice("PPPNBRQpppnbrq")
        for _ in range(8)
    }
    pieces |= {
        (rng.randrange(8), rng.choice((3, 4))): rng.choice("Pp") for _ in range(6)
    }
    for rank, symbols in ((0, "RRRK"), (7, "rrrk")):
        pieces |= {(rng.randrange(8), rank): symbol for symbol in symbols}
    board = Board(pieces, rng.random() < 0.5, frozenset(), None, 0, 1)
    castling_rights = "".join(
        rng.sample("KQKQABCDEFGH", 2) + rng.sample("kqkqabcdefgh", 2)
    )
    return " ".join(
        [
            *board.position().split()[:2],
            castling_rights,
            rng.choice(FILES) + ("6" if board.white else "3"),
        ]
    )


def test_random_positions_match_reference_implementation():
    rng = random.Random(1)
    positions = [random_position(rng) for _ in range(400)]
    successors = boards.next_positions(pa.array(positions))
    endings = boards.endings(pa.array(positions))
    for position, actual_successors, ending in zip(
        positions, successors.to_pylist(), endings.to_pylist()
    ):
        board = Board.read(position)
        assert replay(position, "") == [board.position()]
        assert sorted(actual_successors) == sorted(
            next_board.position() for next_board in board.moves().values()
        )
        assert ending == board.ending()


def test_null_and_empty_batches():
    null_batch = pa.array([None], pa.string())
    lines = pa.array([["e4"]])
    assert (
        boards.replay_positions(null_batch, lines).to_pylist()
        == boards.next_positions(null_batch).to_pylist()
        == [[]]
    )
    assert boards.endings(null_batch).to_pylist() == [None]
    assert (
        len(boards.replay_positions(null_batch[:0], lines[:0]))
        == len(boards.next_positions(null_batch[:0]))
        == 0
    )


def test_large_batch_is_replayed_in_bounded_chunks_without_splitting_games():
    lines = [
        ["Nf3", "Nf6", "Ng1", "Ng8"] * (i % 50) + ["e4"] * (i % 3) for i in range(3000)
    ]
    start = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -"
    starts = pa.array([start] * 3000 + [None])
    lines = pa.array([*lines, None])
    chunks = list(
        boards.with_chunked_output(boards.replay_positions)(
            iter([(starts[:0], lines[:0]), (starts, lines)])
        )
    )
    assert (
        len(chunks) == 3
        and max(len(chunk.flatten()) for chunk in chunks)
        < boards.BOARDS_REPLAYED_AT_ONCE + 200
    )
    assert pa.concat_arrays(chunks) == boards.replay_positions(starts, lines)
