"""Edge-case tests for operators on small DataFrames. The games are synthetic."""

import random

import numpy as np
import pytest

from plyworks.operators import graph, sketches
from plyworks.operators.baselines import fit_piece_values
from plyworks.operators.labels import compute_label_histogram, summarize_labels
from plyworks.operators.replay import replay_games
from plyworks.operators.rows import report, select_values_at_ranks
from plyworks.operators.statistics import STATS_SCHEMA, frequent_positions, merge_stats
from plyworks.operators.variants import replay_variants
from tests.compare import assert_same_rows, to_tuples
from tests.odd_rows import game

MOVE_TREE_SCHEMA = "position string, result double, played array<struct<plays: bigint, next_position: string, move: string>>"


def labelled(spark, values):
    return report(spark, [(value,) for value in values], "result double")


def test_merge_stats_weights_by_total_regardless_of_column_order(spark):
    first_df = report(spark, [("p", 9, 1.0), ("ten", 10, 0.0)], STATS_SCHEMA)
    second_df = report(
        spark, [(-1.0, "p", 3)], "result double, position string, total bigint"
    )
    assert to_tuples(frequent_positions(merge_stats(first_df, second_df))) == [
        ("p", 12, 0.5)
    ]


@pytest.mark.parametrize(
    "values, summary",
    [
        (
            [-1.0, 0.0, 0.5, 1.0, None],
            (4, 0.125, 0.8539125638299665, -1.0, -0.25, 0.25, 0.625, 1.0),
        ),
        ([0.5, float("nan")], (1, 0.5, None, 0.5, 0.5, 0.5, 0.5, 0.5)),
        ([float("-inf")], (0, *[None] * 7)),
    ],
)
def test_summarize_labels(spark, values, summary):
    assert_same_rows(summarize_labels(labelled(spark, values)), [summary])


def test_rank_selection_is_exact_with_clustered_values_and_extreme_outliers(spark):
    rng = random.Random(0)
    values = sorted(
        [1 + rng.random() * 1e-12 for _ in range(2000)]
        + [0.0, -0.0] * 500
        + [-1.7e308, 1.7e308]
    )
    ranks = [0, 500, 1001, 2000, 2001, len(values) - 1]
    actual = select_values_at_ranks(
        labelled(spark, values), "result", ranks, values[0], values[-1]
    )
    assert actual == {rank: values[rank] for rank in ranks}


@pytest.mark.parametrize(
    "values", [[tenths / 10 for tenths in range(-10, 11)], [0.5, 0.5]]
)
def test_histogram_bins_match_numpy(spark, values):
    counts, edges = np.histogram(values, bins=20)
    assert sorted(to_tuples(compute_label_histogram(labelled(spark, values)))) == list(
        zip(range(20), edges, edges[1:], counts)
    )


def test_collinear_pieces_get_equal_coefficients(spark):
    rows = [("4k3/8/8/8/8/8/8/NB2K3", 0.8), ("nb2k3/8/8/8/8/8/8/4K3", -0.8)]
    fitted_df = fit_piece_values(
        report(spark, rows, "position string, result double")
    ).select("term", "coefficient")
    assert dict(fitted_df.collect()) == pytest.approx(
        dict(intercept=0, pawn=0, knight=0.4, bishop=0.4, rook=0, queen=0)
    )


def test_estimates_distinct_positions_from_subset_of_monthly_sketches(spark):
    rows = [
        (f"2024-0{month}", f"position {number}")
        for month in (1, 2, 3)
        for number in range(month, 3000, month)
    ]
    summaries_df = sketches.monthly_summaries(
        report(spark, rows, "month_key string, position string")
    )
    assert sketches.estimate_distinct_positions(
        summaries_df.filter("month_key > '2024-01'")
    ).first()[0] == pytest.approx(2000, 0.03)


def test_main_lines_stop_before_closing_a_long_cycle(spark):
    successors = {node: node + 1 if node < 20 else 8 for node in range(21)}
    nodes = [
        (f"{src}", 0.0, [(11, f"{dst}", f"to{dst}")]) for src, dst in successors.items()
    ]
    lines = {
        row.position: row
        for row in graph.build_book_main_lines(
            report(spark, nodes, MOVE_TREE_SCHEMA)
        ).collect()
    }
    assert (lines["0"].plies, lines["0"].end_position) == (20, "20")
    assert lines["19"].line == " ".join(f"to{node}" for node in (20, *range(8, 19)))


def test_minimax_values_propagate_around_a_cycle(spark):
    nodes = [
        (f"{node} w ", float(node), [(11, f"{(node + 1) % 5} w ", "move")])
        for node in range(5)
    ]
    values_df = graph.compute_minimax_values(
        report(spark, nodes, MOVE_TREE_SCHEMA), steps=7
    ).select("result", "minimax_value")
    assert dict(values_df.collect()) == {node: (node + 7) % 5 for node in range(5)}


def test_shortest_path_can_span_many_games(spark):
    """Each game starts with four redundant plies, then plays one more pair of pawn moves than the previous game."""
    pushes = [f"{file}3 {file}6" for file in "abcdefg"]
    lines = [
        " ".join(["Nh3 Nh6 Ng1 Ng8", *reversed(pushes[:count]), pushes[count]])
        for count in range(7)
    ]
    games_df = report(
        spark, [(line, line) for line in lines], "uuid string, pgn string"
    )
    deepest = max(
        graph.compute_position_depths(replay_games(games_df)).collect(),
        key=lambda row: row.min_ply,
    )
    assert (deepest.depth, deepest.min_ply) == (14, 18)


def test_variant_rules(spark):
    promotion_fen = "r3k3/1P6/1n6/8/8/8/8/4K3[Nq] w - - 0 1"
    expected_final_positions = {
        game("e4 d5 exd5 Qxd5 P@e4 @e6 N@f3", Variant="Crazyhouse"): (
            6,
            "rnb1kbnr/ppp1pppp/4p3/3q4/4P3/8/PPPP1PPP/RNBQKBNR[] w KQkq -",
        ),
        game("bxa8=Q+ Q@b8", Variant="ZH", FEN=promotion_fen): (
            2,
            "Q~q2k3/8/1n6/8/8/8/8/4K3[RN] w - -",
        ),
        game("bxa8=Q+ Nxa8 Kd1 P@h1", Variant="ZH", FEN=promotion_fen): (
            3,
            "n3k3/8/8/8/8/8/8/3K4[RNqp] b - -",
        ),
        game("e4 e5 Bc4 a6 Bxf7+ Kxf7 Qh5+ Ke7 Qxe5+ Kf7", Variant="Three-check"): (
            9,
            "rnbq1bnr/1pppk1pp/p7/4Q3/4P3/8/PPPP1PPP/RNB1K1NR b KQ - 0+3",
        ),
        game("Ra8+ Ke7", Variant="3-check", FEN="4k3/8/8/8/8/8/8/R3K3 w - - 1+2 0 1"): (
            1,
            "R3k3/8/8/8/8/8/8/4K3 b - - 0+2",
        ),
        game("e3 a6 Ke2 a5 Kd3 a4 Ke4 a3", Variant="King of the Hill"): (
            7,
            "rnbqkbnr/1ppppppp/8/8/p3K3/4P3/PPPP1PPP/RNBQ1BNR b kq -",
        ),
        game("e4 d5 exd5 Qxd5 P@e4", Variant="KotH"): (
            4,
            "rnb1kbnr/ppp1pppp/8/3q4/8/8/PPPP1PPP/RNBQKBNR w KQkq -",
        ),
    }
    skipped_pgns = [
        game("e4"),
        game("e4", Variant="Atomic"),
        game("e4", Variant="Crazyhouse", FEN="broken"),
    ]
    games_df = report(
        spark,
        [(pgn, pgn) for pgn in [*expected_final_positions, *skipped_pgns]],
        "uuid string, pgn string",
    )
    rows = sorted(replay_variants(games_df).collect(), key=lambda row: row.ply)
    assert {
        row.uuid: (row.ply, row.position) for row in rows if row.position
    } == expected_final_positions
    rejects = [row for row in rows if row.reason]
    assert [
        [(row.reason, row.move) for row in rejects if row.uuid == pgn]
        for pgn, _ in to_tuples(games_df)
    ] == [
        [("bad_move", "N@f3")],
        [],
        [("bad_move", "P@h1")],
        [("move_after_win", "Kf7")],
        [("move_after_win", "Ke7")],
        [("move_after_win", "a3")],
        [("bad_move", "P@e4")],
        [],
        [("other_variant", None)],
        [("bad_start", None)],
    ]
