"""Tests against hand-computed results on small tables, for queries otherwise checked only against reference SQL.

All players, games and weights are synthetic.
"""

import json
import math
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plyworks.operators.weights import tensor_shapes
from plyworks.queries import (
    collection,
    games,
    labels,
    monthly,
    players,
    positions,
    scoring,
    streams,
)
from plyworks.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.odd_rows import NOON, game
from tests.test_queries import SQL_REFERENCES

LATER = NOON + timedelta(days=2)
DAY_BEFORE = int(NOON.timestamp()) - 86_400
PAWN = "4k3/8/8/8/8/8/4P3/4K3 w - -"
QUEEN = "4k3/8/8/8/8/8/8/q3K3 w - -"
# The kings are on squares 4 and 60. From Black's perspective, the pawn on 12 maps to 52 and the queen on 0 maps to 56.
PAWN_FEATURES = [4 * 640 + 12], [60 * 640 + 64 + 52]
QUEEN_FEATURES = [4 * 640 + 9 * 64], [60 * 640 + 8 * 64 + 56]

TAGS = {
    "a": dict(
        White="Ann",
        Black="Bob",
        Result="1-0",
        WhiteElo="2000",
        BlackElo="2001",
        EndTime="10:00:00",
    ),
    "b": dict(
        White="bob",
        Black="ANN",
        Result="0-1",
        WhiteElo="2410",
        BlackElo="2010",
        EndTime="10:30:00",
    ),
    "c": dict(White="Ann", Black="Eve", Result="*", EndTime="11:00:01"),
}
MOVES = {"a": "1. e4 {best} e5", "b": "1. d4 (1. c4) 1-0", "c": "1/2-1/2"}
A, B, C = (game(MOVES[uuid], EndDate="2025.03.10", **TAGS[uuid]) for uuid in "abc")
CRAWLED_GAMES = [
    {"uuid": "a", "pgn": "edited", "rated": True, "end_time": DAY_BEFORE + 1},
    {"uuid": "d", "pgn": "new", "rated": True, "end_time": DAY_BEFORE},
    {"uuid": "e", "pgn": "", "rated": "true"},
    {"rated": True},
    {"pgn": "", "rated": True},
]

# The `main` model adds 1 to White's embedding sum, passes it through the dense layers and subtracts 1,
# so PAWN scores 0.25 and QUEEN scores -0.75. The `slim` model has all-zero weights.
MAIN_MODEL_WEIGHTS = {
    "white_embed": {PAWN_FEATURES[0][0]: 0.25, QUEEN_FEATURES[0][0]: -0.75},
    **{
        name: {0: 1.0}
        for name in ("dense1_weight", "dense1_bias", "dense2_weight", "dense3_weight")
    },
    "dense3_bias": {0: -1.0},
}
TENSORS = [
    (model, name, shape, weights.get(name, {}))
    for model, weights in (("main", MAIN_MODEL_WEIGHTS), ("slim", {}))
    for name, shape in tensor_shapes(1).items()
]
LABELLED_ROWS = [
    (1, PAWN, 11, 0.5),
    (2, QUEEN, 11, -1.0),
    (3, PAWN, None, 0.0),
    (4, "junk", 11, 1.0),
    (5, QUEEN, 11, None),
]

INPUT_TABLES = {
    "title_lists": [
        (1, "GM", NOON, '{"players": ["old"]}'),
        (2, "GM", NOON, '{"players": ["Ann", "", 7]}'),
        (3, "GM", LATER, '{"players": ["cut'),
        (4, "IM", NOON, '{"players": ["ann", "bob"]}'),
    ],
    "roster_lines": [(1, "Ann,0,0"), (2, ""), (3, '"a,b",0'), (4, "bob")],
    "player_archives": [
        (1, "ANN", "2025-05", NOON, json.dumps({"games": CRAWLED_GAMES})),
        (2, "bob", "2025-05", NOON, "<html>"),
        (3, "eve", "2025-05", NOON, '{"games": []}'),
    ],
    "raw_games": [
        ("a", A, "ann", "2025-03", NOON),
        ("a", A[:-3], "bob", "2025-04", LATER),
        ("b", B, "bob", "2025-03", LATER),
        ("c", C, "ann", "2025-03", NOON),
        (None, A, "ann", "2025-03", NOON),
    ],
    "stats_history": [
        (PAWN, 6, 1.0, "2024-01", 1),
        (QUEEN, 2, -1.0, "2024-01", 1),
        (PAWN, 10, 0.2, "2024-09", 2),
        ("junk", 10, 0.5, "2024-09", 2),
    ],
    "train_positions": LABELLED_ROWS,
    "test_positions": LABELLED_ROWS,
    "labelled_files": [(1, "one.csv", f"result,position\n0.5,{PAWN}\n\nn/a,junk\n")],
    "model_weights": [
        (model, name, row_no, [values.get(row_no, 0.0), *[0.0] * (width - 1)])
        for model, name, (num_rows, width), values in TENSORS
        for row_no in range(num_rows)
    ],
}


def at(timestamp=NOON, **overrides):
    return int(timestamp.replace(**overrides).timestamp()) * 1_000_000


HISTOGRAM_EDGES = np.linspace(-1, 1, 21)
EXPECTED_ROWS = {
    collection.collect_roster: [("Ann", 0, 0)],
    collection.read_roster: [(1, "Ann"), (3, "a,b"), (4, "bob")],
    collection.roster_archives: [
        (1, "ANN", "2025-05", at()),
        (2, "bob", "2025-05", at()),
    ],
    collection.archive_games: [
        (1, 0, "ANN", "2025-05", "a", "edited", True, DAY_BEFORE + 1),
        (1, 1, "ANN", "2025-05", "d", "new", True, DAY_BEFORE),
        (1, 2, "ANN", "2025-05", "e", "", None, None),
        (1, 3, "ANN", "2025-05", None, None, True, None),
        (1, 4, "ANN", "2025-05", None, "", True, None),
    ],
    collection.archive_audit: [("2025-05", 3, 1, 1, 5, 1, 1, 1, 2)],
    collection.missing_archives: [
        ("bob", "2025-05", 1, at()),
        ("a,b", "2025-05", 0, None),
    ],
    collection.recent_games: [(1, 0, "a", "edited", DAY_BEFORE + 1)],
    collection.collect_games: [("2025-05", "a", "edited"), ("2025-05", "d", "new")],
    collection.upsert_game_store: [
        ("a", "2025-03", "edited", "updated"),
        ("b", "2025-03", B, "unchanged"),
        ("c", "2025-03", C, "unchanged"),
        ("d", "2025-05", "new", "inserted"),
    ],
    games.dedup_games: [("a", A, "2025-03"), ("b", B, "2025-03"), ("c", C, "2025-03")],
    games.duplicate_game_audit: [("a", 2, 2, 2, 2, at(), at(LATER))],
    games.game_tags: [
        (uuid, *tag)
        for uuid in "abc"
        for tag in [*TAGS[uuid].items(), ("EndDate", "2025.03.10")]
    ],
    games.game_metadata: [
        ("a", "Ann", "Bob", 2000, 2001, 2000, 1),
        ("b", "bob", "ANN", 2410, 2010, 2210, -1),
        ("c", "Ann", "Eve", None, None, None, 0),
    ],
    games.game_main_lines: [
        ("a", ["e4", "e5"], 2, None),
        ("b", ["d4"], 1, "1-0"),
        ("c", [], 0, "1/2-1/2"),
    ],
    monthly.merge_position_stats: [
        (PAWN, 16, 0.5),
        (QUEEN, 2, -1.0),
        ("junk", 10, 0.5),
    ],
    monthly.merge_selected_months: [(PAWN, 6, 1.0, 1), (QUEEN, 2, -1.0, 1)],
    positions.top_positions: [
        (1, PAWN, 16, 0.5),
        (2, "junk", 10, 0.5),
        (3, QUEEN, 2, -1.0),
    ],
    positions.material_outcomes: [("KP", "K", 1, 16, 0.5), ("K", "KQ", 1, 2, -1.0)],
    positions.position_trends: [
        (PAWN, "2024-01", 6, 1.0, 0.75, 6, 1.0),
        (PAWN, "2024-09", 10, 0.2, 0.5, 16, 0.5),
    ],
    positions.position_growth: [("2024-01", 2, 2, 2, 0), ("2024-09", 2, 1, 3, 1)],
    players.player_monthly_results: [
        ("ann", "2025-03", 3, 2, 2, 1, 0, 2000, 2010, 2205.5),
        ("bob", "2025-03", 2, 1, 0, 0, 2, 2001, 2410, 2005.0),
        ("eve", "2025-03", 1, 0, 0, 1, 0, None, None, None),
    ],
    players.head_to_head: [
        ("ann", "bob", 2, 2, 0, 0, 1),
        ("ann", "eve", 1, 0, 1, 0, 1),
    ],
    players.title_matchups: [
        ("GM", "IM", 1, 1, 0, 0),
        ("IM", "GM", 1, 0, 0, 1),
        ("GM", "none", 1, 0, 1, 0),
    ],
    players.rating_gap_outcomes: [
        (-50, 1, 0, 1.0, 2 / (1 + 10**0.0025) - 1),
        (400, 1, 0, -1.0, 9 / 11),
    ],
    labels.export_frequent_positions: [(PAWN, 16, 0.5)],
    labels.read_labelled_files: [(1, 1, PAWN, None, 0.5), (1, 2, "junk", None, None)],
    labels.clean_training_positions: [row for row in LABELLED_ROWS if row[1] != "junk"],
    labels.label_summary: [
        (4, 0.125, math.sqrt(2.1875 / 3), -1.0, -0.25, 0.25, 0.625, 1.0)
    ],
    labels.label_histogram: [
        (n, *HISTOGRAM_EDGES[n : n + 2], int(n in (0, 10, 15, 19))) for n in range(20)
    ],
    labels.halfkp_features: [
        *((row_id, *PAWN_FEATURES) for row_id in (1, 3)),
        *((row_id, *QUEEN_FEATURES) for row_id in (2, 5)),
        (4, None, None),
    ],
    labels.training_examples: [
        (1, *PAWN_FEATURES, 0.5),
        (2, *QUEEN_FEATURES, -1.0),
        (3, *PAWN_FEATURES, 0.0),
    ],
    labels.feature_usage: [
        ("white", 2572, 2, 0.25),
        ("black", 38516, 2, 0.25),
        ("white", 3136, 1, -1.0),
        ("black", 38968, 1, -1.0),
    ],
    scoring.score_positions: [
        (row[0], row[1], {PAWN: 0.25, QUEEN: -0.75}.get(row[1]))
        for row in LABELLED_ROWS
    ],
    scoring.evaluate_model: [(3, 2, 0.0625, 0.25)],
    scoring.model_error_by_piece_count: [(3, 3, 0.25 / 3, 0.0625, 0.25)],
    scoring.model_calibration: [(2, 2, 0.25, 0.25), (-8, 1, -0.75, -1.0)],
    scoring.worst_predictions: [
        (1, 1, PAWN, 0.5, 0.25, 0.25),
        (2, 2, QUEEN, -1.0, -0.75, 0.25),
        (3, 3, PAWN, 0.0, 0.25, 0.25),
    ],
    scoring.compare_checkpoints: [
        ("main", 3, 0.0625, 0.25, 2),
        ("slim", 3, 1.25 / 3, 0.5, 1),
    ],
    scoring.checkpoint_audit: [
        (
            model,
            name,
            *shape,
            math.prod(shape),
            len(values),
            max([0.0, *magnitudes]),
            math.hypot(*magnitudes),
        )
        for model, name, shape, values in TENSORS
        for magnitudes in [list(map(abs, values.values()))]
    ],
    streams.stream_collect_games: [
        (1, 0, "2025-05", "a", "edited"),
        (1, 1, "2025-05", "d", "new"),
    ],
    streams.stream_dedup_games: [
        ("a", A, "2025-03", at()),
        ("b", B, "2025-03", at(LATER)),
        ("c", C, "2025-03", at()),
    ],
    streams.stream_daily_results: [(date(2025, 3, 10), 3, 1, 1, 1, 1)],
    streams.stream_player_sessions: [
        ("ann", at(hour=10), at(hour=10, minute=30), 2, 2, 0),
        ("bob", at(hour=10), at(hour=10, minute=30), 2, 0, 2),
        *(
            (player, at(hour=11, second=1), at(hour=11, second=1), 1, 0, 0)
            for player in ("ann", "eve")
        ),
    ],
    streams.stream_merge_stats: [
        (PAWN, 16, 0.5, 2),
        (QUEEN, 2, -1.0, None),
        ("junk", 10, 0.5, None),
    ],
    streams.stream_score_positions: [(1, 1, 0.25, -0.25), (1, 2, None, None)],
}


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in INPUT_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_hand_computed_rows(spark, small_tables, query):
    assert_same_rows(query(spark, small_tables), EXPECTED_ROWS[query])
