"""Test that jobs replay large batches in small chunks without dropping any games."""

import pytest

from plyworks.kernels import boards
from plyworks.operators.graph import build_book_main_lines
from plyworks.operators.openings import build_opening_tree
from plyworks.operators.replay import replay_games
from plyworks.plans import monthly


@pytest.fixture
def games(spark, monkeypatch):
    """Return 300 synthetic games, every third with an illegal move. Replaying more than five at once raises MemoryError."""
    original_replay = boards._replay

    def replay_with_limit(starts, *args):
        if len(starts) > 5:
            raise MemoryError(f"{len(starts)} games at once")
        return original_replay(starts, *args)

    monkeypatch.setattr(boards, "_replay", replay_with_limit)
    monkeypatch.setattr(boards, "BOARDS_REPLAYED_AT_ONCE", 15)
    pgn_expr = "if(id % 3 = 0, '1. d4 d4 0-1', '1. e4 e5 1-0') AS pgn"
    return spark.range(300, numPartitions=1).selectExpr(
        "string(id) AS uuid", pgn_expr, "'2025-03' AS month_key"
    )


def test_monthly_stats_and_quarantine_with_chunked_replay(spark, games, tmp_path):
    store = monthly.open_stats_store(spark, f"{tmp_path}/a")
    quarantine = monthly.open_quarantine_store(spark, f"{tmp_path}/b")
    monthly.build_months(games, ["2025-03"], store, quarantine)
    assert sorted(row.total for row in store.read().collect()) == [100, 200, 200, 300]
    assert sorted(int(row.uuid) for row in quarantine.read().collect()) == list(
        range(0, 300, 3)
    )


def test_book_main_lines_with_chunked_replay(games):
    lines_df = build_book_main_lines(build_opening_tree(replay_games(games)))
    assert sorted(row.line for row in lines_df.collect()) == ["", "", "e4 e5", "e5"]
