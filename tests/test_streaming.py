"""Tests for streaming jobs with late-arriving duplicates and crash recovery. All games are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from plyworks.operators.rows import report
from plyworks.sources.tables import SCHEMAS
from plyworks.streaming.archives import CollectGamesJob
from plyworks.streaming.games import (
    DeduplicateGamesJob,
    PlayerSessionsJob,
    PositionStatsJob,
)
from plyworks.streaming.landing import run_available_now, read_landing_stream
from plyworks.streaming.statistics import MergeStatsJob
from tests.compare import assert_same_rows, to_tuples
from tests.odd_rows import NOON, make_game_ending_at
from tests.stops import stop_at


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to the landing directory and runs a job from its checkpoint until caught up."""

    def append_and_run(job, table, *rows):
        if rows:
            report(spark, rows, SCHEMAS[table]).write.mode("append").parquet(
                f"{tmp_path}/landing"
            )
        run_available_now(
            job.writer(
                read_landing_stream(spark, f"{tmp_path}/landing", SCHEMAS[table])
            )
        )

    return append_and_run


def copy(uuid, pgn, days_late=0, month="2025-03"):
    return uuid, pgn, "ann", month, NOON + timedelta(days=days_late)


@pytest.mark.parametrize("after_writing", [False, True])
def test_each_game_is_emitted_exactly_once_when_batch_is_retried(
    spark, tmp_path, monkeypatch, land, after_writing
):
    job = DeduplicateGamesJob(spark, f"{tmp_path}/job")
    first_batch = [
        copy("a", "z", 1),
        copy("a", "x"),
        copy("a", "y"),
        copy("a", "y", month="2025-04"),
        copy("b", None),
    ]
    with stop_at(monkeypatch, job, "apply", afterwards=after_writing), pytest.raises(
        StreamingQueryException
    ):
        land(job, "raw_games", *first_batch)
    land(job, "raw_games", copy("a", "y"), copy("a", "zz", 400), copy("b", "b", 400))
    assert_same_rows(
        job.read().drop("landed_at"), [("a", "y", "2025-03"), ("b", "b", "2025-03")]
    )


def test_single_run_processes_backlog_in_size_limited_batches(spark, tmp_path):
    won_game = copy("won", "e4 1-0")
    lost_game = copy("lost", "e4 0-1", 1)
    for rows in ([won_game], [won_game], [won_game, lost_game, copy("rejected", " ")]):
        report(spark, rows, SCHEMAS["raw_games"]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
    job = PositionStatsJob(spark, f"{tmp_path}/job")
    run_available_now(
        job.writer(
            read_landing_stream(
                spark, f"{tmp_path}/landing", SCHEMAS["raw_games"], batch_bytes=1
            )
        )
    )
    assert job.table.applied() == {"stream": 2}
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert to_tuples(job.read().drop("position")) == [(2, 0.0)] * 2


def test_late_game_merges_two_stored_sessions(spark, tmp_path, monkeypatch, land):
    def read_sessions():
        sessions_df = (
            PlayerSessionsJob(spark, f"{tmp_path}/job")
            .read()
            .filter("player = 'ann'")
            .orderBy("first_end")
        )
        return [
            (row.last_end - row.first_end, row.games) for row in sessions_df.collect()
        ]

    job = PlayerSessionsJob(spark, f"{tmp_path}/job")
    land(
        job,
        "raw_games",
        *(
            copy(time, make_game_ending_at(time))
            for time in ("10:00:00", "11:00:00", "11:30:01")
        ),
    )
    assert read_sessions() == [(timedelta(0), 1)] * 3
    with stop_at(monkeypatch, job, "apply", afterwards=True), pytest.raises(
        StreamingQueryException
    ):
        land(job, "raw_games", copy("late", make_game_ending_at("10:30:00"), 40))
    land(job, "raw_games")
    assert read_sessions() == [(timedelta(hours=1), 3), (timedelta(0), 1)]


def test_stats_batches_are_merged_exactly_once(spark, tmp_path, monkeypatch, land):
    job = MergeStatsJob(spark, f"{tmp_path}/job")
    with stop_at(monkeypatch, job.table, "upsert", afterwards=True), pytest.raises(
        StreamingQueryException
    ):
        land(job, "stats_history", ("p", 6, 1.0, "2024-02", 1))
    land(
        job,
        "stats_history",
        *(
            ("p", total, 0.0, "2024-01", batch_id)
            for batch_id, total in ((2, 4), (3, 1), (4, 1))
        ),
    )
    assert to_tuples(job.read()) == [("p", 12, 0.5, 3)]


def test_malformed_payloads_are_quarantined_without_failing_stream(
    spark, tmp_path, land
):
    job = CollectGamesJob(
        report(spark, [("ann",)], "username string"), f"{tmp_path}/job"
    )
    land(job, "player_archives", (1, "ann", "2025-03", NOON, "{cut"))
    assert to_tuples(job.read()) == []
    payload = '{"games": [{}, {"uuid": "a", "pgn": "", "rated": true}]}'
    land(job, "player_archives", (2, "Ann", "2025-01", NOON, payload))
    assert to_tuples(job.read()) == [(2, 1, "2025-01", "a", "")]
    assert to_tuples(job.quarantined()) == [(1, "2025-03", "{cut")]
