"""Tests for the outputs, metrics and failure recovery of multi-stage jobs. The games are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plyworks.operators.rows import report
from plyworks.operators.statistics import STATS_SCHEMA
from plyworks.plans import collection, datasets, merging, monthly, search
from plyworks.sources import monthly as monthly_sources
from plyworks.sources.csv_files import read_labelled
from plyworks.sources.monthly import GameFiles, GameStore
from plyworks.sources.tables import SCHEMAS
from tests.brute_force import START_POSITION
from tests.compare import assert_same_rows, get_initial_plan, to_tuples
from tests.odd_rows import NOON, game
from tests.stops import SimulatedCrash, get_file_mtimes, stop_at

RAW_GAMES_SCHEMA = "uuid string, pgn string, month_key string"
AFTER_E4 = "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b KQkq -"
WON = game("1. e4")
BROKEN = game("1. e4 Ke7", Result="0-1")


def make_archive_payload(**games):
    return json.dumps(
        {
            "games": [
                {"uuid": uuid, "pgn": pgn, "rated": True} for uuid, pgn in games.items()
            ]
        }
    )


@pytest.fixture
def archives(spark):
    rows = [
        (1, "ann", "2025-03", NOON, make_archive_payload(won=WON, broken=BROKEN)),
        (2, "BOB", "2025-03", NOON, make_archive_payload(won=WON)),
        (3, "stranger", "2025-03", NOON, make_archive_payload(other=WON)),
        (4, "ann", "2025-04", NOON, "<html>"),
        (5, "ann", "2025-05", NOON, make_archive_payload(later=WON)),
    ]
    return report(spark, rows, SCHEMAS["player_archives"])


@pytest.fixture
def data(spark, tmp_path, archives):
    title_lists_df = report(
        spark, [(1, "GM", NOON, '{"players": ["Ann", "bob"]}')], SCHEMAS["title_lists"]
    )
    title_lists_df.write.parquet(f"{tmp_path}/data/title_lists.parquet")
    archives.write.parquet(f"{tmp_path}/data/player_archives.parquet")
    return f"{tmp_path}/data"


def test_pipeline_resumes_from_interrupted_stage(spark, tmp_path, monkeypatch, data):
    output = f"{tmp_path}/output"
    months = ["2025-03", "2025-04"]
    with stop_at(monkeypatch, monthly, "build_months", afterwards=True), pytest.raises(
        SimulatedCrash
    ):
        monthly.run_monthly_stats_pipeline(spark, data, output, months)
    completed_mtimes = get_file_mtimes(f"{output}/roster") | get_file_mtimes(
        f"{output}/games"
    )
    assert monthly.run_monthly_stats_pipeline(spark, data, output, months) == {
        "players": 2,
        "games": 3,
        "positions": 2,
    }
    assert completed_mtimes.items() <= get_file_mtimes(output).items()

    assert (
        "".join(path.read_text() for path in Path(output).glob("roster/*.csv"))
        == "Ann,0,0\nbob,0,0\n"
    )
    expected_stats = [
        ("2025-03", START_POSITION, 2, 0.0),
        ("2025-03", AFTER_E4, 2, 0.0),
    ]
    assert_same_rows(
        monthly.open_stats_store(spark, f"{output}/stats").read(), expected_stats
    )
    quarantined_df = monthly.open_quarantine_store(spark, f"{output}/quarantine").read()
    assert to_tuples(quarantined_df) == [
        ("2025-03", "broken", BROKEN, "bad_move", 2, "Ke7")
    ]


def test_pipeline_adds_and_reprocesses_months_in_same_output_dir(
    spark, tmp_path, monkeypatch, data
):
    output = f"{tmp_path}/output"
    assert (
        monthly.run_monthly_stats_pipeline(spark, data, output, ["2025-03"])["games"]
        == 3
    )
    assert (
        monthly.run_monthly_stats_pipeline(spark, data, output, ["2025-05"])["games"]
        == 1
    )
    may_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output).items()
        if "month=05" in str(path)
    }

    late_df = report(
        spark,
        [(6, "bob", "2025-03", NOON, make_archive_payload(late=game("1. d4")))],
        SCHEMAS["player_archives"],
    )
    late_df.write.parquet(f"{data}/player_archives.parquet", "append")
    with stop_at(monkeypatch, monthly, "build_months"), pytest.raises(SimulatedCrash):
        monthly.run_monthly_stats_pipeline(spark, data, output, ["2025-03"])
    games_mtimes = get_file_mtimes(f"{output}/games")
    assert monthly.run_monthly_stats_pipeline(spark, data, output, ["2025-03"]) == {
        "players": 2,
        "games": 4,
        "positions": 3,
    }
    assert (
        may_mtimes
        and (may_mtimes | games_mtimes).items() <= get_file_mtimes(output).items()
    )

    monthly.run_monthly_stats_pipeline(
        spark, data, f"{tmp_path}/fresh", ["2025-03", "2025-05"]
    )
    assert_same_rows(
        *(
            monthly.open_stats_store(spark, f"{tmp_path}/{run}/stats").read()
            for run in ("output", "fresh")
        )
    )


def test_build_months_replays_once_and_cleans_up_checkpoints_and_cache(spark, tmp_path):
    replay_count = spark.sparkContext.accumulator(0)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    counting_udf = F.udf(lambda pgn: replay_count.add(1) or pgn).asNondeterministic()
    games_df = report(
        spark,
        [("broken", BROKEN, "2025-03"), ("blank", "", "2025-03")],
        RAW_GAMES_SCHEMA,
    )
    games_df = games_df.withColumn("pgn", counting_udf("pgn"))
    stores = monthly.open_stats_store(
        spark, f"{tmp_path}/stats"
    ), monthly.open_quarantine_store(spark, f"{tmp_path}/rejects")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    assert (
        monthly.build_months(games_df, ["2025-03"], *stores) == {"2025-03": 2}
        and stores[1].read().count() == 2
    )
    assert replay_count.value == 2 and get_file_mtimes(checkpoint_dir) == mtimes_before
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize(
    "months, titles", [(["2025-3"], ["GM"]), (["2025-03"], ["gm"])]
)
def test_pipeline_rejects_invalid_arguments_before_writing(
    spark, tmp_path, months, titles
):
    with pytest.raises(ValueError):
        monthly.run_monthly_stats_pipeline(
            spark, "unused", str(tmp_path), months, titles
        )
    assert not get_file_mtimes(tmp_path)


def test_collection_counts_and_quarantines_unusable_payloads(spark, tmp_path, archives):
    roster_df = report(spark, [("ann",), (" Ann",)], "username string")
    game_files = GameFiles(spark, f"{tmp_path}/games")
    counts = collection.collect_games(
        archives, roster_df, game_files, ["2025-03", "2025-04"]
    )
    assert counts == {"players": 2, "unusable": 1, "games": 2}
    collection.audit_archives(archives, f"{tmp_path}/quarantine")
    assert to_tuples(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (4, "ann", "2025-04", "<html>")
    ]


def test_backfill_reprocesses_only_incomplete_months(spark, tmp_path, monkeypatch):
    months = ["2025-01", "2025-02", "2025-03"]
    store = monthly.open_stats_store(spark, str(tmp_path))
    games_df = report(
        spark, [("won", WON, month) for month in months], RAW_GAMES_SCHEMA
    )
    with stop_at(monkeypatch, monthly_sources, "write_marker", call=2), pytest.raises(
        SimulatedCrash
    ):
        monthly.backfill(games_df, months, store, months_per_step=2)
    assert get_file_mtimes(store.folder("2025-02")) and {
        row.month_key for row in store.read().collect()
    } == {"2025-01"}

    january_mtimes = get_file_mtimes(store.folder("2025-01"))
    assert monthly.backfill(games_df, months, store) == months[1:]
    assert [marker["run"] for marker in store.finished().values()] == [1, 2, 2]
    assert get_file_mtimes(store.folder("2025-01")) == january_mtimes
    assert_same_rows(
        store.read(),
        [
            (month, position, 1, 1.0)
            for month in months
            for position in (START_POSITION, AFTER_E4)
        ],
    )


def test_interrupted_upsert_resumes_without_data_loss(spark, tmp_path, monkeypatch):
    store = GameStore(spark, f"{tmp_path}/store")
    existing_rows = [
        ("same", "a", "2025-01"),
        ("edited", "z", "2025-02"),
        ("beside", "b", "2025-02"),
    ]
    store.overwrite(
        report(spark, existing_rows, RAW_GAMES_SCHEMA), ["2025-01", "2025-02"]
    )
    january_mtimes = get_file_mtimes(store.folder("2025-01"))
    updates_df = report(
        spark,
        [("same", "a", "2025-03"), ("edited", "y", "2025-03"), ("new", "c", "2025-04")],
        RAW_GAMES_SCHEMA,
    )

    with stop_at(monkeypatch, monthly_sources, "write_marker"), pytest.raises(
        SimulatedCrash
    ):
        collection.upsert_games(store, updates_df, f"{tmp_path}/work")
    with pytest.raises(RuntimeError, match="complete the stopped job"):
        collection.upsert_games(store, updates_df, f"{tmp_path}/elsewhere")
    changes_df, months = collection.upsert_games(store, updates_df, f"{tmp_path}/work")
    assert (
        months == ["2025-02", "2025-04"]
        and get_file_mtimes(store.folder("2025-01")) == january_mtimes
    )
    assert dict(changes_df.select("uuid", "action").collect()) == {
        "edited": "updated",
        "new": "inserted",
    }
    expected_rows = [
        existing_rows[0],
        existing_rows[2],
        ("edited", "y", "2025-02"),
        ("new", "c", "2025-04"),
    ]
    assert_same_rows(store.read().select("uuid", "pgn", "month_key"), expected_rows)
    assert collection.upsert_games(store, updates_df, f"{tmp_path}/work")[1] == []
    assert "ReadSchema: struct<uuid:string,digest:binary>" in get_initial_plan(
        collection.detect_changed_games(store, updates_df)
    )


def test_merge_reports_missing_months_and_is_idempotent(spark, tmp_path):
    store = monthly.open_stats_store(spark, f"{tmp_path}/store")
    rows = [("2025-01", "p", 3, 1.0), ("2025-02", "p", 1, -1.0)]
    store.overwrite(
        report(spark, rows, f"month_key string, {STATS_SCHEMA}"), ["2025-01", "2025-02"]
    )
    merged_df, missing_months = merging.merge_months(
        store, ["2025-02", "2025-09", "2025-02"], f"{tmp_path}/merged"
    )
    assert (to_tuples(merged_df), missing_months) == ([("p", 1, -1.0, 1)], ["2025-09"])

    table = merging.open_cumulative_table(spark, f"{tmp_path}/running")
    months = ["2025-02", "2025-01", "2025-02"]
    assert [
        merging.merge_month_incremental(table, store, month) for month in months
    ] == [True, True, False]
    assert to_tuples(table.read()) == [("p", 4, 0.5, "2025-02")]
    with pytest.raises(ValueError, match="no finished statistics"):
        merging.merge_month_incremental(table, store, "2025-09")


def test_merge_fails_when_a_month_is_partially_rebuilt(spark, tmp_path, monkeypatch):
    store = monthly.open_stats_store(spark, f"{tmp_path}/store")
    merged_path = f"{tmp_path}/merged"
    stats_df = report(
        spark,
        [("2025-01", "p", 7, 1.0), ("2025-02", "p", 5, 1.0)],
        f"month_key string, {STATS_SCHEMA}",
    )
    store.overwrite(stats_df, ["2025-01", "2025-02"])
    merging.merge_all_months(store, merged_path)
    with stop_at(monkeypatch, monthly_sources, "write_marker"), pytest.raises(
        SimulatedCrash
    ):
        store.overwrite(stats_df, ["2025-01"])

    with pytest.raises(RuntimeError, match="unfinished months"):
        merging.merge_all_months(store, merged_path)
    with pytest.raises(RuntimeError, match="unfinished months"):
        merging.merge_months(store, ["2025-01", "2025-02"], merged_path)
    assert to_tuples(spark.read.parquet(merged_path)) == [("p", 12, 1.0)]


def test_search_uses_stored_index_and_counts_invalid_and_unmatched_queries(
    spark, tmp_path
):
    queries = [
        f"{AFTER_E4} 0 1",
        f" {AFTER_E4}",
        "8/8/8/8/8/8/8/8",
        "8/8/8/8/8/8/8/8 w",
        "broken",
        None,
        "",
    ]
    queries = report(spark, zip(queries), "position string")
    with pytest.raises(ValueError, match="no finished index"):
        search.find_games(spark, str(tmp_path), queries)
    search.build_position_index(
        report(spark, [("a", game("e4 c5"), ""), ("b", BROKEN, "")], RAW_GAMES_SCHEMA),
        str(tmp_path),
    )
    matches_df, counts = search.find_games(spark, str(tmp_path), queries)
    assert_same_rows(
        matches_df.select("uuid", "first_ply", "next_move", "result"),
        [("a", 1, "c5", 1), ("b", 1, None, -1)],
    )
    assert counts == {"invalid": 3, "nothing": 2}


def test_cleaning_and_example_generation_report_dropped_rows(spark, tmp_path):
    rows = [
        (1, START_POSITION, 11, 0.5),
        (2, "broken", 11, 0.5),
        (3, "8/8/8/8/8/8/8/8", None, None),
    ]
    labelled_df = report(spark, rows, SCHEMAS["train_positions"])
    assert datasets.clean_labelled_positions(labelled_df, f"{tmp_path}/once") == {
        "kept": 2,
        "dropped": 1,
    }
    cleaned_df = read_labelled(spark, f"{tmp_path}/once")
    assert datasets.clean_labelled_positions(cleaned_df, f"{tmp_path}/twice") == {
        "kept": 2,
        "dropped": 0,
    }
    assert datasets.write_examples(labelled_df, f"{tmp_path}/examples")[1] == 2


def test_import_reports_files_with_missing_columns(spark, tmp_path):
    contents = ["position,result\nx,1", "total,result\n1,1", "note", "", None]
    files_df = report(
        spark,
        [(file_id, "name", text) for file_id, text in enumerate(contents)],
        SCHEMAS["labelled_files"],
    )
    datasets.import_labelled_files(files_df, str(tmp_path))
    missing_columns_df = spark.read.parquet(str(tmp_path)).select("file_id", "lacks")
    assert dict(missing_columns_df.collect()) == {
        1: ["position"],
        2: ["position", "result"],
    }
