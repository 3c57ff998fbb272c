"""Tests for file and table I/O: lossless round trips and read consistency after a crash. All data is synthetic."""

import csv
import random
import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from plyworks.operators.rows import report
from plyworks.operators.statistics import STATS_SCHEMA, merge_stats
from plyworks.session import setting
from plyworks.sources import csv_files, downloads, keyed
from plyworks.sources.files import read_marker, write_marker
from plyworks.sources.keyed import KeyedTable
from plyworks.sources.monthly import GameFiles, MonthlyTable, validate_months
from plyworks.sources.scratch import Workspace, checkpoint, new_folder
from plyworks.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, to_tuples
from tests.stops import SimulatedCrash, get_file_mtimes, stop_at

MONTHLY_STATS_SCHEMA = f"month_key string, {STATS_SCHEMA}"


def make_edge_case_texts(count=600):
    rng, fragments = random.Random(0), [*'"",\\ \t\r\n#a♞😀\0\ufeff', "\r\n"]
    return [
        "\r\nfirst",
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(count)),
    ]


def test_game_files_round_trip_special_characters(spark, tmp_path):
    texts = make_edge_case_texts()
    rows = [
        ("2025-03", uuid, pgn)
        for uuid, pgn in zip(texts, ["x" * 200_000, *reversed(texts)])
    ]
    game_files = GameFiles(spark, str(tmp_path))
    game_files.overwrite(
        report(spark, rows, "month_key string, uuid string, pgn string"), ["2025-03"]
    )
    assert_same_rows(game_files.read(), rows)

    csv.field_size_limit(1 << 20)
    records = []
    for path in tmp_path.glob("year=2025/month=03/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.reader(file)
    assert_same_rows(records, [row[1:] for row in rows])


def test_reads_files_written_by_python_csv_module(spark, tmp_path):
    games = [("a", '[White "x"]\r\n\n1. e4 \\'), ("b", "1. d4 {a, b} *"), ("c", "e4\n")]
    roster = [("ann", 0, 0), ("bob", 0, 0), ("c, d", 0, 0)]
    labelled = [("result", "position"), (0.5, "8/8/8/8/8/8/8/8 w - -"), ("n/a", "x")]
    for name, rows in {"games": games, "roster": roster, "labelled": labelled}.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(rows)
    assert_same_rows(csv_files.read_games(spark, f"{tmp_path}/games.csv"), games)
    assert_same_rows(
        csv_files.read_roster(spark, f"{tmp_path}/roster.csv"),
        [row[:1] for row in roster],
    )
    assert_same_rows(
        csv_files.read_labelled(spark, f"{tmp_path}/labelled.csv"),
        [labelled[1], (None, "x")],
    )


def test_roster_round_trips_special_characters(spark, tmp_path):
    names = [name for name in make_edge_case_texts() if name]
    assert csv_files.write_roster(
        report(spark, zip(names), "username string"), str(tmp_path)
    ) == len(names)
    assert_same_rows(
        csv_files.read_written_roster(spark, str(tmp_path)),
        [(name, 0, 0) for name in names],
    )


def test_malformed_roster_line_does_not_affect_other_lines(spark, tmp_path):
    (tmp_path / "roster.csv").write_bytes(b'a,0,0\r\n\r\nb\r\n"open,0,0\nc,0,0')
    assert to_tuples(csv_files.read_roster(spark, str(tmp_path))) == [
        ("a",),
        ("b",),
        ("open,0,0",),
        ("c",),
    ]


def test_labelled_file_without_multiline_fields_is_splittable(spark, tmp_path):
    texts = [
        text for text in make_edge_case_texts() if not re.search("^\ufeff|[\r\n]", text)
    ]
    rows = [(text, i, 0.5) for i, text in enumerate(texts)] + [(None, None, None)]
    csv_files.write_labelled(
        report(spark, rows, STATS_SCHEMA), str(tmp_path), single_file=True
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        labelled = csv_files.read_labelled(spark, str(tmp_path))
        assert len(set(to_tuples(labelled.select(F.spark_partition_id())))) > 2
        assert_same_rows(labelled, rows)


def test_labelled_files_round_trip_edge_case_values(spark, tmp_path):
    results = [1 / 3, 5e-324, -1e300, None, float("nan"), float("-inf")]
    rows = [
        (text, 2**62 + i, results[i % 6])
        for i, text in enumerate(make_edge_case_texts())
    ] + [(None, None, None)]
    assert csv_files.write_labelled(
        report(spark, rows, STATS_SCHEMA), str(tmp_path), single_file=True
    ) == len(rows)
    (path,) = tmp_path.glob("*.csv")
    assert path.read_text(encoding="utf-8").startswith("position,total,result\n")
    assert sorted(
        map(repr, to_tuples(csv_files.read_labelled(spark, str(tmp_path))))
    ) == sorted(map(repr, rows))


def test_read_labelled_rejects_missing_required_column(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("position,total\nx,1\n")
    with pytest.raises(ValueError, match="lacks result"):
        csv_files.read_labelled(spark, str(tmp_path))


def test_download_readers_match_landing_table_schemas(spark, tmp_path):
    cases = {
        "title_lists": ("GM/today.json", {"title": "GM", "payload": "é"}),
        "player_archives": (
            "2025-03/a b/1.json",
            {"month_key": "2025-03", "username": "a b", "payload": "é"},
        ),
        "labelled_files": ("more.csv", {"file_name": "more.csv", "content": "é"}),
    }
    for table, (relative_path, expected) in cases.items():
        path = tmp_path / table / relative_path
        path.parent.mkdir(parents=True)
        path.write_text("é", encoding="utf-8")
        df = downloads.READERS[table](spark, str(tmp_path / table))
        assert df.dtypes == report(spark, [], SCHEMAS[table]).dtypes
        assert df.first().asDict().items() >= expected.items()


@pytest.mark.parametrize(
    "month", ["2025-3", "2025-13", "2025-00", "25-03", "2025-03\n", "../2025-03", None]
)
def test_malformed_months_are_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        validate_months(["2025-01", month])


def test_overwrite_replaces_only_requested_month_partitions(spark, tmp_path):
    months = ["2024-12", "2025-01", "2025-02"]
    table = MonthlyTable(spark, str(tmp_path), STATS_SCHEMA)
    assert to_tuples(table.read()) == []
    table.overwrite(
        report(
            spark, [(month, "old", 1, 0.0) for month in months], MONTHLY_STATS_SCHEMA
        ),
        months,
    )
    mtimes_before = get_file_mtimes(table.folder("2024-12"))

    new_df = report(
        spark,
        [("2024-12", "not asked for", 1, 0.0), ("2025-01", "new", 2, 1.0)],
        MONTHLY_STATS_SCHEMA,
    )
    assert table.overwrite(new_df, months[1:]) == {"2025-01": 1, "2025-02": 0}
    assert_same_rows(
        table.read(), [("2024-12", "old", 1, 0.0), ("2025-01", "new", 2, 1.0)]
    )
    assert get_file_mtimes(table.folder("2024-12")) == mtimes_before
    assert all(
        "year=2025/month=01" in path
        for path in table.read(["2025-01", "2030-01"]).inputFiles()
    )

    table.write_files(new_df, ["2025-01"])
    assert list(table.finished()) == ["2024-12", "2025-02"]
    assert to_tuples(table.read()) == [("2024-12", "old", 1, 0.0)]


def test_upserts_are_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    def open_table():
        return KeyedTable(spark, str(tmp_path), STATS_SCHEMA, merge_stats)

    def make_stats(*positions):
        return report(
            spark, [(position, 1, 1.0) for position in positions], STATS_SCHEMA
        )

    def read_totals():
        return dict(open_table().read().select("position", "total").collect())

    assert read_totals() == {}
    assert open_table().upsert(make_stats("a", "a", "b"), "feed", 0)
    assert not open_table().upsert(make_stats("z"), "feed", 0)
    with stop_at(monkeypatch, keyed, "write_marker"), pytest.raises(SimulatedCrash):
        open_table().upsert(make_stats("b", "c"), "feed", 1)
    assert read_totals() == {"a": 2, "b": 1}

    base_files = set(open_table().read().inputFiles())
    assert open_table().upsert(make_stats("b", "c"), "feed", 1)
    assert read_totals() == {"a": 2, "b": 2, "c": 1} and base_files < set(
        open_table().read().inputFiles()
    )
    assert open_table().upsert(make_stats("c"), "other feed")
    assert read_totals() == {"a": 2, "b": 2, "c": 2}
    (active_dir,) = {
        Path(path).parent.name for path in open_table().read().inputFiles()
    }
    assert set(map(Path, open_table().superseded())) == set(tmp_path.glob("part-*")) - {
        tmp_path / active_dir
    }


def test_existing_marker_cannot_be_overwritten(spark, tmp_path):
    write_marker(spark, f"{tmp_path}/marker", {"writer": 1})
    with pytest.raises(FileExistsError):
        write_marker(spark, f"{tmp_path}/marker", {"writer": 2})
    assert read_marker(spark, f"{tmp_path}/marker") == {"writer": 1}


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder(spark, "a").startswith(f"{checkpoint_dir}/a-") and new_folder(
        spark, "a"
    ) != new_folder(spark, "a")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    assert checkpoint(spark.range(3)).count() == 3
    assert len(get_file_mtimes(checkpoint_dir)) > len(mtimes_before)


def test_workspace_deletes_temporary_tables_and_keeps_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Workspace(spark) as workspace:
        result = workspace.result(workspace.table(spark.range(3)))
        assert list(checkpoint_dir.glob("workspace-*"))
    assert result.count() == 3 and not list(checkpoint_dir.glob("workspace-*"))


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_session(master):
        mock_spark = Mock()
        mock_spark.conf.get.return_value = (
            mock_spark.sparkContext.getCheckpointDir.return_value
        ) = None
        mock_spark.sparkContext.master = master
        return mock_spark

    assert Path(new_folder(make_session("local[2]"), "a")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(make_session("yarn"), "a")
