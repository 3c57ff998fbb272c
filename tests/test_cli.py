"""End-to-end CLI tests, from downloaded files to model evaluation. All players and games are synthetic."""

import json

import pytest

from plyworks.cli import main
from plyworks.plans.monthly import open_stats_store
from tests.compare import assert_same_rows
from tests.odd_rows import game


def test_pipeline_from_ingestion_to_model_evaluation(spark, tmp_path, capsys):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    games = [
        {"uuid": str(i), "pgn": game("1. e4 e5"), "rated": True} for i in range(11)
    ]
    downloads = {
        "lists/GM/1.json": {"players": ["ann"]},
        "saved/2025-03/ann/1.json": {"games": games},
    }
    for relative_path, payload in downloads.items():
        (tmp_path / relative_path).parent.mkdir(parents=True)
        (tmp_path / relative_path).write_text(json.dumps(payload))

    run_cli("land title_lists @lists @data")
    run_cli("land player_archives @saved @data")
    assert "ann" in run_cli("query collection.collect_roster @data")
    run_cli("roster @data @roster --titles GM IM")
    run_cli("games @data @roster @games --months 2025-03")
    run_cli("stats @games/year=2025/month=03 2025-03 @stats")
    assert "'positions': 3" in run_cli("run @data @all --months 2025-03")
    run_cli("backfill @games @backfilled")
    for other_store_dir in ("all/stats", "backfilled"):
        assert_same_rows(
            *(
                open_stats_store(spark, f"{tmp_path}/{store_dir}").read()
                for store_dir in ("stats", other_store_dir)
            )
        )

    run_cli("merge @stats @merged")
    assert "|11 " in run_cli("export @merged @labelled --single-file")
    assert "lower_edge" in run_cli("profile @labelled")
    run_cli("clean @labelled @cleaned")
    run_cli("train @cleaned @weights --width 4 --epochs 1")
    assert "'samples': 3, 'bad_rows': 0" in run_cli("evaluate @cleaned @weights")


@pytest.mark.parametrize(
    "command", ["", "run data out", "roster data out --titles XM", "query no.such data"]
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        main(command.split())


@pytest.mark.parametrize("output", ["labels.csv", "", "other/.."])
def test_rejects_output_path_that_would_overwrite_input(spark, tmp_path, output):
    (tmp_path / "labels.csv").write_text("position,result\n")
    with pytest.raises(ValueError, match="would destroy the input"):
        main(["clean", f"{tmp_path}/labels.csv", f"{tmp_path}/{output}"])
    assert (tmp_path / "labels.csv").is_file()
