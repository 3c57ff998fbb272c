"""Tests for the query plan properties that determine job cost at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plyworks.functions.fen import START_POSITION
from plyworks.operators import graph, history, joins
from plyworks.operators.archives import filter_archives_by_roster
from plyworks.operators.joins import LookupJoin, fits_broadcast
from plyworks.operators.players import fit_bradley_terry
from plyworks.operators.rows import report
from plyworks.queries import (
    collection,
    collection_sql,
    games,
    labels,
    openings,
    players,
    players_sql,
    positions,
)
from plyworks.sources.scratch import Workspace, checkpoint
from plyworks.streaming.landing import run_available_now, read_landing_stream
from tests.compare import assert_same_rows, get_final_plan, get_initial_plan, to_tuples
from tests.test_operators import MOVE_TREE_SCHEMA
from tests.traffic import shuffle_write_bytes, shuffle_write_records, stages_run

# Expected (shuffle count, Python operator count) for each query.
QUERY_COST_BUDGETS = {
    collection.archive_games: (0, 0),
    collection.recent_games: (0, 0),
    games.game_tags: (1, 0),
    games.game_metadata: (1, 0),
    games.game_main_lines: (1, 0),
    games.game_positions: (1, 1),
    games.game_positions_nested: (1, 1),
    games.game_endings: (1, 2),
    games.repeated_positions: (2, 1),
    positions.position_stats: (2, 1),
    positions.position_stats_by_rating: (3, 1),
    positions.position_result_drift: (2, 1),
    positions.approx_position_players: (2, 1),
    openings.opening_explorer: (3, 1),
    openings.transpositions: (3, 1),
    players.head_to_head: (2, 0),
    players.player_repertoire: (3, 1),
    labels.halfkp_features: (0, 0),
    labels.feature_usage: (1, 0),
}


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("query", QUERY_COST_BUDGETS)
def test_query_plan_matches_cost_budget(spark, data_dir, query):
    plan = get_initial_plan(query(spark, data_dir))
    assert (
        len(re.findall(r"- Exchange ", plan)),
        len(re.findall(r"EvalPython|MapInArrow", plan)),
    ) == QUERY_COST_BUDGETS[query]
    assert "BatchEvalPython" not in plan
    assert plan.count("from_json(") in (0, 3)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_initial_plan(positions.position_stats(spark, data_dir))
    assert "ReadSchema: struct<uuid:string,pgn:string>" in plan
    assert "PushedFilters: [IsNotNull(uuid), IsNotNull(pgn)]" in plan


def test_top_n_limits_are_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_initial_plan(
        positions.top_positions(spark, data_dir)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_initial_plan(players.player_repertoire(spark, data_dir)),
    )


def test_lookup_join_spreads_skewed_key_across_partitions(
    spark, nothing_is_small, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    facts = spark.range(3000).withColumn(
        "key", F.expr("element_at(array('hot', NULL, string(id)), int(id % 3 + 1))")
    )
    lookup = report(spark, [("hot", 1), ("2", 2)], "key string, value int")
    joined = LookupJoin(facts, "key", ["id"], fits_broadcast(lookup)).join(
        facts, lookup, "left"
    )
    assert_same_rows(joined, facts.join(lookup, "key", "left"))
    assert (
        max(
            Counter(
                to_tuples(joined.select(F.spark_partition_id(), "value").drop("value"))
            ).values()
        )
        < 600
    )


def test_streaming_roster_filter_spreads_skewed_player_across_partitions(
    spark, nothing_is_small, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    archives = spark.range(3000).selectExpr(
        "id AS fetch_id", "if(id < 2000, 'Ann', 'eve') AS username"
    )
    partition_sizes = Counter()
    archives.write.parquet(f"{tmp_path}/landing")
    stream = read_landing_stream(spark, f"{tmp_path}/landing", archives.schema)
    partition_ids = filter_archives_by_roster(
        stream, report(spark, [("ann",)], "username string")
    ).select(F.spark_partition_id())
    writer = partition_ids.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    run_available_now(
        writer.foreachBatch(lambda batch, _: partition_sizes.update(batch.collect()))
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 600


def test_converging_main_lines_are_spread_across_partitions(
    spark, nothing_is_small, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    partition_sizes = Counter()
    original_join = LookupJoin.join

    def counting_join(*args):
        partition_sizes.update(
            original_join(*args).select(F.spark_partition_id()).collect()
        )
        return original_join(*args)

    monkeypatch.setattr(LookupJoin, "join", counting_join)
    nodes = [
        ("hub", 0.0, []),
        *((f"{node_id}", 0.0, [(11, "hub", "move")]) for node_id in range(2000)),
    ]
    assert (
        graph.build_book_main_lines(report(spark, nodes, MOVE_TREE_SCHEMA))
        .filter("end_position = 'hub'")
        .count()
        == 2001
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 600


def test_bradley_terry_step_reuses_strength_broadcast_for_both_players(
    spark, monkeypatch
):
    monkeypatch.setattr(Workspace, "result", lambda _, df: get_final_plan(df))
    schema = "player_a string, player_b string, games bigint, a_wins bigint, draws bigint, b_wins bigint"
    plan = fit_bradley_terry(
        report(spark, [("ann", "bob", 3, 1, 1, 1), ("bob", "eve", 2, 2, 0, 0)], schema),
        steps=2,
    )
    executed_plan = plan.split("== Initial Plan ==")[0]
    assert (
        executed_plan.count("- BroadcastExchange"),
        executed_plan.count("- ReusedExchange"),
    ) == (2, 2)


def test_results_are_unchanged_with_broadcast_disabled(spark, data_dir, sql, request):
    pairs = checkpoint(players.head_to_head(spark, data_dir))
    broadcast_rows = to_tuples(fit_bradley_terry(pairs, steps=2))
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(fit_bradley_terry(pairs, steps=2), broadcast_rows)
    assert_same_rows(
        players.title_matchups(spark, data_dir), sql(players_sql.TITLE_MATCHUPS)
    )
    assert_same_rows(
        collection.roster_archives(spark, data_dir), sql(collection_sql.ROSTER_ARCHIVES)
    )


def test_novelty_join_uses_aqe_skew_handling_for_frequent_unknown_position(
    spark, nothing_is_small, configure
):
    conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{key}": "1k" for key in conf_keys})
    positions_expr = "concat(array('known'), array_repeat('new', 30)) AS positions"
    replayed = spark.range(0, 4000, 1, 8).selectExpr(
        "string(id) AS uuid", positions_expr, "array('e4') AS moves", "0 AS result"
    )
    novelties = history.find_game_novelties(
        replayed, report(spark, [("known", 100)], "position string, total bigint")
    )
    assert "skew=true" in get_final_plan(novelties)
    assert {row[1:] for row in novelties.collect()} == {(1, "new", "e4", 1)}


@pytest.mark.parametrize(
    "most_words, most_rows", [(joins.MOST_WORDS, 5000), (1, 30_000)]
)
def test_novelties_are_exact_and_definitely_new_positions_skip_shuffle(
    spark, nothing_is_small, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr(joins, "MOST_WORDS", most_words)
    game_rows, known_rows, expected = [], [], []
    for game_id in range(128):
        known_plies = {
            ply
            for bit, ply in enumerate((0, 1, 2, 50, 52, 98, 99))
            if game_id >> bit & 1
        }
        game_rows.append(
            (
                f"{game_id}",
                [f"{game_id}/{ply}" for ply in range(100)],
                [f"to {ply}" for ply in range(1, 100)],
                0,
            )
        )
        known_rows += [(f"{game_id}/{ply}", 1) for ply in known_plies]
        new_ply = min(set(range(100)) - known_plies)
        expected.append(
            (
                f"{game_id}",
                new_ply,
                f"{game_id}/{new_ply}",
                f"to {new_ply}" if new_ply else None,
                len(known_plies),
            )
        )
    game_rows += [
        ("all known", ["1/0", "2/1", "1/0"], ["there", "back"], 0),
        ("rejected", [], [], 0),
    ]
    replayed = report(
        spark,
        game_rows,
        "uuid string, positions array<string>, moves array<string>, result int",
    )
    with stages_run(spark) as stages:
        novelties = to_tuples(
            history.find_game_novelties(
                replayed, report(spark, known_rows, "position string, total bigint")
            )
        )
    assert_same_rows(novelties, [*expected, ("all known", None, None, None, 3)])
    assert shuffle_write_records(stages) < most_rows


def test_position_depths_shuffle_single_visit_position_strings_once(spark):
    # Synthetic 512-character positions, built from hashes so that they do not compress.
    hash_expr = "array_join(transform(sequence(1, 4), part -> sha2(concat_ws(' ', id, ply, part), 512)), '')"
    positions_expr = f"concat(array('{START_POSITION}'), transform(sequence(1, 50), ply -> {hash_expr})) AS positions"
    replayed = spark.range(100).selectExpr(
        "string(id) AS uuid", positions_expr, "array('e4') AS moves", "0 AS result"
    )
    with stages_run(spark) as stages:
        depth_counts = Counter(
            row[1:] for row in to_tuples(graph.compute_position_depths(replayed))
        )
    assert depth_counts == {(0, 0): 1} | {(ply, ply): 100 for ply in range(1, 51)}
    assert shuffle_write_bytes(stages) < 1.5 * 100 * 50 * 512
