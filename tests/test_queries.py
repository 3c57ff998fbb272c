"""Test each built-in query on full tables against reference SQL, a brute-force implementation or its invariants."""

import math
import re
from collections import Counter
from statistics import fmean, pvariance

import numpy as np
import pytest

from plyworks.queries import (
    collection,
    collection_sql,
    games,
    games_sql,
    labels,
    labels_sql,
    monthly,
    monthly_sql,
    openings,
    players,
    players_sql,
    positions,
    positions_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
)
from plyworks.sources.tables import read_table
from tests import plain_chess
from tests.brute_force import group_by_key, mean_squared_error, load_network
from tests.compare import assert_same_rows, to_tuples

SQL_REFERENCES = {
    collection.collect_roster: collection_sql.GRANDMASTER_ROSTER,
    collection.read_roster: collection_sql.ROSTER_NAMES,
    collection.roster_archives: collection_sql.ROSTER_ARCHIVES,
    collection.archive_games: collection_sql.ARCHIVE_GAMES,
    collection.archive_audit: collection_sql.ARCHIVE_AUDIT,
    collection.missing_archives: collection_sql.MISSING_ARCHIVES,
    collection.recent_games: collection_sql.RECENT_GAMES,
    collection.collect_games: collection_sql.ROSTER_GAMES,
    collection.upsert_game_store: collection_sql.UPSERTED_GAMES,
    games.dedup_games: games_sql.DISTINCT_GAMES,
    games.duplicate_game_audit: games_sql.DUPLICATE_AUDIT,
    games.game_tags: games_sql.GAME_TAGS,
    games.game_metadata: games_sql.GAME_METADATA,
    games.game_main_lines: games_sql.MAIN_LINES,
    monthly.merge_position_stats: monthly_sql.MERGED_HISTORY,
    monthly.merge_selected_months: monthly_sql.MERGED_SELECTED_MONTHS,
    positions.top_positions: positions_sql.TOP_POSITIONS,
    positions.material_outcomes: positions_sql.MATERIAL_OUTCOMES,
    positions.position_trends: positions_sql.POSITION_TRENDS,
    positions.position_growth: positions_sql.POSITION_GROWTH,
    players.player_monthly_results: players_sql.MONTHLY_RESULTS,
    players.head_to_head: players_sql.HEAD_TO_HEAD,
    players.title_matchups: players_sql.TITLE_MATCHUPS,
    players.rating_gap_outcomes: players_sql.RATING_GAP_OUTCOMES,
    labels.export_frequent_positions: labels_sql.FREQUENT_POSITIONS,
    labels.read_labelled_files: labels_sql.LABELLED_RECORDS,
    labels.clean_training_positions: labels_sql.CLEANED_POSITIONS,
    labels.label_summary: labels_sql.LABEL_SUMMARY,
    labels.label_histogram: labels_sql.LABEL_HISTOGRAM,
    labels.halfkp_features: labels_sql.HALFKP_FEATURES,
    labels.training_examples: labels_sql.TRAINING_EXAMPLES,
    labels.feature_usage: labels_sql.FEATURE_USAGE,
    scoring.score_positions: scoring_sql.SCORED_POSITIONS,
    scoring.evaluate_model: scoring_sql.ERROR_SUMMARY,
    scoring.model_error_by_piece_count: scoring_sql.ERROR_BY_PIECE_COUNT,
    scoring.model_calibration: scoring_sql.CALIBRATION,
    scoring.worst_predictions: scoring_sql.WORST_PREDICTIONS,
    scoring.compare_checkpoints: scoring_sql.CHECKPOINT_COMPARISON,
    scoring.checkpoint_audit: scoring_sql.TENSOR_SUMMARY,
    streams.stream_collect_games: collection_sql.NUMBERED_ROSTER_GAMES,
    streams.stream_dedup_games: streams_sql.FIRST_COPIES,
    streams.stream_daily_results: streams_sql.DAILY_RESULTS,
    streams.stream_player_sessions: streams_sql.PLAYER_SESSIONS,
    streams.stream_merge_stats: streams_sql.MERGED_DELIVERIES,
    streams.stream_score_positions: streams_sql.SCORED_RECORDS,
}

BRUTE_FORCE_QUERIES = [
    collection.stage_counts,
    games.game_positions,
    games.game_positions_nested,
    games.replay_rejects,
    games.replay_variant_games,
    games.variant_rejects,
    games.find_games_by_position,
    games.game_endings,
    games.repeated_positions,
    monthly.monthly_position_stats,
    monthly.roster_to_monthly_stats,
    monthly.run_month_after_month,
    monthly.rebuild_one_month,
    monthly.resume_monthly_backfill,
    monthly.upsert_merged_stats,
    positions.position_stats,
    positions.position_stats_by_rating,
    positions.position_result_drift,
    positions.history_coverage_by_ply,
    positions.game_novelties,
    openings.opening_explorer,
    openings.best_move_book,
    openings.transpositions,
    openings.book_minimax_values,
    openings.book_main_lines,
    openings.position_depths,
    players.player_repertoire,
    players.player_strengths,
    scoring.game_score_swings,
    scoring.model_move_choices,
    training.games_to_training_examples,
    training.fit_piece_values,
    training.train_linear_evaluator,
    streams.stream_position_stats,
]


@pytest.fixture
def run(spark, data_dir):
    """Return a function that runs a query and asserts that its columns match those listed in its docstring."""

    def run_query(query, **kwargs):
        result_df = query(spark, data_dir, **kwargs)
        assert result_df.columns == re.findall(
            r"\w+", query.__doc__.split("Columns:")[1]
        )
        return result_df

    return run_query


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_reference_sql(run, sql, query):
    assert_same_rows(run(query), sql(SQL_REFERENCES[query]))


@pytest.mark.parametrize("query", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(run, expected, query):
    assert_same_rows(run(query), getattr(expected, query.__name__)())


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def test_approx_distinct_positions_is_within_tolerance(spark, data_dir, run, sql):
    exact = {
        row["month_key"]: row for row in sql(positions_sql.POSITION_GROWTH).to_pylist()
    }
    estimates = run(positions.approx_distinct_positions).collect()
    stat_rows = Counter(
        month
        for (month,) in to_tuples(
            read_table(spark, data_dir, "stats_history").select("month_key")
        )
    )
    assert {row.month_key: row.stat_rows for row in estimates} == stat_rows
    for row in estimates:
        assert all(
            is_within_tolerance(row[column], exact[row.month_key][column], 0.05)
            for column in ("positions", "known_positions")
        )


def test_approx_frequent_positions_is_within_error_bounds(run, expected):
    totals = Counter(
        {position: len(outcomes) for position, outcomes in expected.outcomes.items()}
    )
    total_occurrences = totals.total()
    rows = run(positions.approx_frequent_positions).collect()
    assert {
        position
        for position, total in totals.items()
        if total >= total_occurrences / 1000
    } <= {row.position for row in rows}
    for position, estimate, occurrences in rows:
        assert (
            abs(estimate - totals[position])
            <= total_occurrences / 2000
            <= totals[position]
        )
        assert occurrences == total_occurrences


def test_approx_position_players_is_within_tolerance(run, expected):
    players_by_position = group_by_key(
        (position, name)
        for game in expected.games.values()
        for position in expected.frequent.keys() & game.positions
        for name, _, _ in game.players()
    )
    rows = run(positions.approx_position_players).collect()
    totals = [
        (position, len(outcomes)) for position, outcomes in expected.frequent.items()
    ]
    assert_same_rows([row[:2] for row in rows], totals)
    assert all(
        is_within_tolerance(
            row.players, len(set(players_by_position.get(row.position, ()))), 0.05
        )
        for row in rows
    )


def test_approx_label_quantiles_have_bounded_rank_error(spark, data_dir, run):
    values = (
        read_table(spark, data_dir, "train_positions").toArrow()["result"].to_numpy()
    )
    values = values[np.isfinite(values)]
    rows = run(labels.approx_label_quantiles).collect()
    assert [(row.pct, row.n) for row in rows] == [
        (pct, len(values)) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for pct, quantile, count in rows:
        if not count:
            assert quantile is None
            continue
        assert quantile in values
        assert (values < quantile).sum() <= (pct / 100 + 0.001) * count + 1
        assert (values <= quantile).sum() >= (pct / 100 - 0.001) * count - 1


def test_each_epoch_shuffles_all_examples_independently(run, expected):
    ids = sorted(row["row_id"] for row in expected.trainable)
    rows = sorted(to_tuples(run(labels.epoch_batches)))
    assert [row[:2] for row in rows] == [
        (epoch, row_id) for epoch in range(1, 6) for row_id in ids
    ]
    assert all(0 <= slot < 32 for *_, slot in rows)
    permutations = list(
        group_by_key(
            (epoch, batch_no * 32 + slot) for epoch, _, batch_no, slot in rows
        ).values()
    )
    assert all(sorted(order) == list(range(len(ids))) for order in permutations)
    if len(ids) >= 1000:
        assert (
            abs(np.triu(np.corrcoef([range(len(ids)), *permutations]), 1)).max() < 0.15
        )


def test_rating_model_converges_to_loss_minimum(run, sql):
    rated_games = [
        row
        for row in sql(games_sql.GAME_METADATA).to_pylist()
        if row["rating"] is not None and row["result"]
    ]
    features = np.array(
        [[1, (row["white_elo"] - row["black_elo"]) / 400] for row in rated_games]
    ).reshape(-1, 2)
    signed_features = (
        features * np.array([row["result"] for row in rated_games])[:, None]
    )
    count, *coefficients, log_loss = run(players.fit_outcome_from_ratings).first()
    error_probs = np.exp(-np.logaddexp(0, signed_features @ coefficients))
    hessian = np.eye(2) + features.T * (error_probs * (1 - error_probs)) @ features
    assert (
        abs(
            np.linalg.solve(hessian, coefficients - error_probs @ signed_features)
        ).max()
        < 1e-6
    )
    assert abs(coefficients - error_probs @ signed_features).max() < 1e-6 * max(
        count, 1
    )
    assert count == len(rated_games)
    assert log_loss == (
        pytest.approx(np.logaddexp(0, -signed_features @ coefficients).mean())
        if rated_games
        else None
    )


def test_training_reduces_loss_below_label_variance(run, expected):
    epochs, example_counts, losses = zip(*run(training.train_evaluator).collect())
    assert epochs == (0, 1, 2, 3, 4, 5) and set(example_counts) == {
        len(expected.trainable)
    }
    if example_counts[0] >= 1000:
        assert losses[5] < min(
            *losses[:5], pvariance(row["result"] for row in expected.trainable)
        )


def test_resumed_training_keeps_reducing_slim_network_loss(run, expected, data_dir):
    rows = run(training.resume_training).collect()
    assert [row[:3] for row in rows] == [
        (epoch, 1 + (epoch > 2), len(expected.trainable)) for epoch in range(6)
    ]
    assert {row.start_loss for row in rows} == {rows[0].loss}
    slim_network = load_network(f"{data_dir}/model_weights.parquet", "slim")
    assert rows[0].start_loss == pytest.approx(
        mean_squared_error(slim_network, expected.trainable)
    )
    assert not expected.trainable or rows[5].loss < rows[2].loss < rows[0].loss


def test_selects_network_width_with_lowest_test_mse(
    run, expected, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "new_folder", lambda *_: str(tmp_path))
    rows = run(training.compare_network_widths).collect()
    assert [(row.width, row.n_weights) for row in rows] == [
        (4, 329_057),
        (32, 2_624_609),
        (256, 20_989_025),
    ]
    for row in rows:
        saved_network = load_network(
            tmp_path / f"width-{row.width}", f"width-{row.width}"
        )
        assert (row.examples, row.samples) == (
            len(expected.trainable),
            len(expected.samples),
        )
        assert row.final_loss == pytest.approx(
            mean_squared_error(saved_network, expected.trainable)
        )
        assert row.test_mse == pytest.approx(
            mean_squared_error(saved_network, expected.samples)
        )
    assert [row for row in rows if row.chosen] == [
        min(rows, key=lambda row: row.test_mse or 0)
    ]
    assert all(
        row.final_loss < row.initial_loss for row in rows if row.examples >= 1000
    )


def test_model_is_trained_on_history_and_evaluated_on_new_games(run, expected):
    frequent = {
        position: result
        for position, (total, result) in expected.history.items()
        if total > 10
    }
    train_labels = [
        result
        for position, result in frequent.items()
        if all(plain_chess.features(position))
    ]
    test_labels = [fmean(outcomes) for outcomes in expected.frequent.values()]
    row = run(training.games_to_evaluated_model).first()
    assert (row.train_examples, row.test_samples) == (
        len(train_labels),
        len(test_labels),
    )
    if train_labels and test_labels:
        assert row.baseline_mse == pytest.approx(
            fmean((np.array(test_labels) - fmean(train_labels)) ** 2)
        )
        assert (
            row.final_loss < row.initial_loss
            and row.test_mae**2 <= row.test_mse < math.inf
        )
    else:
        assert row[2:] == (None,) * 5
