"""Queries for rosters, archives and the games collected from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import archives
from plyworks.operators.roster import DEFAULT_TITLES
from plyworks.plans import collection, datasets
from plyworks.queries.inputs import distinct_games, load_roster
from plyworks.sources import csv_files
from plyworks.sources.monthly import GameFiles, GameStore, collect_month_keys
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table


def _read_archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_archives")


def collect_roster(
    spark: SparkSession, data_dir: str, titles: Sequence[str] = DEFAULT_TITLES
) -> DataFrame:
    """Write the roster of players who hold the given titles and return its rows.

    Columns: username, c1, c2.
    """
    path = new_folder(spark, "roster")
    collection.collect_roster(read_table(spark, data_dir, "title_lists"), path, titles)
    return csv_files.read_written_roster(spark, path)


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the username on each line of the manually edited roster.

    Columns: line_no, username.
    """
    return load_roster(spark, data_dir)


def roster_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed archive responses for players on the roster.

    Columns: fetch_id, username, month_key, fetched_at.
    """
    return archives.filter_archives_by_roster(
        _read_archive_responses(spark, data_dir), load_roster(spark, data_dir)
    ).drop("payload")


def archive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every usable archive into one typed row per game, without filtering the games.

    Columns: fetch_id, game_no, username, month_key, uuid, pgn, rated, end_time.
    """
    return archives.explode_archive_games(
        archives.parse_archives(_read_archive_responses(spark, data_dir))
    ).drop("fetched_at")


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled payloads and games by month and status, and quarantine unusable payloads.

    Columns: month_key, payloads, unusable, without_games, games, not_rated, no_pgn, no_uuid, kept.
    """
    return collection.audit_archives(
        _read_archive_responses(spark, data_dir), new_folder(spark, "unusable-payloads")
    )


def missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster player and month pairs that still need to be fetched.

    Columns: username, month_key, failed_fetches, last_tried.
    """
    responses = _read_archive_responses(spark, data_dir)
    roster = load_roster(spark, data_dir)
    return archives.find_missing_archives(
        archives.parse_archives(responses), roster, collect_month_keys(responses)
    )


def recent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated games from the 24 hours before each fetch, for a daily incremental load.

    Columns: fetch_id, game_no, uuid, pgn, end_time.
    """
    return archives.extract_recent_games(
        archives.parse_archives(_read_archive_responses(spark, data_dir))
    )


def collect_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster players' rated games to monthly game files and return their contents.

    Columns: month_key, uuid, pgn.
    """
    responses = _read_archive_responses(spark, data_dir)
    game_files = GameFiles(spark, new_folder(spark, "games"))
    collection.collect_games(
        responses,
        load_roster(spark, data_dir),
        game_files,
        collect_month_keys(responses),
    )
    return game_files.read()


def upsert_game_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collected games into a store, upsert the crawled games and return each game with its `action`.

    Columns: uuid, month_key, pgn, action.
    """
    store = GameStore(spark, new_folder(spark, "game-store"))
    store.overwrite(
        distinct_games(spark, data_dir),
        collect_month_keys(read_table(spark, data_dir, "raw_games")),
    )
    roster_responses = archives.filter_archives_by_roster(
        _read_archive_responses(spark, data_dir), load_roster(spark, data_dir)
    )
    crawled_games = archives.extract_rated_games(
        archives.parse_archives(roster_responses)
    )
    changes, _ = collection.upsert_games(
        store, crawled_games, new_folder(spark, "game-upsert")
    )
    games = store.read().drop("digest")
    return games.join(changes.select("uuid", "action"), "uuid", "left").fillna(
        {"action": "unchanged"}
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each pipeline stage, from the roster to trainable positions.

    Columns: stage, n.
    """
    return datasets.compute_stage_counts(
        load_roster(spark, data_dir), _read_archive_responses(spark, data_dir)
    )
