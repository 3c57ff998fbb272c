"""Game-level queries: deduplication, PGN parsing and move replay."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import games, replay
from plyworks.plans.search import build_position_index, find_games
from plyworks.plans.variants import build_variant_stats
from plyworks.queries.inputs import distinct_games, load_replayed_games
from plyworks.sources.files import overwrite_table
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table


def dedup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate games, keeping the most complete record. A game between two roster players is ingested twice.

    Columns: uuid, pgn, month_key.
    """
    return distinct_games(spark, data_dir)


def duplicate_game_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games ingested more than once, and whether the duplicates differ in PGN text or month.

    Columns: uuid, copies, owners, months, versions, first_landed, last_landed.
    """
    return games.audit_duplicates(read_table(spark, data_dir, "raw_games"))


def game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each game's PGN header tags as name-value rows.

    Columns: uuid, tag, tag_value.
    """
    return games.extract_game_tags(distinct_games(spark, data_dir))


def game_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each game's players, ratings and outcome.

    Columns: uuid, white, black, white_elo, black_elo, rating, result.
    """
    return games.extract_game_metadata(distinct_games(spark, data_dir))


def game_main_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each game's main line, stripping comments, variations and annotations.

    Columns: uuid, moves, plies, closing_result.
    """
    return games.extract_main_lines(distinct_games(spark, data_dir))


def game_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each game into one row per position, labelled with the game's outcome.

    Columns: uuid, ply, fen, position, result.
    """
    return replay.explode_game_positions(distinct_games(spark, data_dir))


def game_positions_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game with its positions in an array column, to be stored and exploded later.

    Columns: uuid, boards.
    """
    return replay.nest_game_positions(distinct_games(spark, data_dir))


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine games that cannot be fully replayed, and return the reason and location of each failure.

    Columns: uuid, reason, ply, move.
    """
    rejected_df = replay.get_rejected_games(
        load_replayed_games(spark, data_dir), ["uuid", "pgn"]
    )
    return overwrite_table(rejected_df, new_folder(spark, "rejected-games")).drop("pgn")


def _build_variant_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_games_df = read_table(spark, data_dir, "raw_games").union(
        read_table(spark, data_dir, "variant_games")
    )
    return build_variant_stats(raw_games_df, new_folder(spark, "variant-stats"))


def replay_variant_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly position statistics of Crazyhouse, Three-check and King of the Hill, each variant apart.

    Columns: month_key, variant, position, total, result.
    """
    stats_df, _ = _build_variant_tables(spark, data_dir)
    return stats_df


def variant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games fully or partially excluded from the variant statistics, with the rejection reason.

    Columns: month_key, variant, uuid, reason, ply, move.
    """
    _, quarantined_df = _build_variant_tables(spark, data_dir)
    return quarantined_df


def find_games_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index games by position and return those that reach a test position, with the next move played.

    Columns: position, uuid, first_ply, next_move, white, black, rating, result.
    """
    index_dir = new_folder(spark, "position-index")
    build_position_index(distinct_games(spark, data_dir), index_dir)
    matched_df, _ = find_games(
        spark, index_dir, read_table(spark, data_dir, "test_positions")
    )
    return matched_df


def game_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each game's recorded outcome against its final position to detect incorrect labels.

    Columns: uuid, plies, final_position, result, ending, consistent.
    """
    return replay.classify_game_endings(load_replayed_games(spark, data_dir))


def repeated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that repeat within a game. These inflate occurrence counts and identify draws by repetition.

    Columns: uuid, position, occurrences, first_ply, last_ply, third_ply.
    """
    return replay.find_repeated_positions(load_replayed_games(spark, data_dir))
