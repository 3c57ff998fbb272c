"""Replay games, expanding one row per game into one row per position.

Column expressions parse the tags, validate the start position and tokenize the moves. Only the
start position and the moves are sent to Python. An invalid game never fails a job: it is either
rejected entirely, or truncated to the positions before its first invalid move.

`games` always has one row per game with its `uuid` and `pgn`, as returned by `dedup_games`.
`replayed_df` is always the output of `replay_games`.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import fen, moves, pgn
from plyworks.functions.text import add_to_big_integer, is_blank, parse_big_integer
from plyworks.operators.rows import explode_with_index

# Values of the Variant tag (case-insensitive) that use the standard rules.
STANDARD_RULES_VARIANTS = ("Standard", "Chess960", "From Position")


def is_variant(header: Column | str) -> Column:
    """Return whether the Variant tag specifies non-standard rules, or null if the tag is missing."""
    return ~pgn.tag(header, "Variant").rlike(
        rf"(?i)\A({'|'.join(STANDARD_RULES_VARIANTS)})\z"
    )


def is_valid_start_fen(start_fen: Column) -> Column:
    """Return whether a FEN is well formed and has exactly one king per side."""
    return fen.squares(start_fen).rlike(r"\A(?=[^K]*K[^K]*\z)[^k]*k[^k]*\z")


@cache
def _build_parsing_steps() -> list[dict[str, Column]]:
    """Build the columns that `parse_games` adds, in order. Cached to avoid rebuilding them per micro-batch."""
    start_fen = F.col("start_fen")
    reject_reason = (
        F.when(is_blank("pgn"), "blank_pgn")
        .when(is_variant("header"), "variant")
        .when(start_fen.isNotNull() & ~is_valid_start_fen(start_fen), "bad_start")
    )
    return [
        {"header": pgn.header("pgn")},
        {
            "line": pgn.extract_main_line("pgn", "header"),
            "start_fen": pgn.tag("header", "FEN"),
        },
        {
            "moves": pgn.moves("line"),
            "result": pgn.outcome("header", "line"),
            "start_fields": fen.fields(F.coalesce(start_fen, F.lit(fen.START_FEN))),
            "reject": reject_reason,
        },
        {"start": F.when(F.isnull("reject"), fen.position_from_fields("start_fields"))},
    ]


def parse_games(games: DataFrame) -> DataFrame:
    """Add `header`, `moves`, `result`, and either the `start` position or a `reject` reason for the game."""
    for columns in _build_parsing_steps():
        games = games.withColumns(columns)
    return games


def replay_games(games: DataFrame) -> DataFrame:
    """Apply `parse_games` and add a `positions` array starting at ply 0, empty for a fully rejected game."""
    return parse_games(games).withColumn(
        "positions", moves.replay_positions("start", "moves")
    )


def occurrences(replayed_df: DataFrame, keep: Sequence[str] = ("uuid",)) -> DataFrame:
    """Return one row per game and ply, with the `position` and the game's `result`.

    `last_move` and `last_position` are the preceding move and position, null at ply 0. `move` and
    `next_position` are the following ones, null at the final ply. Unused columns are pruned, not computed.
    """
    ply = F.col("ply")
    return explode_with_index(replayed_df, "positions", "ply", "position").select(
        *keep,
        "ply",
        "position",
        "result",
        F.get("moves", ply - 1).alias("last_move"),
        F.get("positions", ply - 1).alias("last_position"),
        F.when(ply + 1 < F.size("positions"), F.get("moves", ply)).alias("move"),
        F.get("positions", ply + 1).alias("next_position"),
    )


def explode_position_visits(
    replayed_df: DataFrame, keep: Sequence[Column | str] = ("uuid",)
) -> DataFrame:
    """Return one row per game and ply, flagging each position's first and last occurrence in the game.

    Sorting each game's array makes equal positions adjacent without a shuffle.
    """
    plies = F.sequence(F.lit(0), F.size("positions") - 1).alias("ply")
    sorted_visits = F.when(
        F.size("positions") > 0, F.sort_array(F.arrays_zip("positions", plies))
    )
    visits_df = explode_with_index(
        replayed_df.withColumn("sorted", sorted_visits), "sorted", "at", "visit"
    )
    position = F.col("visit.positions")
    return visits_df.select(
        *keep,
        "visit.ply",
        position.alias("position"),
        "result",
        (~position.eqNullSafe(F.get("sorted", F.col("at") - 1)["positions"])).alias(
            "first_visit"
        ),
        (~position.eqNullSafe(F.get("sorted", F.col("at") + 1)["positions"])).alias(
            "last_visit"
        ),
    )


def _parse_with_move_counters(games: DataFrame) -> DataFrame:
    return parse_games(games).select(
        "uuid",
        "result",
        parse_big_integer(fen.get_field("start_fields", 4)).alias("first_clock"),
        parse_big_integer(fen.get_field("start_fields", 5), least=1).alias(
            "first_move"
        ),
        (fen.get_field("start_fields", 1) == "b").cast("int").alias("first_half"),
        moves.replay_with_clocks("start", "moves").alias("boards"),
    )


def _board_fen_columns(board: Column, ply: Column) -> list[Column]:
    """Build a board's full FEN. The initial halfmove clock carries over until the first capture or pawn move."""
    quiet_plies = board["quiet"]
    clock = F.when(
        quiet_plies == ply, add_to_big_integer(F.col("first_clock"), quiet_plies)
    ).otherwise(quiet_plies.cast("string"))
    move_number = add_to_big_integer(
        F.col("first_move"), F.shiftright(F.col("first_half") + ply, 1)
    )
    full_fen = F.concat_ws(" ", board["position"], clock, move_number)
    return [full_fen.alias("fen"), board["position"].alias("position"), F.col("result")]


def explode_game_positions(games: DataFrame) -> DataFrame:
    """Return one row per game and ply, with the six-field `fen`, the `position` and the game's `result`."""
    boards = explode_with_index(
        _parse_with_move_counters(games), "boards", "ply", "board"
    )
    return boards.select(
        "uuid", "ply", *_board_fen_columns(F.col("board"), F.col("ply"))
    )


def nest_game_positions(games: DataFrame) -> DataFrame:
    """Return one row per game, with its `explode_game_positions` rows nested in `boards` in ply order."""
    boards = F.transform(
        "boards", lambda board, ply: F.struct(*_board_fen_columns(board, ply))
    )
    return _parse_with_move_counters(games).select("uuid", boards.alias("boards"))


def is_replay_rejected() -> Column:
    """Return whether a `replay_games` row was rejected entirely or contains an invalid move."""
    return F.size("positions") <= F.size("moves")


def reject_detail_columns() -> list[Column]:
    """Return the `reason` for a game matching `is_replay_rejected`, and the `ply` and `move` of any invalid move."""
    ply = F.nullif(F.size("positions"), F.lit(0))
    reason = F.coalesce("reject", F.lit("bad_move"))
    move = F.get("moves", ply - 1)
    return [reason.alias("reason"), ply.alias("ply"), move.alias("move")]


def get_rejected_games(
    replayed_df: DataFrame, keep: Sequence[str] = ("uuid",)
) -> DataFrame:
    """Return rejected or truncated games with the reason, and the ply and text of any invalid move."""
    return replayed_df.filter(is_replay_rejected()).select(
        *keep, *reject_detail_columns()
    )


def classify_game_endings(replayed_df: DataFrame) -> DataFrame:
    """Return each game's final position, whether it is checkmate or stalemate, and whether the result matches."""
    final_positions = occurrences(replayed_df).filter(F.col("next_position").isNull())
    endings_df = final_positions.select(
        "uuid",
        F.col("ply").alias("plies"),
        F.col("position").alias("final_position"),
        "result",
        moves.ending("position").alias("ending"),
    )
    is_consistent = (
        F.when(
            F.col("ending") == "checkmate",
            F.col("result") == -fen.side_to_move_sign("final_position"),
        )
        .when(F.col("ending") == "stalemate", F.col("result") == 0)
        .otherwise(True)
    )
    return endings_df.withColumn("consistent", is_consistent)


def find_repeated_positions(replayed_df: DataFrame) -> DataFrame:
    """Return positions that repeat within a game, and the ply of any threefold repetition."""
    repeats = explode_position_visits(replayed_df).filter(
        ~(F.col("first_visit") & F.col("last_visit"))
    )
    ranked_df = repeats.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy("uuid", "position").orderBy("ply")),
    )
    return ranked_df.groupBy("uuid", "position").agg(
        F.count("*").alias("occurrences"),
        F.min("ply").alias("first_ply"),
        F.max("ply").alias("last_ply"),
        F.min(F.when(F.col("nth") == 3, F.col("ply"))).alias("third_ply"),
    )
