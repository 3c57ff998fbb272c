"""Replay chess variants that use standard piece movement.

Positions come from the same replay as standard games. Variant-specific state is computed with
window functions, as running sums over each game's positions:

- Crazyhouse: a captured piece goes to the capturing side's pocket and may be dropped later, as in `N@f3`.
  Pockets follow the placement in brackets. A promoted piece is marked `~` and reverts to a pawn when captured.
- Three-check: the third check wins. Each side's remaining checks are appended to the position, as in `3+2`.
- King of the Hill: a king that reaches one of the four centre squares wins.

Every variant game is either replayed in full or given a reject reason: `other_variant` or `bad_start`
rejects the whole game, and `bad_move` or `move_after_win` truncates it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import fen, moves, pgn
from plyworks.functions.text import count_char
from plyworks.operators.replay import is_valid_start_fen, is_variant
from plyworks.operators.rows import explode_with_index

CRAZYHOUSE = "Crazyhouse"
THREE_CHECK = "Three-check"
KING_OF_THE_HILL = "King of the Hill"

# Keys are normalized Variant tag values: lowercase, without spaces or hyphens.
_VARIANT_ALIASES = {
    "crazyhouse": CRAZYHOUSE,
    "zh": CRAZYHOUSE,
    "threecheck": THREE_CHECK,
    "3check": THREE_CHECK,
    "kingofthehill": KING_OF_THE_HILL,
    "koth": KING_OF_THE_HILL,
}
_POCKET_ORDER = "QRBNPqrbnp"
_POCKETS_PATTERN = rf"\[([{_POCKET_ORDER}]*)\]"
_REMAINING_CHECKS_PATTERN = r" ([0-3])\+([0-3])"
_CENTRE_SQUARES = (27, 28, 35, 36)  # d4, e4, d5 and e5


def _explode_variant_boards(games: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per board, plus a row with a null position where replay fails under the standard rules."""
    normalized_tag = F.translate(F.lower(pgn.tag("header", "Variant")), " -", "")
    variant = F.try_element_at(
        F.create_map(
            *(F.lit(text) for pair in _VARIANT_ALIASES.items() for text in pair)
        ),
        normalized_tag,
    )
    parsed_df = (
        games.withColumn("header", pgn.header("pgn"))
        .filter(is_variant("header"))
        .withColumns(
            {"variant": variant, "line": pgn.extract_main_line("pgn", "header")}
        )
        .withColumn("moves", pgn.moves("line"))
        .withColumn(
            "start_fen", F.coalesce(pgn.tag("header", "FEN"), F.lit(fen.START_FEN))
        )
        .withColumn(
            "plain_fen",
            F.regexp_replace(
                "start_fen", f"{_POCKETS_PATTERN}|{_REMAINING_CHECKS_PATTERN}", ""
            ),
        )
    )
    is_replayable = F.isnotnull("variant") & is_valid_start_fen(F.col("plain_fen"))
    start_position = F.when(
        is_replayable, fen.position_from_fields(fen.fields("plain_fen"))
    )
    replayed_df = parsed_df.select(
        *key_cols,
        F.coalesce("variant", pgn.tag("header", "Variant")).alias("variant"),
        "moves",
        pgn.outcome("header", "line").alias("result"),
        F.regexp_extract("start_fen", _POCKETS_PATTERN, 1).alias("first_pockets"),
        *(
            F.coalesce(
                F.regexp_extract(
                    "start_fen", _REMAINING_CHECKS_PATTERN, group
                ).try_cast("int"),
                F.lit(3),
            ).alias(name)
            for group, name in ((1, "white_needs"), (2, "black_needs"))
        ),
        moves.replay_with_drops(start_position, "moves").alias("boards"),
    )
    boards = F.when(
        F.size("boards") <= F.size("moves"), F.array_append("boards", None)
    ).otherwise(F.col("boards"))
    exploded_df = explode_with_index(
        replayed_df.withColumn("boards", boards), "boards", "ply", "board"
    )
    return exploded_df.select(
        "*", "board.*", F.get("moves", F.col("ply") - 1).alias("move")
    ).drop("boards", "board", "moves")


def replay_variants(games: DataFrame, key_cols: Sequence[str] = ("uuid",)) -> DataFrame:
    """Return one row per variant game and ply, with `key_cols`, `variant`, `ply`, `move`, `position` and `result`.

    If a game cannot be replayed in full, its last row has a `reason` and a null position.
    """
    game_window = Window.partitionBy(*key_cols).orderBy("ply")
    variant = F.col("variant")

    def running_sum_for_side(is_white: bool, amount: Column) -> Column:
        just_moved = (F.col("ply") > 0) & (
            fen.side_to_move_sign("position") == (-1 if is_white else 1)
        )
        return (
            F.sum(F.when(just_moved, amount).otherwise(0)).over(game_window).cast("int")
        )

    def count_in_pocket(piece: str) -> Column:
        net_removed = count_char("men_before", piece.upper()) - count_char(
            "men", piece.upper()
        )
        return count_char("first_pockets", piece) + running_sum_for_side(
            piece.isupper(), net_removed
        )

    pieces = F.translate(
        F.regexp_replace(fen.extract_placement("position"), ".~", "P"),
        "pnbrqk12345678/",
        "PNBRQK",
    )
    boards = (
        _explode_variant_boards(games, key_cols)
        .withColumn("men", pieces)
        .withColumn("men_before", F.lag("men").over(game_window))
    )
    state_df = boards.withColumns(
        {
            "pockets": F.array(*map(count_in_pocket, _POCKET_ORDER)),
            "white_needs": F.col("white_needs")
            - running_sum_for_side(True, F.col("check").cast("int")),
            "black_needs": F.col("black_needs")
            - running_sum_for_side(False, F.col("check").cast("int")),
        }
    )

    is_drop = F.length("men") > F.length("men_before")
    is_illegal_drop = F.when(
        variant == CRAZYHOUSE, F.array_min("pockets") < 0
    ).otherwise(is_drop)
    is_king_in_centre = fen.squares("position").rlike(
        "|".join(f"^.{{{square}}}[Kk]" for square in _CENTRE_SQUARES)
    )
    is_third_check = F.least("white_needs", "black_needs") <= 0
    is_won = F.when(variant == THREE_CHECK, is_third_check).when(
        variant == KING_OF_THE_HILL, is_king_in_centre
    )
    reason = (
        F.when(
            ~variant.isin(CRAZYHOUSE, THREE_CHECK, KING_OF_THE_HILL), "other_variant"
        )
        .when(F.isnull("position") & (F.col("ply") == 0), "bad_start")
        .when(F.lag(is_won).over(game_window), "move_after_win")
        .when(F.isnull("position") | is_illegal_drop, "bad_move")
    )
    prior_error_count = F.count("reason").over(
        game_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    pockets = F.array_join(
        F.zip_with(F.lit(list(_POCKET_ORDER)), "pockets", F.repeat), ""
    )
    plain_position = F.replace("position", F.lit("~"))
    position = (
        F.when(
            variant == CRAZYHOUSE,
            F.regexp_replace(
                "position", F.lit("^[^ ]+"), F.format_string("$0[%s]", pockets)
            ),
        )
        .when(
            variant == THREE_CHECK,
            F.format_string("%s %d+%d", plain_position, "white_needs", "black_needs"),
        )
        .otherwise(plain_position)
    )
    truncated_df = (
        state_df.withColumn("reason", reason)
        .withColumn("faults", prior_error_count)
        .filter(F.col("faults") == 0)
    )
    position = F.when(F.isnull("reason"), position).alias("position")
    return truncated_df.select(
        *key_cols, "variant", "ply", "move", position, "result", "reason"
    )
