"""Column expressions for boards in Forsyth-Edwards Notation (FEN).

A FEN has six fields: placement, side to move, castling rights, en-passant square, halfmove clock and
move number. A *position* is the first four fields, and is the grouping key for all statistics.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.text import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    count_char,
)

START_POSITION = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -"
START_FEN = f"{START_POSITION} 0 1"

# The regex for each field, and the defaults for missing trailing fields.
_PLACEMENT_PATTERN = "(?:[1-8]?(?:[pnbrqkPNBRQK]+~?|/))++[1-8]?"
_TRAILING_FIELD_PATTERNS = (
    "[wb]",
    "-|[KQA-H]{1,2}[kqa-h]{0,2}|[kqa-h]{1,2}",
    "-|[a-h][1-8]",
    "[0-9]++",
    "[0-9]++",
)
_FIELD_DEFAULTS = (None, "w", "-", "-", "0", "1")


def fields(fen: Column | str) -> Column:
    return F.regexp_extract_all(fen, F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def get_field(fen_fields: Column | str, index: int) -> Column:
    """Return the field at a zero-based index of a `fields` array, or its default if missing."""
    return F.coalesce(F.get(fen_fields, index), F.lit(_FIELD_DEFAULTS[index]))


def extract_placement(fen: Column | str) -> Column:
    return F.regexp_extract(fen, f"{NON_WHITESPACE_PATTERN}+", 0)


def position_from_fields(fen_fields: Column | str) -> Column:
    """Build the position from a `fields` array: the FEN without its two counters."""
    return F.concat_ws(" ", *(get_field(fen_fields, index) for index in range(4)))


def side_to_move_sign(position: Column | str) -> Column:
    """Return 1 if White is to move in a replayed position, else -1, to convert White's score to the mover's."""
    return F.when(F.contains(position, F.lit(" w ")), 1).otherwise(-1)


def squares(fen: Column | str) -> Column:
    """Expand the board to 64 characters in the order a1, b1, ..., h8, with `1` for an empty square.

    Returns an empty string unless the input is a well-formed FEN with one to six fields. Only syntax is
    validated, so empty and kingless boards are accepted.
    """
    trailing_pattern = ""
    for field_pattern in reversed(_TRAILING_FIELD_PATTERNS):
        trailing_pattern = (
            f"(?:{WHITESPACE_PATTERN}+(?:{field_pattern}){trailing_pattern})?"
        )
    is_well_formed = F.rlike(
        fen,
        F.lit(
            rf"\A{WHITESPACE_PATTERN}*+{_PLACEMENT_PATTERN}{trailing_pattern}{WHITESPACE_PATTERN}*+\z"
        ),
    )

    expanded = F.replace(extract_placement(fen), F.lit("~"))
    for run_length in range(2, 9):
        expanded = F.replace(expanded, F.lit(str(run_length)), F.lit("1" * run_length))
    ranks_pattern = "/".join(["([^/]{8})"] * 8)
    reversed_ranks = F.regexp_replace(
        expanded, rf"\A(?:{ranks_pattern}\z|.*)", "$8$7$6$5$4$3$2$1"
    )
    return F.when(is_well_formed, reversed_ranks).otherwise("")


def is_valid(fen: Column | str) -> Column:
    """Return whether the string is a well-formed FEN; never null."""
    return squares(fen) != ""


def piece_count(fen: Column | str) -> Column:
    """Count the pieces of both colours, including kings and pawns."""
    return F.length(F.translate(extract_placement(fen), "12345678/~", ""))


def men(placement: Column | str, white: bool) -> Column:
    """Return one side's material in a placement field as uppercase letters from king to pawn, such as KRRPP."""
    return F.concat(
        *(
            F.repeat(
                F.lit(piece_type),
                count_char(placement, piece_type if white else piece_type.lower()),
            )
            for piece_type in "KQRBNP"
        )
    )
