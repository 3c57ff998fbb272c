"""HalfKP features, the evaluator's sparse input: each side's king square paired with every non-king piece.

    feature = king square * 640 + (piece type * 2 + is enemy) * 64 + square from that side's perspective

Piece types are pawn 0, knight 1, bishop 2, rook 3 and queen 4. Black's perspective flips the board
vertically, but its king square is not flipped. Stored weights depend on this encoding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_PIECE_SQUARES = 640

_PIECE_PLANES = "PpNnBbRrQq"
_BLACK_PERSPECTIVE_MASK = (
    64 | 56
)  # XOR with this swaps the piece colour and flips the rank


def piece_squares(squares: Column | str) -> Column:
    """Encode non-king pieces as indices below 640, from White's perspective, in square order; null for no board."""

    def encode_piece(piece: Column, square: Column) -> Column:
        plane = F.position(piece, F.lit(_PIECE_PLANES)) - 1
        return F.when(piece.isin("1", "K", "k"), -1).otherwise(plane * 64 + square)

    return F.array_remove(
        F.transform(F.split(F.nullif(squares, F.lit("")), ""), encode_piece), -1
    )


def king_square(squares: Column | str, white: bool) -> Column:
    """Return a side's king square: the highest if it has several kings, -1 if it has none."""
    return 63 - F.octet_length(F.substring_index(squares, "K" if white else "k", -1))


def features(pieces: Column | str, king: Column, white: bool) -> Column:
    """Compute a side's feature indices from `piece_squares` and its `king_square`; empty if it has no king."""
    perspective_mask = 0 if white else _BLACK_PERSPECTIVE_MASK
    feature_indices = F.transform(
        pieces,
        lambda piece_square: king * NUM_PIECE_SQUARES
        + piece_square.bitwiseXOR(perspective_mask),
    )
    return F.when(king >= 0, feature_indices).otherwise(F.slice(pieces, 1, 0))
