"""Vectorized chess rules: apply one move to each board in a batch. Squares are indexed from a1 = 0 to h8 = 63."""

from typing import NamedTuple

import numpy as np

# Each piece is a bit flag, so a single AND tests a square against a set of pieces. Black's flags are
# White's shifted left by six bits. Sides are encoded as White = 0, Black = 1.
PIECE_TYPES = PAWN, KNIGHT, BISHOP, ROOK, QUEEN, KING = 1, 2, 4, 8, 16, 32
ANY_PIECE, PROMOTED = 63, 1 << 12
KING_SIDE, QUEEN_SIDE, ORDINARY, DROP = range(4)
NONE = -1


class Boards(NamedTuple):
    squares: np.ndarray  # n x 64 piece flags
    side: np.ndarray  # side to move
    rights: (
        np.ndarray
    )  # castling rights: n x 2 x 2 rook squares, indexed by side and wing
    passed: np.ndarray  # en passant target square
    quiet: (
        np.ndarray
    )  # halfmove clock: plies replayed since the last capture or pawn move


class Moves(NamedTuple):
    """Parsed move notation, one move per board. `file` and `rank` disambiguate the origin square."""

    form: np.ndarray
    kind: np.ndarray
    file: np.ndarray
    rank: np.ndarray
    target: np.ndarray
    promotion: np.ndarray


def take(columns, rows):
    """Return a copy of the selected rows of a `Boards` or `Moves` batch."""
    return type(columns)(*(column.take(rows, axis=0) for column in columns))


def concatenate(parts):
    """Concatenate (rows, boards) pairs into a single pair."""
    rows, boards = zip(*parts)
    return np.concatenate(rows), Boards(*map(np.concatenate, zip(*boards)))


def piece(piece_type, side):
    return np.asarray(piece_type << 6 * side, np.uint16)


def to_bitboard(flags):
    """Pack each board's 64 flags into a 64-bit integer."""
    return np.packbits(flags, bitorder="little").view("<u8")


def _build_attack_tables():
    """Build empty-board lookup tables: the squares between each pair of squares, and the pieces that can make that move."""
    target, origin = np.indices((64, 64))
    file_delta = target % 8 - origin % 8
    rank_delta = target // 8 - origin // 8
    distance = np.maximum(abs(file_delta), abs(rank_delta))
    straight = (file_delta == 0) != (rank_delta == 0)
    diagonal = (abs(file_delta) == abs(rank_delta)) & (distance > 0)
    between = np.zeros((64, 64), np.uint64)
    for step in range(1, 7):
        is_between = (straight | diagonal) & (step < distance)
        square = origin + step * (np.sign(file_delta) + 8 * np.sign(rank_delta))
        between[is_between] |= np.uint64(1) << square[is_between].astype(np.uint64)
    non_pawns = KNIGHT * (abs(file_delta * rank_delta) == 2) | KING * (distance == 1)
    non_pawns |= (BISHOP | QUEEN) * diagonal | (ROOK | QUEEN) * straight
    reach = np.zeros((2, 2, 64, 64), np.uint16)
    for side, forward, pawn_rank in ((0, rank_delta, 1), (1, -rank_delta, 6)):
        is_push = (file_delta == 0) & (
            (forward == 1) | (forward == 2) & (origin // 8 == pawn_rank)
        )
        reach[0, side] = piece(non_pawns | PAWN * is_push, side)
        reach[1, side] = piece(
            non_pawns | PAWN * ((abs(file_delta) == 1) & (forward == 1)), side
        )
    return between, reach


BETWEEN, REACH = (
    _build_attack_tables()
)  # BETWEEN[square, square] and REACH[is_capture, side, target, origin]


def _find_attackers(squares, piece_mask, target):
    """Return the board index and square of each piece in `piece_mask` with a clear path to its board's target."""
    candidates = np.flatnonzero(squares & piece_mask != 0)
    row, origin = candidates >> 6, candidates & 63
    is_clear = BETWEEN[target[row], origin] & to_bitboard(squares != 0)[row] == 0
    return row[is_clear], origin[is_clear]


def _is_attacked(squares, side, square):
    row, _ = _find_attackers(squares, REACH[1, 1 - side, square], square)
    return np.bincount(row, minlength=len(side)) > 0


def king_square(squares, side):
    return (squares == piece(KING, side)[..., None]).argmax(axis=1)


def in_check(squares, side):
    return _is_attacked(squares, side, king_square(squares, side))


def _apply_ordinary_moves(boards, moves):
    """Search backward from each target square for pieces matching the move, and apply it once per candidate."""
    side = boards.side
    target = moves.target
    is_pawn = moves.kind == PAWN
    captured = boards.squares[np.arange(len(side)), target]
    is_en_passant = is_pawn & (target == boards.passed)
    is_valid = (moves.form == ORDINARY) & (
        captured & (piece(ANY_PIECE, side) | KING | KING << 6) == 0
    )
    is_valid &= (moves.promotion != 0) == (is_pawn & (target >> 3 == 7 - 7 * side))
    reach = REACH[((captured != 0) | is_en_passant).astype(int), side, target]
    row, origin = _find_attackers(
        boards.squares, reach & piece(moves.kind * is_valid, side)[:, None], target
    )
    file, rank = moves.file[row], moves.rank[row]
    matches_origin = ((file == NONE) | (file == origin & 7)) & (
        (rank == NONE) | (rank == origin >> 3)
    )
    row = row[matches_origin]
    origin = origin[matches_origin]

    squares, side, rights, _, halfmove_clock = take(boards, row)
    idx = np.arange(len(row))
    target = target[row]
    is_pawn = is_pawn[row]
    is_en_passant = is_en_passant[row]
    promoted = piece(moves.promotion[row], side)
    squares[idx, target] = np.where(promoted, promoted | PROMOTED, squares[idx, origin])
    squares[idx, origin] = 0
    squares[idx[is_en_passant], target[is_en_passant] ^ 8] = 0
    rights[(rights == origin[:, None, None]) | (rights == target[:, None, None])] = NONE
    is_king = moves.kind[row] == KING
    rights[idx[is_king], side[is_king]] = NONE
    ep_square = np.where(is_pawn & (abs(target - origin) == 16), target ^ 8, NONE)
    return row, Boards(
        squares,
        1 - side,
        rights,
        ep_square,
        np.where(is_pawn | (captured[row] != 0), 0, halfmove_clock + 1),
    )


def _castlings(boards, moves):
    """Apply castling moves. As in Chess960, king and rook end on the g and f files or the c and d files from any start."""
    squares, side, rights, _, halfmove_clock = boards
    idx, rank_start = np.arange(len(side)), 56 * side
    king_from = king_square(squares, side)
    rook_from = rights[idx, side, moves.form]
    king_to = rank_start + 6 - 4 * moves.form
    rook_to = rank_start + 5 - 2 * moves.form
    back_rank = rank_start[:, None] + np.arange(8)
    king_path = (back_rank - king_from[:, None]) * (back_rank - king_to[:, None]) <= 0
    rook_path = (back_rank - rook_from[:, None]) * (back_rank - rook_to[:, None]) <= 0
    path_row, file = np.nonzero(king_path)
    allowed = rook_from != NONE
    allowed[
        path_row[
            _is_attacked(squares[path_row], side[path_row], back_rank[path_row, file])
        ]
    ] = False
    squares[idx, king_from] = squares[idx, rook_from] = 0
    allowed &= ~((king_path | rook_path) & (squares[idx[:, None], back_rank] != 0)).any(
        axis=1
    )
    squares[idx, king_to], squares[idx, rook_to] = piece(KING, side), piece(ROOK, side)
    rights[idx, side] = NONE
    row = idx[allowed]
    return row, take(
        Boards(squares, 1 - side, rights, np.full_like(side, NONE), halfmove_clock + 1),
        row,
    )


def _apply_drops(boards, moves):
    """Drop a piece on an empty square. Pawns cannot be dropped on the first or last rank."""
    is_empty = boards.squares[np.arange(len(boards.side)), moves.target] == 0
    row = np.flatnonzero(
        is_empty & ((moves.kind != PAWN) | (moves.target // 8 % 7 != 0))
    )
    squares, side, rights, _, halfmove_clock = take(boards, row)
    squares[np.arange(len(row)), moves.target[row]] = piece(moves.kind[row], side)
    return row, Boards(
        squares, 1 - side, rights, np.full_like(side, NONE), halfmove_clock + 1
    )


def play(boards, moves):
    """Return the board index and resulting position for every legal interpretation of each board's move."""
    parts = [_apply_ordinary_moves(boards, moves)]
    for apply_moves, mask in (
        (_castlings, moves.form < ORDINARY),
        (_apply_drops, moves.form == DROP),
    ):
        if len(selected := np.flatnonzero(mask)):
            row, next_boards = apply_moves(
                take(boards, selected), take(moves, selected)
            )
            parts.append((selected[row], next_boards))
    row, next_boards = concatenate(parts) if len(parts) > 1 else parts[0]
    legal = np.flatnonzero(~in_check(next_boards.squares, 1 - next_boards.side))
    return (
        (row, next_boards)
        if len(legal) == len(row)
        else (row[legal], take(next_boards, legal))
    )


def find_legal_en_passant(boards):
    """Return the indices of the boards that have a legal en passant capture."""
    row = np.flatnonzero(boards.passed != NONE)
    capture = Moves(
        *np.broadcast_arrays(ORDINARY, PAWN, NONE, NONE, boards.passed[row], 0)
    )
    return row[play(take(boards, row), capture)[0]]


def legal_moves(boards, piece_type):
    """Generate all legal moves for one piece type, in the same format as `play`."""
    own_piece = piece(piece_type, boards.side)
    row, origin = np.nonzero(boards.squares & own_piece[:, None] != 0)
    reach_by_origin = (REACH[0] | REACH[1]).transpose(0, 2, 1).copy()
    piece_idx, target = np.nonzero(
        reach_by_origin[boards.side[row], origin] & own_piece[row, None] != 0
    )
    row, origin = row[piece_idx], origin[piece_idx]
    candidates = [(row, ORDINARY, piece_type, origin & 7, origin >> 3, target, 0)]
    if piece_type == PAWN:
        promotes = target // 8 % 7 == 0
        base_move = (
            row[promotes],
            ORDINARY,
            piece_type,
            origin[promotes] & 7,
            origin[promotes] >> 3,
            target[promotes],
        )
        candidates += [
            (*base_move, promotion) for promotion in (KNIGHT, BISHOP, ROOK, QUEEN)
        ]
    if piece_type == KING:
        row, wing = np.nonzero(
            boards.rights[np.arange(len(own_piece)), boards.side] != NONE
        )
        candidates.append((row, wing, piece_type, NONE, NONE, 0, 0))
    row, *moves = np.hstack([np.broadcast_arrays(*columns) for columns in candidates])
    legal, next_boards = play(take(boards, row), Moves(*moves))
    return row[legal], next_boards
