"""A slow, simple reference implementation of PGN/FEN parsing and the rules of chess, used as a test oracle.

It shares no code or algorithms with the library: text is parsed character by character, and moves are
generated by scanning every direction for every piece.
"""

import re
from dataclasses import dataclass, replace

START = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"
WHITESPACE = " \t\r\n"
RESULTS = ("1-0", "0-1", "1/2-1/2", "*")
FILES = "abcdefgh"
ROOK_DIRECTIONS = [(1, 0), (-1, 0), (0, 1), (0, -1)]
BISHOP_DIRECTIONS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
KNIGHT_OFFSETS = [
    (dx, dy) for dx in (-2, -1, 1, 2) for dy in (-2, -1, 1, 2) if abs(dx) != abs(dy)
]
PIECE_DIRECTIONS = {
    "n": KNIGHT_OFFSETS,
    "b": BISHOP_DIRECTIONS,
    "r": ROOK_DIRECTIONS,
    "q": ROOK_DIRECTIONS + BISHOP_DIRECTIONS,
    "k": ROOK_DIRECTIONS + BISHOP_DIRECTIONS,
}


def words(text):
    return [token for token in re.split(f"[{WHITESPACE}]+", text) if token]


def split_pgn(pgn):
    """Split a PGN into its header tags and movetext."""
    lines, tags = pgn.split("\n"), {}
    while lines and (not lines[0].strip(WHITESPACE) or lines[0].startswith("[")):
        line = lines.pop(0).rstrip(WHITESPACE)
        if match := re.fullmatch(r'\[([A-Za-z0-9_]+)[ \t\r]+"(.*)"\]', line):
            tags[match[1]] = match[2]
    return tags, "\n".join(lines)


def parse_main_line(pgn):
    """Return the main-line moves of a game and its last result token, or None for the result if there is none."""
    uncommented_chars, comment_terminator = [], None
    for char in split_pgn(pgn)[1]:
        if comment_terminator:
            comment_terminator = (
                None if char == comment_terminator else comment_terminator
            )
        elif char in "{;":
            comment_terminator = "}" if char == "{" else "\n"
            uncommented_chars.append(" ")
        else:
            uncommented_chars.append(char)
    main_line_chars, depth = [], 0
    for char in uncommented_chars:
        if char in "()":
            depth = depth + 1 if char == "(" else max(depth - 1, 0)
            main_line_chars.append(" ")
        elif depth == 0:
            main_line_chars.append(char)
    tokens = [
        re.sub(r"^[0-9]+\.+", "", token)
        for token in words(re.sub(r"\$[0-9]*|[!?]", " ", "".join(main_line_chars)))
    ]
    result_tokens = [token for token in tokens if token in RESULTS]
    return [token for token in tokens if token and token not in RESULTS], (
        result_tokens[-1] if result_tokens else None
    )


def outcome(pgn):
    result_tag = split_pgn(pgn)[0].get("Result", "*")
    return {"1-0": 1, "0-1": -1}.get(
        parse_main_line(pgn)[1] if result_tag == "*" else result_tag, 0
    )


def parse_pieces(fen):
    """Parse a FEN into {(file, rank): piece letter}, or return None if it is malformed."""
    fields = words(fen or "")
    field_patterns = [
        ".*",
        "[wb]",
        "-|[KQA-H]{0,2}[kqa-h]{0,2}",
        "-|[a-h][1-8]",
        "[0-9]+",
        "[0-9]+",
    ]
    if not 1 <= len(fields) <= 6 or not all(map(re.fullmatch, field_patterns, fields)):
        return None
    ranks, pieces = fields[0].split("/"), {}
    for rank, text in enumerate(reversed(ranks)):
        if not re.fullmatch("([pnbrqkPNBRQK]~?|[1-8])+", text) or re.search(
            "[1-8]{2}", text
        ):
            return None
        file = 0
        for char in text.replace("~", ""):
            if char.isalpha():
                pieces[file, rank] = char
            file += 1 if char.isalpha() else int(char)
        if file != 8:
            return None
    return pieces if len(ranks) == 8 else None


def features(fen):
    """Return the feature indices from White's and Black's perspectives, or (None, None) for a malformed FEN."""
    pieces = parse_pieces(fen)
    if pieces is None:
        return None, None
    squares = sorted((rank * 8 + file, piece) for (file, rank), piece in pieces.items())
    feature_lists = []
    for king_piece, flip_mask in (("K", 0), ("k", 56)):
        king_squares = [square for square, piece in squares if piece == king_piece]
        indices = []
        for square, piece in squares:
            if king_squares and piece not in "Kk":
                is_enemy = piece.isupper() != king_piece.isupper()
                indices.append(
                    max(king_squares) * 640
                    + ("pnbrq".index(piece.lower()) * 2 + is_enemy) * 64
                    + (square ^ flip_mask)
                )
        feature_lists.append(indices)
    return tuple(feature_lists)


def name(square):
    return FILES[square[0]] + str(square[1] + 1)


def attacked_squares(pieces, square):
    """Yield the squares attacked by the piece on `square`."""
    (file, rank), piece = square, pieces[square]
    directions = PIECE_DIRECTIONS.get(piece.lower()) or [
        (dx, 1 if piece == "P" else -1) for dx in (-1, 1)
    ]
    for dx, dy in directions:
        for distance in range(1, 8 if piece in "BRQbrq" else 2):
            target = (file + dx * distance, rank + dy * distance)
            if not (0 <= target[0] < 8 and 0 <= target[1] < 8):
                break
            yield target
            if target in pieces:
                break


def is_attacked(pieces, square, by_white):
    return any(
        square in attacked_squares(pieces, origin)
        for origin, piece in pieces.items()
        if piece.isupper() == by_white
    )


def find_king(pieces, is_white):
    return next(
        square
        for square, piece in pieces.items()
        if piece == ("K" if is_white else "k")
    )


@dataclass
class Board:
    pieces: dict
    white: bool
    rooks: frozenset
    passed: tuple | None
    clock: int
    number: int

    @classmethod
    def read(cls, fen):
        fields = words(fen)
        _, side, castling, en_passant, halfmove_clock, fullmove_number = (
            fields + ["", "w", "-", "-", "0", "1"][len(fields) :]
        )
        pieces, castling_rooks = parse_pieces(fen), set()
        for is_white, rank, to_case in ((True, 0, str.upper), (False, 7, str.lower)):
            king = find_king(pieces, is_white)
            for castling_side, files in (
                ("k", range(7, king[0], -1)),
                ("q", range(king[0])),
            ):
                files = [
                    f
                    for f in files
                    if pieces.get((f, rank)) == to_case("r") and king[1] == rank
                ]
                files = [
                    f
                    for f in files
                    if to_case(castling_side) in castling
                    or to_case(FILES[f]) in castling
                ]
                castling_rooks.update((file, rank) for file in files[:1])
        en_passant = (
            None
            if en_passant == "-"
            else (FILES.index(en_passant[0]), int(en_passant[1]) - 1)
        )
        return cls(
            pieces,
            side == "w",
            frozenset(castling_rooks),
            en_passant,
            int(halfmove_clock),
            max(int(fullmove_number), 1),
        )

    def in_check(self):
        return is_attacked(
            self.pieces, find_king(self.pieces, self.white), not self.white
        )

    def _after(self, vacated, placed, resets_clock=False, en_passant=None):
        pieces = {
            square: piece
            for square, piece in self.pieces.items()
            if square not in vacated
        } | placed
        castling_rooks = self.rooks - set(vacated) - set(placed)
        if any(self.pieces[square] in "Kk" for square in vacated):
            castling_rooks = frozenset(
                rook for rook in castling_rooks if rook[1] != (0 if self.white else 7)
            )
        halfmove_clock = 0 if resets_clock else self.clock + 1
        fullmove_number = self.number + (not self.white)
        return Board(
            pieces,
            not self.white,
            castling_rooks,
            en_passant,
            halfmove_clock,
            fullmove_number,
        )

    def _pawn_moves(self, square):
        (file, rank), forward = square, 1 if self.white else -1
        if 0 <= rank + forward < 8 and (file, rank + forward) not in self.pieces:
            yield (file, rank + forward), [], None
            if (
                rank == (1 if self.white else 6)
                and (file, rank + 2 * forward) not in self.pieces
            ):
                yield (file, rank + 2 * forward), [], (file, rank + forward)
        for target in attacked_squares(self.pieces, square):
            has_adjacent_enemy_pawn = self.pieces.get((target[0], rank)) == (
                "p" if self.white else "P"
            )
            if target in self.pieces:
                yield target, [], None
            elif (
                target == self.passed
                and rank == (4 if self.white else 3)
                and has_adjacent_enemy_pawn
            ):
                yield target, [(target[0], rank)], None

    def _castlings(self):
        king = find_king(self.pieces, self.white)
        for rook in self.rooks:
            if rook[1] != (0 if self.white else 7):
                continue
            move, king_file, rook_file = (
                ("O-O", 6, 5) if rook[0] > king[0] else ("O-O-O", 2, 3)
            )
            king_path = [
                (f, king[1])
                for f in range(min(king[0], king_file), max(king[0], king_file) + 1)
            ]
            rook_path = [
                (f, king[1])
                for f in range(min(rook[0], rook_file), max(rook[0], rook_file) + 1)
            ]
            is_blocked = any(
                square in self.pieces and square not in (king, rook)
                for square in king_path + rook_path
            )
            if not is_blocked and not any(
                is_attacked(self.pieces, square, not self.white) for square in king_path
            ):
                placed = {
                    (king_file, king[1]): self.pieces[king],
                    (rook_file, king[1]): self.pieces[rook],
                }
                yield move, self._after([king, rook], placed)

    def moves(self, move_regex=".*"):
        """Map each legal move matching `move_regex`, in long notation (Ng1f3, Pe7e8Q, O-O), to the resulting board."""
        pseudo_legal = {
            move: next_board
            for move, next_board in self._castlings()
            if re.fullmatch(move_regex, move)
        }
        pattern = re.compile(move_regex)
        for square, piece in self.pieces.items():
            if piece.isupper() != self.white:
                continue
            is_pawn = piece in "Pp"
            candidates = (
                self._pawn_moves(square)
                if is_pawn
                else (
                    (target, [], None)
                    for target in attacked_squares(self.pieces, square)
                )
            )
            for target, extra_vacated, en_passant in candidates:
                captured = self.pieces.get(target)
                if captured and (captured.isupper() == self.white or captured in "Kk"):
                    continue
                for promotion in (
                    "NBRQ"
                    if is_pawn and target[1] == (7 if self.white else 0)
                    else [""]
                ):
                    move = piece.upper() + name(square) + name(target) + promotion
                    if pattern.fullmatch(move):
                        placed = {
                            target: (promotion if self.white else promotion.lower())
                            or piece
                        }
                        pseudo_legal[move] = self._after(
                            [square, *extra_vacated],
                            placed,
                            is_pawn or bool(captured),
                            en_passant,
                        )
        return {
            move: next_board
            for move, next_board in pseudo_legal.items()
            if not replace(next_board, white=self.white).in_check()
        }

    def play(self, san):
        """Return the board after a SAN move, or None if it does not match exactly one legal move."""
        san = san.rstrip("+#")
        if san in ("O-O", "O-O-O", "0-0", "0-0-0"):
            move_regex = san.replace("0", "O")
        elif match := re.fullmatch(
            "([NBRQK]?)([a-h]?)([1-8]?)x?([a-h][1-8])(?:=?([NBRQ]))?", san
        ):
            piece, file, rank, target, promotion = match.groups("")
            move_regex = (
                (piece or "P")
                + (file or ("." if piece else target[0]))
                + (rank or ".")
                + target
                + promotion
            )
        else:
            return None
        next_boards = list(self.moves(move_regex).values())
        return next_boards[0] if len(next_boards) == 1 else None

    def position(self):
        ranks = [
            "".join(self.pieces.get((file, rank), ".") for file in range(8))
            for rank in range(7, -1, -1)
        ]
        castling = ""
        for file, rank in sorted(self.rooks, key=lambda rook: (rook[1], -rook[0])):
            is_kingside = file > find_king(self.pieces, rank == 0)[0]
            outer_files = range(file + 1, 8) if is_kingside else range(file)
            has_outer_rook = any(
                self.pieces.get((f, rank)) == self.pieces[file, rank]
                for f in outer_files
            )
            letter = FILES[file] if has_outer_rook else "k" if is_kingside else "q"
            castling += letter.upper() if rank == 0 else letter
        has_en_passant = self.passed and self.passed not in self.pieces
        has_en_passant = has_en_passant and self.moves(
            f"P[^{FILES[self.passed[0]]}].{name(self.passed)}"
        )
        placement = re.sub(r"\.+", lambda match: str(len(match[0])), "/".join(ranks))
        return " ".join(
            [
                placement,
                "w" if self.white else "b",
                castling or "-",
                name(self.passed) if has_en_passant else "-",
            ]
        )

    def fen(self):
        return f"{self.position()} {self.clock} {self.number}"

    def ending(self):
        return (
            "open" if self.moves() else "checkmate" if self.in_check() else "stalemate"
        )


def reject_reason(pgn):
    tags = split_pgn(pgn)[0]
    piece_letters = list((parse_pieces(tags.get("FEN", START)) or {}).values())
    if not pgn.strip(WHITESPACE):
        return "blank_pgn"
    if tags.get("Variant", "standard").lower() not in (
        "standard",
        "chess960",
        "from position",
    ):
        return "variant"
    return (
        None
        if piece_letters.count("K") == piece_letters.count("k") == 1
        else "bad_start"
    )


def replay(pgn):
    """Replay a game and return its boards, stopping at the first invalid move."""
    if reject_reason(pgn):
        return []
    boards = [Board.read(split_pgn(pgn)[0].get("FEN", START))]
    for san in parse_main_line(pgn)[0]:
        if (board := boards[-1].play(san)) is None:
            break
        boards.append(board)
    return boards


def _apply_drop(board, san, pockets):
    match = re.fullmatch("([PNBRQ]?)@([a-h])([1-8])[+#]*", san)
    if not match:
        return None
    piece = match[1] or "P"
    square = (FILES.index(match[2]), int(match[3]) - 1)
    piece = piece if board.white else piece.lower()
    if (
        piece not in pockets
        or square in board.pieces
        or piece in "Pp"
        and square[1] in (0, 7)
    ):
        return None
    pockets.remove(piece)
    next_board = replace(board, pieces=board.pieces | {square: piece}, passed=None)
    return None if next_board.in_check() else replace(next_board, white=not board.white)


def _format_crazyhouse_position(board, pockets, promoted):
    squares = iter(sorted(board.pieces, key=lambda square: (-square[1], square[0])))
    placement, other_fields = board.position().split(" ", 1)
    marked_placement = re.sub(
        "[A-Za-z]",
        lambda match: match[0] + "~" * (next(squares) in promoted),
        placement,
    )
    return f"{marked_placement}[{''.join(sorted(pockets, key='QRBNPqrbnp'.index))}] {other_fields}"


def parse_variant_fen(fen):
    """Parse a variant FEN into (board, pockets, promoted squares, remaining checks), or return None if unplayable."""
    pockets_match = re.search(r"\[([QRBNPqrbnp]*)\]|$", fen)
    checks_match = re.search(r" ([0-3])\+([0-3])|$", fen)
    standard_fen = fen.replace(pockets_match[0], "").replace(checks_match[0], "")
    if reject_reason(f'[FEN "{standard_fen}"]\n'):
        return None
    board = Board.read(standard_fen)
    square_tokens = zip(
        sorted(board.pieces, key=lambda square: (-square[1], square[0])),
        re.findall("[A-Za-z]~?", words(standard_fen)[0]),
    )
    promoted = {square for square, token in square_tokens if "~" in token}
    return (
        board,
        list(pockets_match[1] or ""),
        promoted,
        {True: int(checks_match[1] or 3), False: int(checks_match[2] or 3)},
    )


def variant_positions(variant, initial_state, moves):
    """The positions of a Crazyhouse, Three-check or King of the Hill game, each with whether it has been won."""
    board, pockets, promoted, remaining_checks = initial_state
    for san in [*moves, ""]:
        king_in_center = any(
            board.pieces.get((file, rank)) in ("K", "k")
            for file in (3, 4)
            for rank in (3, 4)
        )
        is_won = {
            "Three-check": 0 in remaining_checks.values(),
            "King of the Hill": king_in_center,
        }.get(variant)
        if variant == "Crazyhouse":
            yield _format_crazyhouse_position(board, pockets, promoted), is_won
        else:
            yield board.position() + (
                f" {remaining_checks[True]}+{remaining_checks[False]}"
                if variant == "Three-check"
                else ""
            ), is_won
        next_board = (
            board.play(san)
            or variant == "Crazyhouse"
            and _apply_drop(board, san, pockets)
        )
        if is_won or not next_board:
            return
        destinations = [
            square
            for square, piece in next_board.pieces.items()
            if board.pieces.get(square) != piece
        ]
        removed_pieces = {
            square: piece
            for square, piece in board.pieces.items()
            if next_board.pieces.get(square) != piece
        }
        new_promoted_squares = []
        for square, piece in removed_pieces.items():
            if piece.isupper() != board.white:
                pockets.append(
                    ("P" if board.white else "p")
                    if square in promoted
                    else piece.swapcase()
                )
            elif (
                square in promoted
                or piece in "Pp"
                and next_board.pieces[destinations[0]] != piece
            ):
                new_promoted_squares = destinations
        promoted = promoted - removed_pieces.keys() | set(new_promoted_squares)
        remaining_checks[board.white] -= next_board.in_check()
        board = next_board
