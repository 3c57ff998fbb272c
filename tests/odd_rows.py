"""Edge-case rows to add to the landing tables. All names, games and malformed strings are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta

from tests.plain_chess import START

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
KNIGHT_REPETITION_MOVES = "Nf3 Nf6 Ng1 Ng8 "


def game(moves, **tags):
    tags = {"White": "Ann", "Black": "Bob", "Result": "1-0"} | tags
    return (
        "".join(
            f'[{name} "{value}"]\n' for name, value in tags.items() if value is not None
        )
        + "\n"
        + moves
    )


def make_game_ending_at(end_time, end_date="2025.03.10", **tags):
    return game("1. d4 d5", EndDate=end_date, EndTime=end_time, **tags)


GAMES = {
    "mate": game(
        "1. e4 e5 2. Bc4 Nc6 3. Qh5 Nf6 4. Qxf7# 1-0", WhiteElo=2801, BlackElo=2700
    ),
    "wrong-label": game(
        "1. f3 {[%clk 0:02:59.9]} 1... e5 2. g4 $4 (2. e4 Nf6) 2... Qh4# 0-1",
        WhiteElo="?",
    ),
    "stalemate": game("1. Qf7", FEN="7k/8/8/5Q2/8/8/8/K7 w", Result="1/2-1/2"),
    "in-passing": game(
        "1. e4 a6 2. e5 d5 3. exd6 Nf6 4. dxc7 e6 5. cxb8=N Rxb8 0-1", Result="*"
    ),
    "pinned-knight": game(
        "1.Nf3 Nc6 2.e4 e5 3.Nc3 d6 4.Bb5 Ne7 1-0",
        Result=None,
        WhiteElo=999999999,
        BlackElo=0,
    ),
    "pinned-in-passing": game(
        "1... c5 2. bxc6", FEN="8/2p5/8/KP5r/8/8/8/7k b - - 7 30"
    ),
    "shuffled": game(
        "1. O-O 0-0-0+",
        Variant="chess960",
        FEN="1r2k1r1/pppppppp/8/8/8/8/PPPPPPPP/1R2K1R1 w GBgb - 0 1",
    ),
    "inner-rook": game(
        "1. Rh1 Kd8 2. Rh2 Ke8 3. O-O", FEN="4k3/8/8/8/8/8/7R/4K1R1 w Kq - 012 0"
    ),
    "long-counters": game(
        "1... Kd8 2. Kd1 Ke8 3. e4",
        FEN=f"4k3/8/8/8/8/8/4P3/4K3 b - - 0012{'9' * 37}8 {'9' * 40}",
    ),
    "padded-counters": game(
        "1. Kd1 Kd8", FEN=f"4k3/8/8/8/8/8/4P3/4K3 w - - {'9' * 15} {'0' * 40}"
    ),
    "false-rights": game("1. O-O", FEN="  r~3k3/8/8/3pP3/8/8/8/4K3\tw KQkq d6 "),
    "false-passing": game("1. exd6", FEN="4k3/8/8/4P3/8/8/8/4K3 w - d6 0 1"),
    "ambiguous": game("1. d4 d5 2. Nf3 Nf6 3. Nd2 e6", White=" ANN\t", Black="ann"),
    "illegal": game("1. e4 e5 2. Ke3 Nc6", White="?", Black=""),
    "no-promotion": game("1. a8", FEN="4k3/P7/8/8/8/8/8/4K3"),
    "no-moves": game("", Result=""),
    "no-header": "1. e4 e5 0-1 2. Nf3 * 1-0",
    "two-kings": game("1. Kd1", FEN="4k3/8/8/8/8/8/8/K3K3 w - - 0 1"),
    "empty-start": game("1. e4", FEN=""),
    "empty-variant": game("1. e4", Variant=""),
    "drop-in-chess": game("1. e4 d5 2. exd5 Qxd5 3. P@e4"),
    "empty-pocket": game("e4 d5 exd5 c5 dxc6 P@e4 cxb7", Variant="Crazyhouse"),
    "pockets": game(
        "e4 d5 exd5 c5 dxc6 e5 cxb7 Nf6 bxa8=Q Bb7 P@d7+ Qxd7 R@c8+ Bxc8 Qb7 Bxb7",
        Variant="Crazyhouse",
    ),
    "unknown-variant": game("1. e4", Variant="Bughouse", FEN="broken"),
    "empty": "",
    "blank": " \r\n\t",
    "": game("1. c4"),
    "noisy": game(
        '1. e4!? ) {a ; (b} e5 ; {c\n 2. Nf3$1 (2. d4 {)} (2. c4) d5)Nc6 3.Bb5?? {"\\" ♞} ( a6 1-0'
    ),
    "unclosed": game("1. e4 { never closed e5 1-0", Result="*"),
    "odd-header": '\r\n[White "A"]\r\n[White  "Zoë \\"Z\\" ]"] \r\n\n[bad]\n[white "x"]\n[Black"y"]\n [Black "z"]\ne4',
    "lost-tempo": game("1. e3 e6 2. e4 e5 3. Qh5 Ke7 4. Qxe5#"),
    "from-a-known-position": game(
        "2. Na3 Na6", FEN="rnbqkbnr/pppp1ppp/8/4p3/4P3/8/PPPP1PPP/RNBQKBNR w KQkq - 0 2"
    ),
    "back-to-the-start": game(
        "1... Ng8 2. h4",
        FEN="rnbqkb1r/pppppppp/5n2/8/8/8/PPPPPPPP/RNBQKBNR b KQkq - 0 1",
    ),
    "cycle": game("1. h3 h6 " + KNIGHT_REPETITION_MOVES * 13, Result="1/2-1/2"),
    "through-the-start": game(KNIGHT_REPETITION_MOVES * 2 + "a4 a5"),
    "sitting-1": make_game_ending_at("10:00:00"),
    "sitting-2": make_game_ending_at("11:00:00", Result="0-1"),
    "sitting-3": make_game_ending_at("11:30:01", Black="ANN"),
    "leap-day": make_game_ending_at("10:00:00", "2025.02.29"),
    "short-date": make_game_ending_at("10:00:00", "2025.3.10"),
    "hour-24": make_game_ending_at("24:00:00"),
    "second-60": make_game_ending_at("23:59:60"),
}

POSITIONS = [
    START,
    "8/8/8/8/8/8/8/8",
    "4k3/8/8/8/8/8/4P3/4K3 b - -",
    "8/8/8/8/8/8/4P3/4K3 w - -",
    "8/8/8/4k3/8/8/8/4K3 w - -",
    "k6k/8/8/8/8/8/4Q~3/K~3K3 w",
    "\t4k3/8/8/8/8/8/4P3/4K3\r\n w  HAb e3 007 0\n",
    "8/8/8/8/8/8/8 w - -",
    "8/8/8/8/8/8/8/8/ w",
    "44/8/8/8/8/8/8/8 w - -",
    "7/8/8/8/8/8/8/8 w - -",
    "9/8/8/8/8/8/8/7 w - -",
    "x7/8/8/8/8/8/8/8 w - -",
    "4~p3/8/8/8/8/8/8/8",
    "p~~7/8/8/8/8/8/8/8",
    "8/8/8/8/8/8/8/8 W - -",
    "8/8/8/8/8/8/8/8 w kK -",
    "8/8/8/8/8/8/8/8 w KQA -",
    "8/8/8/8/8/8/8/8 w - e9",
    "8/8/8/8/8/8/8/8 w - - -1 1",
    "8/8/8/8/8/8/8/8 w - - 0 1 x",
    "8/8/8/8/8/8/8/8\u00a0w",
    "8/8/8/8/8/8/8/8\fw",
    '"quoted", \\',
    "",
    " ",
    None,
]


def _make_archive_payload(*games):
    return json.dumps({"games": games})


def _make_rated_game(uuid, pgn, **overrides):
    return {
        "uuid": uuid,
        "pgn": pgn,
        "rated": True,
        "end_time": int(NOON.timestamp()),
    } | overrides


_PAYLOADS = [
    _make_archive_payload(
        *(_make_rated_game(uuid, pgn) for uuid, pgn in GAMES.items())
    ),
    _make_archive_payload(
        _make_rated_game("mate", GAMES["mate"] + " "),
        _make_rated_game("new", ' "a",\\"\r\n\r♞\n\n '),
        _make_rated_game("#, \n", "\\"),
    ),
    _make_archive_payload(
        5,
        None,
        "x",
        [_make_rated_game("nested", "1. e4")],
        {},
        _make_rated_game("among-junk", "1. e4"),
    ),
    _make_archive_payload(
        _make_rated_game("a", "1. e4", rated="true"),
        _make_rated_game("b", "1. e4", rated=1),
        _make_rated_game(7, "1. e4"),
        _make_rated_game("c", {}),
    ),
    _make_archive_payload(
        *(
            _make_rated_game("d", "1. e4", end_time=end_time)
            for end_time in (1.5, 2e9, "1", None, 10**20, -1)
        )
    ),
    _make_archive_payload(
        *(
            _make_rated_game("e", "1. e4", end_time=int(NOON.timestamp()) - age_seconds)
            for age_seconds in (86_399, 86_400)
        )
    ),
    _make_archive_payload({"UUID": "f", "pgn": "1. e4", "rated": True}),
    _make_archive_payload(),
    '{"games": [1, {"uuid": "h", "pgn": "1. e4", "rated": true}, {"url": "x", "url": "y"}]}',
    '{"games": [{"uuid": "i", "pgn": "1. e4", "rated": true}, {"uuid": {"k": 1, "k": 2}}]}',
    '{"games": [{"uuid": "j", "pgn": "1. e4", "rated": true}]}],"x":[1',
    _make_archive_payload(_make_rated_game("cut-off", "1. e4"))[:-1],
    _make_archive_payload(_make_rated_game("trailed", "1. e4")) + " x",
    _make_archive_payload(_make_rated_game("twice", "1. e4")) * 2,
    f"[{_make_archive_payload(_make_rated_game('wrapped', '1. e4'))}]",
    '{"games": {"uuid": "g"}}',
    '{"games": null}',
    "{'games': []}",
    "null",
    "",
    None,
]

_CSV_CONTENTS = [
    '\ufeffresult,"position",note,total\r\n\r\n'
    f' +.5e0 ,"{START}","a,""b", -3 \r\n1e999,,x,1.0,surplus\n0x1,"open, quote\n',
    f"total,result\n99999999999999999999,NaN\n7\n \n,\n{START}",
    "Position,result\nx,1d\n",
    "position,result",
    "\n\n",
    "",
    None,
]

_FIRST_ID = 10**9
_LABELS = (0.3, -1.0, None, float("nan"), float("inf"))
_LABELLED_ROWS = [
    (position, total, result)
    for position in POSITIONS
    for total, result in zip((11, None, 0, 5, 5), _LABELS)
]


def _with_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, _FIRST_ID)]


# Extra rows keyed by table name. Values follow the column order of each table's schema.
EDGE_CASE_ROWS = {
    "title_lists": _with_row_ids(
        [
            ("WCM", NOON + timedelta(days=999), '{"players": ["early"]}'),
            (
                "WCM",
                NOON + timedelta(days=999),
                '{"players": [" ANN ", "bob", "bob", "", null, 7, ["x"]]}',
            ),
            ("WCM", NOON + timedelta(days=999), '{"players": ["trailed"]}]'),
            ("WNM", NOON + timedelta(days=999), '{"players": []}'),
            ("NM", NOON + timedelta(days=999), '{"players": ["Bob"]}'),
            (
                "WIM",
                NOON + timedelta(days=999),
                '{"players": ["new", {"a": 1, "a": 2}]}',
            ),
            ("gm", NOON + timedelta(days=999), '{"players": ["ann"]}'),
        ]
    ),
    "roster_lines": _with_row_ids(
        (line,)
        for line in ["Ann,0,0", " ann ", '"open, quote', '""', '"a""b"c,0', " ", ","]
    ),
    "player_archives": _with_row_ids(
        [("\tANN", "2025-03", NOON, payload) for payload in _PAYLOADS]
        + [("ann", "2026-01", NOON, None), ("stranger", "2025-03", NOON, _PAYLOADS[1])]
        + [("", "2025-04", NOON, _PAYLOADS[2])]
    ),
    "raw_games": [(uuid, pgn, "ann", "2025-03", NOON) for uuid, pgn in GAMES.items()]
    + [
        ("mate", GAMES["mate"][:-12], "bob", "2025-02", NOON),
        ("mate", GAMES["mate"], "bob", "2025-04", NOON),
        ("mate", None, "bob", "2024-12", NOON - timedelta(days=99)),
        (
            "illegal",
            GAMES["illegal"] + " 3. d4",
            "bob",
            "2025-08",
            NOON + timedelta(days=300),
        ),
        (
            "bridge",
            make_game_ending_at("10:30:00"),
            "ann",
            "2025-03",
            NOON + timedelta(days=300),
        ),
        (
            "on-the-dot",
            make_game_ending_at("00:00:00", "2025.04.30"),
            "ann",
            "2025-04",
            datetime(2025, 5, 1, tzinfo=UTC),
        ),
        (None, GAMES["mate"], "ann", "2025-03", NOON),
        (None, GAMES["mate"], "ann", "2025-03", NOON),
    ],
    "stats_history": [
        (position, 6, 0.5, "2024-03", batch)
        for position in POSITIONS[:-1]
        for batch in (101, 102)
    ]
    + [
        ("nothing", 0, 1.0, "2022-01", 103),
        ("undone", 12, 1.0, "2024-01", 103),
        ("undone", -12, 1.0, "2024-02", 104),
    ],
    "train_positions": _with_row_ids(_LABELLED_ROWS),
    "test_positions": _with_row_ids(_LABELLED_ROWS),
    "labelled_files": _with_row_ids(("odd.csv", content) for content in _CSV_CONTENTS),
}
