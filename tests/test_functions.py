"""Tests for column expressions. The malformed text and payloads are synthetic."""

import csv
import json
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from plyworks.functions import fen, text
from plyworks.operators.archives import GAME_FIELD_TYPES, parse_archives
from plyworks.operators.examples import with_features
from plyworks.operators.games import (
    extract_game_metadata,
    extract_game_tags,
    extract_main_lines,
)
from plyworks.operators.roster import extract_title_holders
from plyworks.operators.rows import report
from plyworks.sources.tables import SCHEMAS
from tests import odd_rows, plain_chess
from tests.compare import assert_same_rows, to_tuples


def random_strings(tokens, max_tokens, count=2000):
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randrange(max_tokens)))
            for _ in range(count)
        }
    )


def texts(spark, values, column):
    return report(spark, [(value,) for value in values], f"{column} string")


def games(spark, values):
    return texts(spark, values, "pgn").withColumn("uuid", F.col("pgn"))


def test_main_lines_match_reference_on_fuzzed_movetext(spark):
    tokens = [
        *"{};()$!?*.[ \t\r\n",
        " ",
        " ",
        "1.",
        "12...",
        "7",
        "e4",
        "Nf3+",
        "0-0",
        "1-0",
        "0-1",
        "1/2-1/2",
        "♞",
    ]
    fuzzed_pgns = random_strings([*tokens, " {c} 2. ", "\f", "\u2028", "😀"], 25, 6000)
    lines_df = extract_main_lines(games(spark, fuzzed_pgns)).drop("plies")
    assert_same_rows(
        lines_df, [(pgn, *plain_chess.parse_main_line(pgn)) for pgn in fuzzed_pgns]
    )


def test_tags_and_outcomes_match_reference_on_fuzzed_headers(spark):
    tags = [
        '[Result "1-0"]',
        '[Result "*"]\n',
        '[Result\t"0-1"]\n',
        '[A "',
        '[A "é😀"]\n',
        '[a_1 ""]',
    ]
    fuzzed_pgns = random_strings(
        [*tags, *'[]" \r\\', '"]', "\n", "\n", " 0-1", "\x85"], 10
    )
    expected_tags = [
        (pgn, *tag)
        for pgn in fuzzed_pgns
        for tag in plain_chess.split_pgn(pgn)[0].items()
    ]
    assert_same_rows(extract_game_tags(games(spark, fuzzed_pgns)), expected_tags)
    outcomes_df = extract_game_metadata(games(spark, fuzzed_pgns)).select(
        "uuid", "result"
    )
    assert_same_rows(
        outcomes_df, [(pgn, plain_chess.outcome(pgn)) for pgn in fuzzed_pgns]
    )


def test_parses_very_long_and_deeply_nested_pgn(spark):
    size = 50_000
    fillers = [
        "(a " * size + ")" * size,
        "{" + "x" * size + "}",
        "{} " * size,
        " " * size,
        "1. " * size,
        "* " * size,
    ]
    long_games = [f"e4 {filler} e5 1-0" for filler in fillers] + [
        '[A "b"]\n' * size + "e4 e5 1-0"
    ]
    assert to_tuples(extract_main_lines(games(spark, long_games)).drop("uuid")) == [
        (["e4", "e5"], 2, "1-0")
    ] * len(long_games)


def test_validity_and_features_match_reference_on_fuzzed_positions(spark):
    rng = random.Random(0)
    positions = set(odd_rows.POSITIONS)
    for _ in range(4000):
        original = rng.choice(odd_rows.POSITIONS[:7])
        offset = rng.randrange(len(original))
        positions.add(
            original[:offset]
            + rng.choice([*"kKpQ~/189 -wa\n", ""])
            + original[offset + rng.randrange(2) :]
        )
    actual_df = with_features(texts(spark, positions, "position")).withColumn(
        "valid", fen.is_valid("position")
    )
    expected_rows = [
        (pos, *plain_chess.features(pos), plain_chess.parse_pieces(pos) is not None)
        for pos in positions
    ]
    assert_same_rows(actual_df, expected_rows)


def test_start_position_features(spark):
    _, white, black = with_features(
        texts(spark, [plain_chess.START], "position")
    ).first()
    assert len(white) == len(black) == 30
    # Pin the first ten feature indices of each side, because saved networks depend on them.
    assert white[:10] == [2944, 2689, 2818, 3075, 2821, 2694, 2951, 2568, 2569, 2570]
    assert black[:10] == [
        38904,
        38649,
        38778,
        39035,
        38781,
        38654,
        38911,
        38512,
        38513,
        38514,
    ]


def test_split_csv_record_matches_stdlib_csv(spark):
    records = random_strings(['"', '"', ",", "a", " ", "\\", "$1"], 10)[1:]
    actual_df = texts(spark, records, "line").withColumn(
        "fields", F.transform(text.split_csv_record("line"), text.unquote)
    )
    assert_same_rows(
        actual_df, [(record, next(csv.reader([record]))) for record in records]
    )


def test_packed_strings_preserve_sort_order(spark):
    words = sorted(
        ["0-0", "0-0-0", "O-O", "e4", "e7xd8=Q", "exd8=Q", "Nbd2", "N1d2", "2025-03"]
    )
    packed_df = (
        texts(spark, words, "word")
        .select(text.pack_short_string("word").alias("packed"))
        .orderBy("packed")
    )
    assert [
        word
        for (word,) in packed_df.select(text.unpack_short_string("packed")).collect()
    ] == words
    with pytest.raises(SparkRuntimeException, match="too long"):
        texts(spark, ["12345678"], "word").select(
            text.pack_short_string("word")
        ).collect()


def test_parse_archives_requires_strict_json(spark):
    expected_counts = {
        '{"games": [{"uuid": "a", "uuid": "b"}], "other": {"x": [1]}}\n': 1,
        '{"games": [1, {"uuid": "a"}]}': 2,
        '{"games": [{"uuid": "a"},]}': None,
        '{"games": [{"uuid": NaN}]}': None,
        '{"games": [{"uuid": "a", "pgn": "bad \\q escape"}]}': None,
        '{"games": [{"uuid": "a"}], "other": [1,]}': None,
        '{"games": [{"uuid": "a"}], "other": "raw\nline"}': None,
        '{"games": []}, {"games": []}': None,
        '{"games": []}]}': None,
        '{"games": ""}': None,
        '{"games": []}],"x":[1': None,
        '{"games": []}],"closed":true} junk': None,
        '{"games": [1, {"uuid": "a"}, {"url": "x", "url": "y"}]}': 3,
        '{"games": [{"uuid": "a"}, {"uuid": {"k": 1, "k": 2}}]}': 2,
    }
    parsed_df = parse_archives(texts(spark, expected_counts, "payload"))
    assert (
        dict(parsed_df.select("payload", F.array_size("games")).collect())
        == expected_counts
    )


def test_parse_archives_matches_strict_parser_on_fuzzed_payloads(spark):
    game = '{"uuid": "a", "pgn": "\\"é\\\\\\u0041", "rated": true, "end_time": 15}'
    edge_cases = f'1, null, {json.dumps(game)}, {{"uuid": {{"k": 1, "k": 2}}, "rated": "true", "end_time": "7"}}'
    valid_payloads = [
        f'{{"games": [{elements}], "x": [1]}}'
        for elements in (game, f"{game}, {edge_cases}")
    ]
    rng = random.Random(0)
    fragments = ["", "", *'{}[]",:\\ 1.e-_', "],", '"x":', "}]}", "null"]
    payloads = set(valid_payloads)
    for _ in range(3000):
        payload = rng.choice(valid_payloads)
        for offset in rng.sample(range(len(payload) + 1), rng.randint(1, 2)):
            payload = (
                payload[:offset]
                + rng.choice(fragments)
                + payload[offset + rng.randrange(3) :]
            )
        payloads.add(payload)

    def parse_games(payload):
        try:
            body = json.loads(payload)
        except ValueError:
            return None
        if not isinstance(body, dict) or not isinstance(body.get("games"), list):
            return None
        objects = [
            element if isinstance(element, dict) else {} for element in body["games"]
        ]
        field_types = dict(zip(GAME_FIELD_TYPES, (str, str, bool, int)))
        return [
            {
                name: obj[name] if type(obj.get(name)) is field_types[name] else None
                for name in field_types
            }
            for obj in objects
        ]

    assert_same_rows(
        parse_archives(texts(spark, payloads, "payload")),
        [(raw, parse_games(raw)) for raw in payloads],
    )


def test_non_string_elements_do_not_invalidate_latest_title_list(spark):
    payloads = [
        '{"players": ["old"]}',
        '{"players": ["new", {"a": 1, "a": 2}, 7, "7", ["x"]]}',
    ]
    title_lists_df = report(
        spark,
        [(n, "GM", odd_rows.NOON, raw) for n, raw in enumerate(payloads)],
        SCHEMAS["title_lists"],
    )
    assert_same_rows(
        extract_title_holders(title_lists_df), [("GM", "new"), ("GM", "7")]
    )
