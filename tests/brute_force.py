"""Plain Python versions of the queries that SQL cannot state. Each method returns its query's rows."""

import math
import multiprocessing
import re
from collections import Counter, defaultdict, deque
from concurrent.futures import ProcessPoolExecutor
from functools import cache, cached_property
from itertools import pairwise
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from plyworks.queries import collection_sql, games_sql, players_sql
from tests import plain_chess
from tests.plain_chess import SPACE, START, Board

START_POSITION = START.removesuffix(" 0 1")


class Game(NamedTuple):
    tags: dict
    moves: list
    result: int
    reject: str | None
    fens: list
    positions: list

    def players(self):
        """(name, colour, outcome from their side) for each named player."""
        white = self.tags.get("White", "")
        black = self.tags.get("Black", "")
        seats = [(white, "white", self.result), (black, "black", -self.result)]
        return [
            (name.strip(SPACE).lower(), *rest)
            for name, *rest in seats
            if name.strip(SPACE) not in ("", "?")
        ]


def read_game(pgn):
    fens = [board.fen() for board in plain_chess.replay(pgn)]
    tags = plain_chess.split_game(pgn)[0]
    moves = plain_chess.main_line(pgn)[0]
    positions = [fen.rsplit(" ", 2)[0] for fen in fens]
    return Game(
        tags,
        moves,
        plain_chess.outcome(pgn),
        plain_chess.reject_reason(pgn),
        fens,
        positions,
    )


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def outcomes_by_position(games):
    return grouped(
        (position, game.result) for game in games for position in game.positions
    )


def tally(outcomes):
    return outcomes.count(1), outcomes.count(0), outcomes.count(-1)


def pooled(rows):
    total = sum(row[0] for row in rows)
    return total, sum(row[0] * row[1] for row in rows) / total if total else None


def sign(position):
    return 1 if position.split()[1] == "w" else -1


def forward(network, white_idx, black_idx):
    """A network's score, layer by layer in double precision."""
    sums = [network["white_embed"][white_idx], network["black_embed"][black_idx]]
    vector = np.concatenate([rows.sum(axis=0, dtype=np.float64) for rows in sums])
    for layer in (1, 2, 3):
        vector = (
            network[f"dense{layer}_weight"] @ vector + network[f"dense{layer}_bias"][0]
        )
        vector = np.maximum(vector, 0) if layer < 3 else vector
    return float(vector[0])


def stored_network(path, model_name):
    table = pq.read_table(path, filters=[("model_name", "=", model_name)])
    tensors = table.sort_by("row_no").to_pandas().groupby("tensor")["weights"]
    return {name: np.stack(rows.to_list()) for name, rows in tensors}


def squared_error(network, labelled):
    errors = [
        forward(network, *plain_chess.features(row["position"])) - row["result"]
        for row in labelled
    ]
    return fmean(error**2 for error in errors) if errors else None


class BruteForce:
    def __init__(self, data_dir, sql):
        self._sql = lambda statement: sql(statement).to_pylist()
        self._read = {}
        self._table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self._score = cache(
            lambda placement: forward(self._network, *plain_chess.features(placement))
        )
        self._data_dir = data_dir

    def _distinct(self, copies):
        """{uuid: game} for the greatest text of each game."""
        texts = grouped(
            (row["uuid"], row["pgn"])
            for row in copies
            if None not in (row["uuid"], row["pgn"])
        )
        unread = list(
            {max(versions) for versions in texts.values()} - self._read.keys()
        )
        if len(unread) > 100:
            with ProcessPoolExecutor(
                mp_context=multiprocessing.get_context("spawn")
            ) as pool:
                self._read.update(
                    zip(unread, pool.map(read_game, unread, chunksize=20))
                )
        else:
            self._read.update(zip(unread, map(read_game, unread)))
        return {uuid: self._read[max(versions)] for uuid, versions in texts.items()}

    def _by_month(self, copies):
        self._distinct(copies)
        return [
            (month, position, len(outcomes), fmean(outcomes))
            for month, rows in grouped(
                (row["month_key"], row) for row in copies
            ).items()
            for position, outcomes in outcomes_by_position(
                self._distinct(rows).values()
            ).items()
        ]

    @cached_property
    def games(self):
        return self._distinct(self._table("raw_games"))

    @cached_property
    def outcomes(self):
        return outcomes_by_position(self.games.values())

    @cached_property
    def frequent(self):
        return {
            position: outcomes
            for position, outcomes in self.outcomes.items()
            if len(outcomes) > 10
        }

    @cached_property
    def history(self):
        rows = grouped(
            (row["position"], (row["total"], row["result"]))
            for row in self._table("stats_history")
        )
        return {position: pooled(parts) for position, parts in rows.items()}

    @cached_property
    def _links(self):
        """{position: [(next position, move, outcomes)]}"""
        plays = grouped(
            (pair, (move.replace("+", "").replace("#", ""), game.result))
            for game in self.games.values()
            for pair, move in zip(pairwise(game.positions), game.moves)
        )
        return grouped(
            (here, (there, min(rows)[0], [row[1] for row in rows]))
            for (here, there), rows in plays.items()
        )

    def _well_tried(self, position):
        return [link for link in self._links.get(position, []) if len(link[2]) > 10]

    @cached_property
    def _network(self):
        return stored_network(f"{self._data_dir}/model_weights.parquet", "main")

    @cached_property
    def samples(self):
        labelled = (
            row for row in self._table("test_positions") if row["result"] is not None
        )
        valid = (
            row
            for row in labelled
            if plain_chess.read_pieces(row["position"]) is not None
        )
        return [row for row in valid if math.isfinite(row["result"])]

    @cached_property
    def trainable(self):
        labelled = (
            row for row in self._table("train_positions") if row["result"] is not None
        )
        return [
            row
            for row in labelled
            if math.isfinite(row["result"])
            and all(plain_chess.features(row["position"]))
        ]

    def game_positions(self):
        for uuid, game in self.games.items():
            for ply, board in enumerate(zip(game.fens, game.positions)):
                yield uuid, ply, *board, game.result

    def game_positions_nested(self):
        for uuid, game in self.games.items():
            boards = zip(game.fens, game.positions)
            yield uuid, [
                {"fen": fen, "position": position, "result": game.result}
                for fen, position in boards
            ]

    def replay_rejects(self):
        for uuid, game in self.games.items():
            if game.reject:
                yield uuid, game.reject, None, None
            elif len(game.fens) != len(game.moves) + 1:
                yield uuid, "bad_move", len(game.fens), game.moves[len(game.fens) - 1]

    @cached_property
    def _variant_games(self):
        """(month, variant, uuid, game, its boards, why it was rejected whole)"""
        known = {
            name.lower(): name
            for name in ("Crazyhouse", "Three-check", "King of the Hill")
        }
        found = []
        copies = self._table("raw_games") + self._table("variant_games")
        self._distinct(copies)
        for month, rows in grouped((row["month_key"], row) for row in copies).items():
            for uuid, game in self._distinct(rows).items():
                if game.reject == "variant":
                    variant = known.get(game.tags["Variant"].lower())
                    start = plain_chess.variant_start(game.tags.get("FEN", START))
                    reason = (
                        "other_variant"
                        if not variant
                        else None if start else "bad_start"
                    )
                    boards = (
                        []
                        if reason
                        else list(
                            plain_chess.variant_positions(variant, start, game.moves)
                        )
                    )
                    found.append(
                        (
                            month,
                            variant or game.tags["Variant"],
                            uuid,
                            game,
                            boards,
                            reason,
                        )
                    )
        return found

    def replay_variant_games(self):
        boards = grouped(
            ((month, variant, position), game.result)
            for month, variant, _, game, boards, _ in self._variant_games
            for position, _ in boards
        )
        return [
            (*key, len(outcomes), fmean(outcomes)) for key, outcomes in boards.items()
        ]

    def variant_rejects(self):
        for *key, game, boards, reason in self._variant_games:
            if reason:
                yield *key, reason, None, None
            elif len(boards) <= len(game.moves):
                yield *key, "move_after_win" if boards[-1][1] else "bad_move", len(
                    boards
                ), game.moves[len(boards) - 1]

    def find_games_by_position(self):
        valid = [row["position"] for row in self._table("test_positions")]
        valid = [
            plain_chess.words(fen)
            for fen in valid
            if plain_chess.read_pieces(fen) is not None
        ]
        sought = {
            " ".join((fields + ["", "w", "-", "-"][len(fields) :])[:4]).replace("~", "")
            for fields in valid
        }
        for about in self._sql(games_sql.GAME_METADATA):
            game = self.games[about["uuid"]]
            for position in sought.intersection(game.positions):
                ply = game.positions.index(position)
                move = game.moves[ply] if ply + 1 < len(game.positions) else None
                yield position, about["uuid"], ply, move, about["white"], about[
                    "black"
                ], about["rating"], game.result

    def game_endings(self):
        for uuid, game in self.games.items():
            if game.fens:
                last = game.positions[-1]
                ending = Board.read(game.fens[-1]).ending()
                due = {"checkmate": -sign(last), "stalemate": 0, "open": game.result}[
                    ending
                ]
                yield uuid, len(
                    game.fens
                ) - 1, last, game.result, ending, game.result == due

    def repeated_positions(self):
        for uuid, game in self.games.items():
            for position, plies in grouped(
                (position, ply) for ply, position in enumerate(game.positions)
            ).items():
                if len(plies) > 1:
                    yield uuid, position, len(plies), plies[0], plies[-1], (
                        plies[2] if len(plies) > 2 else None
                    )

    def monthly_position_stats(self):
        return self._by_month(self._table("raw_games"))

    def _roster_games(self, sql):
        roster = {
            row["username"].strip(SPACE).lower()
            for row in sql(collection_sql.GRANDMASTER_ROSTER)
        }
        rated = [row for row in sql(collection_sql.ARCHIVE_GAMES) if row["rated"]]
        return [row for row in rated if row["username"].strip(SPACE).lower() in roster]

    def roster_to_monthly_stats(self):
        return self._by_month(self._roster_games(self._sql))

    def run_month_after_month(self):
        def stats(month, before):
            landed = rf"(SELECT * FROM \1 WHERE fetched_at < TIMESTAMPTZ '{before} 00:00:00+00')"
            games = self._roster_games(
                lambda sql: self._sql(
                    re.sub("(title_lists|player_archives)", landed, sql)
                )
            )
            return self._by_month([row for row in games if row["month_key"] == month])

        march = stats("2025-03", "2025-04-01")
        april = stats("2025-04", "2025-05-01")
        runs = [march, march + april, stats("2025-03", "2999-01-01") + april]
        return [(number, *row) for number, rows in enumerate(runs, 1) for row in rows]

    def rebuild_one_month(self):
        def counts(row):
            return (
                row["month_key"] == "2025-03"
                or f"{row['landed_at']:%Y-%m}" <= row["month_key"]
            )

        return self._by_month(list(filter(counts, self._table("raw_games"))))

    def resume_monthly_backfill(self):
        stats = grouped(
            (month, (total, result))
            for month, _, total, result in self.monthly_position_stats()
        )
        for place, month in enumerate(
            sorted({row["month_key"] for row in self._table("raw_games")})
        ):
            total, result = pooled(stats.get(month, []))
            yield month, len(stats.get(month, [])), total, round(
                total * (result or 0)
            ), (1 if place < 3 else 2)

    def upsert_merged_stats(self):
        old = [
            (row["month_key"], row["position"], row["total"], row["result"])
            for row in self._table("stats_history")
        ]
        rows = old + self.monthly_position_stats()
        for position, parts in grouped(
            (position, (*stats, month)) for month, position, *stats in rows
        ).items():
            yield position, *pooled(parts), max(part[2] for part in parts)

    def games_to_training_examples(self):
        for position, total, result, _ in self.upsert_merged_stats():
            if total > 10 and all(plain_chess.features(position)):
                yield position, total, *plain_chess.features(position), float(
                    np.float32(result)
                )

    def stage_counts(self):
        collected = self._sql(collection_sql.ROSTER_GAMES)
        games = self._distinct(collected)
        totals = Counter(
            position for game in games.values() for position in game.positions
        )
        frequent = [position for position, total in totals.items() if total > 10]
        return {
            "players": len(self._sql(collection_sql.ROSTER_NAMES)),
            "games": len(collected),
            "distinct_games": len(games),
            "occurrences": totals.total(),
            "positions": len(totals),
            "frequent_positions": len(frequent),
            "valid_positions": sum(
                plain_chess.read_pieces(position) is not None for position in frequent
            ),
            "trainable_positions": sum(
                all(plain_chess.features(position)) for position in frequent
            ),
        }.items()

    def position_stats(self):
        games = Counter(
            position for game in self.games.values() for position in set(game.positions)
        )
        for position, outcomes in self.outcomes.items():
            yield position, len(outcomes), games[position], *tally(outcomes), fmean(
                outcomes
            )

    def stream_position_stats(self):
        copies = [row for row in self._table("raw_games") if row["pgn"] is not None]
        landings = grouped((row["uuid"], row["landed_at"]) for row in copies)
        first = self._distinct(
            [row for row in copies if row["landed_at"] == min(landings[row["uuid"]])]
        )
        for position, outcomes in outcomes_by_position(first.values()).items():
            yield position, len(outcomes), fmean(outcomes)

    def position_stats_by_rating(self):
        def band(game):
            ratings = [game.tags.get(tag, "") for tag in ("WhiteElo", "BlackElo")]
            known = all(
                rating.isascii() and rating.isdigit() and len(rating) < 10
                for rating in ratings
            )
            return sum(map(int, ratings)) // 2 // 200 * 200 if known else -1

        for rating_band, games in grouped(
            (band(game), game) for game in self.games.values()
        ).items():
            for position, outcomes in outcomes_by_position(games).items():
                if position in self.frequent:
                    yield position, rating_band, len(outcomes), fmean(outcomes)

    def position_result_drift(self):
        for position in self.history.keys() | self.outcomes.keys():
            old = self.history.get(position, (0, None))
            new = pooled([(1, outcome) for outcome in self.outcomes.get(position, [])])
            if max(old[0], new[0]) > 10:
                yield position, *old, *new, (
                    None if None in (old[1], new[1]) else new[1] - old[1]
                )

    def history_coverage_by_ply(self):
        boards = grouped(
            (ply, (self.history.get(position), game.result))
            for game in self.games.values()
            for ply, position in enumerate(game.positions)
        )
        for ply, rows in boards.items():
            errors = [
                (match[1] - outcome) ** 2
                for match, outcome in rows
                if match and match[0] > 10
            ]
            yield ply, len(rows), sum(bool(match) for match, _ in rows), len(errors), (
                fmean(errors) if errors else None
            )

    def game_novelties(self):
        for uuid, game in self.games.items():
            steps = enumerate(zip(game.positions, [None, *game.moves]))
            unknown = [
                (ply, position, move)
                for ply, (position, move) in steps
                if position not in self.history
            ]
            if game.fens:
                yield uuid, *(unknown[0] if unknown else [None] * 3), len(
                    game.fens
                ) - len(unknown)

    def opening_explorer(self):
        for position, links in self._links.items():
            plays = sum(len(link[2]) for link in links)
            for there, move, outcomes in links:
                yield position, there, move, len(outcomes), *tally(outcomes), len(
                    outcomes
                ) / plays

    def best_move_book(self):
        for position in self._links:
            if links := self._well_tried(position):
                side = sign(position)
                there, move, outcomes = min(
                    links,
                    key=lambda link: (-side * fmean(link[2]), -len(link[2]), link[0]),
                )
                yield position, move, there, len(outcomes), side * fmean(outcomes), len(
                    links
                )

    def transpositions(self):
        numbers, arrivals = {}, defaultdict(list)
        for game in self.games.values():
            route = None
            for ply, position in enumerate(game.positions):
                route = numbers.setdefault((route, position), len(numbers))
                if game.positions.index(position) == ply:
                    arrivals[position].append((ply, route))
        for position, visits in arrivals.items():
            if len(set(visits)) > 1:
                yield position, len(visits), len(set(visits)), min(visits)[0], max(
                    visits
                )[0]

    def book_minimax_values(self):
        children = {
            position: [link[0] for link in self._well_tried(position)]
            for position in self.frequent
        }
        results = values = {
            position: fmean(outcomes) for position, outcomes in self.frequent.items()
        }
        for _ in range(40):
            values = {
                position: (max if sign(position) == 1 else min)(
                    map(values.get, children[position]), default=result
                )
                for position, result in results.items()
            }
        return [
            (position, results[position], len(children[position]), values[position])
            for position in results
        ]

    def book_main_lines(self):
        for position in self.frequent:
            path, line = [position], []
            while links := self._well_tried(path[-1]):
                there, move, _ = min(links, key=lambda link: (-len(link[2]), link[0]))
                if there in path:
                    break
                path.append(there)
                line.append(move)
            yield position, " ".join(line), len(line), path[-1]

    def position_depths(self):
        depths = {START_POSITION: 0}
        queue = deque([START_POSITION])
        while queue:
            here = queue.popleft()
            for there, _, _ in self._links.get(here, []):
                if there not in depths:
                    depths[there] = depths[here] + 1
                    queue.append(there)
        plies = grouped(
            (position, ply)
            for game in self.games.values()
            for ply, position in enumerate(game.positions)
        )
        return [
            (position, depths.get(position), min(reached))
            for position, reached in plies.items()
        ]

    def player_repertoire(self):
        opened = (
            game
            for game in self.games.values()
            if len(game.fens) > 6 and game.positions[0] == START_POSITION
        )
        seats = grouped(
            (seat[:2], (game.positions[6], seat[2]))
            for game in opened
            for seat in game.players()
        )
        for seat, games in seats.items():
            openings = sorted(
                grouped(games).items(),
                key=lambda opening: (-len(opening[1]), opening[0]),
            )
            for place, (position, outcomes) in enumerate(openings[:3], 1):
                yield *seat, place, position, len(outcomes), fmean(outcomes)

    def player_strengths(self):
        opponents, points = defaultdict(list), Counter()
        for pair in self._sql(players_sql.HEAD_TO_HEAD):
            for own, other in ("ab", "ba"):
                opponents[pair[f"player_{own}"]] += [pair[f"player_{other}"]] * pair[
                    "games"
                ]
                points[pair[f"player_{own}"]] += pair[f"{own}_wins"] + pair["draws"] / 2
        rated = dict.fromkeys(opponents, 1.0)
        for _ in range(20):
            loads = {
                name: sum(1 / (own + rated[other]) for other in opponents[name])
                for name, own in rated.items()
            }
            rated = {
                name: (points[name] + 1) / (2 / (own + 1) + loads[name])
                for name, own in rated.items()
            }
        return [
            (name, len(opponents[name]), points[name], strength)
            for name, strength in rated.items()
        ]

    def game_score_swings(self):
        for uuid, game in self.games.items():
            scores = [self._score(position.split()[0]) for position in game.positions]
            if len(scores) > 1:
                ply = max(
                    range(1, len(scores)),
                    key=lambda ply: abs(scores[ply] - scores[ply - 1]),
                )
                yield uuid, ply, game.moves[ply - 1], scores[ply - 1], scores[
                    ply
                ], scores[-1], game.result

    def model_move_choices(self):
        for position in self.frequent:
            if options := [
                board.position() for board in Board.read(position).moves().values()
            ]:
                best = min(
                    options,
                    key=lambda option: (
                        -sign(position) * self._score(option.split()[0]),
                        option,
                    ),
                )
                plays = Counter(
                    {
                        there: len(outcomes)
                        for there, _, outcomes in self._links.get(position, [])
                    }
                )
                yield position, len(options), best, self._score(best.split()[0]), plays[
                    best
                ], plays.total()

    def fit_piece_values(self):
        counts = [
            Counter(plain_chess.read_pieces(row["position"]).values())
            for row in self.trainable
        ]
        inputs = np.array(
            [
                [1, *(men[kind] - men[kind.lower()] for kind in "PNBRQ")]
                for men in counts
            ]
        ).reshape(-1, 6)
        labels = np.array([row["result"] for row in self.trainable])
        fitted = np.linalg.lstsq(inputs, labels)[0]
        mse = fmean((inputs @ fitted - labels) ** 2) if counts else None
        terms = ("intercept", "pawn", "knight", "bishop", "rook", "queen")
        return [
            (term, coefficient, len(counts), mse)
            for term, coefficient in zip(terms, fitted.tolist())
        ]

    def train_linear_evaluator(self):
        def encode(position):
            inputs = np.zeros(641)
            for (file, rank), letter in plain_chess.read_pieces(position).items():
                if letter not in "Kk":
                    inputs["PNBRQpnbrq".index(letter) * 64 + file * 8 + rank] = 1
            inputs[640] = 1
            return inputs

        inputs = np.vstack(
            [
                *(encode(row["position"]) for row in self.trainable),
                np.eye(640, 641) * math.sqrt(10),
            ]
        )
        fitted = np.linalg.lstsq(
            inputs, [row["result"] for row in self.trainable] + [0] * 640
        )[0]
        for row in self._table("test_positions"):
            valid = plain_chess.read_pieces(row["position"]) is not None
            yield row["row_id"], (
                float(encode(row["position"]) @ fitted) if valid else None
            )
