"""Aggregate results by player, player pair, title and rating gap.

`metadata` is the output of `extract_game_metadata`. Player keys can be heavily skewed, so rows are
pre-aggregated before grouping by player, and joins on a player use `LookupJoin`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import fen, moves, pgn
from plyworks.functions.outcomes import outcome_count_aggs
from plyworks.functions.text import normalize_username, normalize_player_name
from plyworks.operators.joins import LookupJoin, fits_broadcast
from plyworks.operators.replay import parse_games
from plyworks.operators.roster import TITLES
from plyworks.operators.rows import filter_without_pushdown
from plyworks.sources.scratch import Workspace, checkpoint, checkpoint_as_parquet

CHECKPOINT_INTERVAL = (
    2  # each iteration reads the previous result twice, doubling the query plan
)


def _explode_players(games: DataFrame) -> DataFrame:
    """Explode games to one row per named `player`, with their `colour` and the `outcome` from their perspective."""

    def player_struct(colour: str, outcome: Column) -> Column:
        return F.struct(
            normalize_player_name(colour).alias("player"),
            F.lit(colour).alias("colour"),
            outcome.alias("outcome"),
        )

    players = F.array(
        player_struct("white", F.col("result")),
        player_struct("black", -F.col("result")),
    )
    return games.select("*", F.inline(players)).filter(F.isnotnull("player"))


def aggregate_monthly_results(metadata: DataFrame) -> DataFrame:
    """Aggregate each player's games, results and ratings by `month_key`."""
    is_white = F.col("colour") == "white"
    player_elo = F.when(is_white, F.col("white_elo")).otherwise(F.col("black_elo"))
    opponent_elo = F.when(is_white, F.col("black_elo")).otherwise(F.col("white_elo"))
    return (
        _explode_players(metadata)
        .groupBy("player", "month_key")
        .agg(
            F.count("*").alias("games"),
            F.count_if(is_white).alias("white_games"),
            *outcome_count_aggs("outcome", ("wins", "draws", "losses")),
            F.min(player_elo).alias("min_elo"),
            F.max(player_elo).alias("max_elo"),
            F.avg(opponent_elo).alias("mean_opponent_elo"),
        )
    )


def aggregate_head_to_head(metadata: DataFrame) -> DataFrame:
    """Aggregate results for each pair of opponents. `player_a` is the name that sorts first."""
    normalized = metadata.select(
        normalize_player_name("white").alias("white"),
        normalize_player_name("black").alias("black"),
        "result",
    )
    a_is_white = F.col("white") < F.col("black")
    pairings = filter_without_pushdown(
        normalized, F.col("white") != F.col("black")
    ).withColumn(
        "outcome", F.when(a_is_white, F.col("result")).otherwise(-F.col("result"))
    )
    pair_keys = [
        F.least("white", "black").alias("player_a"),
        F.greatest("white", "black").alias("player_b"),
    ]
    return pairings.groupBy(*pair_keys).agg(
        F.count("*").alias("games"),
        *outcome_count_aggs("outcome", ("a_wins", "draws", "b_wins")),
        F.count_if(a_is_white).alias("a_white_games"),
    )


def build_repertoires(games: DataFrame, plies: int = 6, top_n: int = 3) -> DataFrame:
    """Return each player's `top_n` most played openings per colour, with their mean scores.

    An opening is the position `plies` half-moves from the standard start. Later moves cannot change it, so
    they are not replayed. Spark applies the rank limit in each task before it shuffles by player.
    """
    parsed = parse_games(games).withColumns(
        {"white": pgn.tag("header", "White"), "black": pgn.tag("header", "Black")}
    )
    replayed = parsed.withColumn(
        "boards", moves.replay_positions("start", F.slice("moves", 1, plies))
    )
    opening = F.when(
        F.get("boards", 0) == fen.START_POSITION, F.slice("boards", plies + 1, 1)
    )
    opening_stats = (
        _explode_players(replayed.withColumn("position", F.explode(opening)))
        .groupBy("player", "colour", "position")
        .agg(F.count("*").alias("games"), F.avg("outcome").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("player", "colour").orderBy(F.desc("games"), "position")
    )
    ranked = opening_stats.select(
        "player", "colour", rank.alias("place"), "position", "games", "score"
    )
    return ranked.filter(F.col("place") <= top_n)


def aggregate_title_matchups(
    metadata: DataFrame, title_holders: DataFrame
) -> DataFrame:
    """Aggregate results by each side's highest title from `extract_title_holders`, or `none` if untitled."""
    precedence = F.array_position(F.lit(list(TITLES)), F.col("title"))
    titles = checkpoint(
        title_holders.groupBy(normalize_username("username")).agg(
            F.min_by("title", precedence)
        )
    )
    can_broadcast = fits_broadcast(titles.toDF("player", "title"))
    games = metadata.select(
        "uuid",
        normalize_username("white").alias("white"),
        normalize_username("black").alias("black"),
        "result",
    )
    if not can_broadcast:
        games = checkpoint_as_parquet(games)
    for colour in ("white", "black"):
        games = LookupJoin(games, colour, ["uuid"], can_broadcast).join(
            games, titles.toDF(colour, f"{colour}_title"), "left"
        )
    with_titles = games.fillna("none", ["white_title", "black_title"])
    return with_titles.groupBy("white_title", "black_title").agg(
        F.count("*").alias("games"), *outcome_count_aggs()
    )


def count_outcomes_by_rating_gap(metadata: DataFrame) -> DataFrame:
    """Count games and outcomes by `gap`, which is White's rating minus Black's."""
    gap = (F.col("white_elo") - F.col("black_elo")).alias("gap")
    return filter_without_pushdown(
        metadata.groupBy(gap).agg(F.count("*").alias("games"), *outcome_count_aggs()),
        F.isnotnull("gap"),
    )


def summarize_rating_gap_outcomes(
    metadata: DataFrame, band_width: int = 50
) -> DataFrame:
    """Compare White's mean outcome with the Elo expected outcome for each rating gap band."""
    gap, game_count = F.col("gap"), F.col("games")
    expected = 2 / (1 + F.pow(10.0, -gap / 400)) - 1
    return (
        count_outcomes_by_rating_gap(metadata)
        .groupBy((F.floor(gap / band_width) * band_width).cast("int").alias("gap_band"))
        .agg(
            F.sum(game_count).alias("games"),
            F.sum("draws").alias("draws"),
            (
                F.sum(F.col("white_wins") - F.col("black_wins")) / F.sum(game_count)
            ).alias("result"),
            (F.sum(expected * game_count) / F.sum(game_count)).alias("expected_result"),
        )
    )


def fit_bradley_terry(pairs: DataFrame, steps: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths to `aggregate_head_to_head` output with the MM algorithm (Hunter, 2004).

    As regularization, every player gets one win and one loss against a dummy opponent of strength 1, which
    keeps strengths finite for perfect scores. If the strengths fit in a broadcast, each iteration shuffles
    only the partial sums per player.
    """

    def matchup_struct(side: str, other_side: str) -> Column:
        player_cols = F.col(f"player_{side}").alias("player"), F.col(
            f"player_{other_side}"
        ).alias("opponent")
        return F.struct(
            *player_cols,
            "games",
            (F.col(f"{side}_wins") + F.col("draws") / 2).alias("points"),
        )

    total_aggs = [F.sum("games").alias("games"), F.sum("points").alias("points")]
    denominator = 2 / (F.max("own") + 1) + F.sum(
        F.col("games") / (F.col("own") + F.col("other"))
    )
    strength = ((F.sum("points") + 1) / denominator).alias("strength")

    with Workspace(pairs.sparkSession) as workspace:
        matchups = workspace.table(
            pairs.select(
                F.inline(F.array(matchup_struct("a", "b"), matchup_struct("b", "a")))
            )
        )
        ratings = matchups.groupBy("player").agg(
            *total_aggs, F.lit(1.0).alias("strength")
        )
        # Renaming the join key in both lookups gives them the same plan, so Spark computes and exchanges it once.
        matchups = matchups.withColumn("self", F.col("player"))
        can_broadcast = fits_broadcast(ratings)
        join_keys = ["self", "opponent"]
        player_join, opponent_join = (
            LookupJoin(matchups, key, join_keys, can_broadcast) for key in join_keys
        )
        for iteration in range(1, steps + 1):
            strengths = ratings.select("player", "strength")
            joined = player_join.join(matchups, strengths.toDF("self", "own"))
            joined = opponent_join.join(joined, strengths.toDF("opponent", "other"))
            ratings = joined.groupBy("player").agg(*total_aggs, strength)
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < steps:
                ratings = workspace.table(ratings)
        return workspace.result(ratings)


def build_partial_sessions(games: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate games by `ended_at` into one partial session per player and tumbling window of `gap_seconds`.

    Games in the same window always belong to the same session. The number of rows per player is bounded
    by the time range, regardless of how many games they played.
    """
    grouped = _explode_players(games).groupBy(
        "player", F.floor(F.unix_seconds("ended_at") / gap_seconds).alias("stretch")
    )
    return grouped.agg(
        F.min("ended_at").alias("first_end"),
        F.max("ended_at").alias("last_end"),
        F.count("*").alias("games"),
        F.count_if(F.col("outcome") == 1).alias("wins"),
        F.count_if(F.col("outcome") == -1).alias("losses"),
    ).drop("stretch")


def merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most `gap_seconds` apart."""
    player_window = Window.partitionBy("player").orderBy("first_end", "last_end")
    previous_end = F.max("last_end").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "rested",
        F.unix_seconds("first_end") - F.unix_seconds(previous_end) > gap_seconds,
    )
    sessions = flagged.withColumn(
        "session", F.count_if("rested").over(player_window)
    ).groupBy("player", "session")
    return sessions.agg(
        F.min("first_end").alias("first_end"),
        F.max("last_end").alias("last_end"),
        *(F.sum(col_name).alias(col_name) for col_name in ("games", "wins", "losses")),
    ).drop("session")
