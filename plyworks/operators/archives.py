"""Parse and audit archives: raw JSON responses that each contain one player's games for one month."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import payloads
from plyworks.functions.text import normalize_username
from plyworks.operators.joins import LookupJoin, fits_broadcast
from plyworks.operators.roster import get_distinct_players
from plyworks.operators.rows import explode_with_index

GAME_FIELD_TYPES = {
    "uuid": "string",
    "pgn": "string",
    "rated": "boolean",
    "end_time": "bigint",
}
SECONDS_PER_DAY = 86_400

_GAME_SCHEMA = f"struct<{', '.join(f'{field}: variant' for field in GAME_FIELD_TYPES)}>"


def filter_archives_by_roster(
    archives_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    """Keep archives whose player is on the roster. This filter runs before any payload is parsed."""
    keyed_df = archives_df.withColumn("player", normalize_username("username"))
    lookup = LookupJoin(
        keyed_df, "player", ["fetch_id"], fits_broadcast(roster_df.select("username"))
    )
    return lookup.join(keyed_df, get_distinct_players(roster_df), "left_semi").drop(
        "player"
    )


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Add `games`, an array of typed structs, or null if the payload is not an object with a `games` array.

    The fast path skips unused fields, but fails if an element is not an object or contains duplicate keys.
    Only then does the fallback reparse the payload, one element at a time.
    """

    def to_typed_games(
        elements: Column, extract_field: Callable[[Column, str, str], Column]
    ) -> Column:
        fields = GAME_FIELD_TYPES.items()
        return F.transform(
            elements,
            lambda game: F.struct(
                *(extract_field(game, *field).alias(field[0]) for field in fields)
            ),
        )

    fast_path_games = payloads.get_payload_body(F.col("quick"))["games"]
    parsed_df = archives_df.withColumn(
        "quick", payloads.parse_payload("payload", f"games: array<{_GAME_SCHEMA}>")
    )
    parsed_df = parsed_df.withColumn(
        "again",
        payloads.parse_untyped_array(
            F.when(fast_path_games.isNull(), F.col("payload")), "games"
        ),
    )
    elements = payloads.get_array_elements(F.col("again"), "games")
    fallback_games = F.transform(
        elements,
        lambda element: payloads.parse_element_fields(element, GAME_FIELD_TYPES),
    )
    games = F.coalesce(
        to_typed_games(
            fast_path_games,
            lambda game, name, data_type: payloads.cast_variant_strict(
                game[name], data_type
            ),
        ),
        to_typed_games(
            fallback_games,
            lambda game, name, data_type: payloads.cast_element(
                payloads.get_element_field(game, name), data_type
            ),
        ),
    )
    return parsed_df.select(*archives_df.columns, games.alias("games"))


def explode_archive_games(parsed_df: DataFrame) -> DataFrame:
    """Explode `parse_archives` output to one row per game, with its index in the archive as `game_no`."""
    games_df = explode_with_index(parsed_df, "games", "game_no", "game")
    return games_df.select(
        "fetch_id", "game_no", "username", "month_key", "fetched_at", "game.*"
    )


def is_valid_rated_game() -> Column:
    """Return a predicate matching `explode_archive_games` rows that are rated and have a UUID and a PGN."""
    return F.col("rated") & F.isnotnull("uuid") & F.isnotnull("pgn")


def extract_rated_games(parsed_df: DataFrame) -> DataFrame:
    return explode_archive_games(parsed_df).filter(is_valid_rated_game())


def extract_recent_games(
    parsed_df: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return rated games that ended after their archive's fetch time minus `lookback_seconds`."""
    recent_df = extract_rated_games(parsed_df).filter(
        F.col("end_time") > F.unix_seconds("fetched_at") - lookback_seconds
    )
    return recent_df.select("fetch_id", "game_no", "uuid", "pgn", "end_time")


def classify_archives(parsed_df: DataFrame) -> DataFrame:
    """Return one narrow row per archive, with each game's status in `fates`, or the raw `payload` if unusable."""

    def classify_game(game: Column) -> Column:
        return (
            F.when(~game["rated"].eqNullSafe(True), "not_rated")
            .when(game["pgn"].isNull(), "no_pgn")
            .when(game["uuid"].isNull(), "no_uuid")
            .otherwise("kept")
        )

    return parsed_df.select(
        "fetch_id",
        "username",
        "month_key",
        F.when(F.isnull("games"), F.col("payload")).alias("payload"),
        F.transform("games", classify_game).alias("fates"),
    )


def archive_audit(classified_df: DataFrame) -> DataFrame:
    """Aggregate `classify_archives` output into monthly payload and game counts by status."""
    game_count = F.array_size("fates")

    def sum_or_zero(count: Column, name: str) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).alias(name)

    return classified_df.groupBy("month_key").agg(
        F.count("*").alias("payloads"),
        F.count_if(game_count.isNull()).alias("unusable"),
        F.count_if(game_count == 0).alias("without_games"),
        sum_or_zero(game_count, "games"),
        *(
            sum_or_zero(
                game_count - F.array_size(F.array_remove("fates", status)), status
            )
            for status in ("not_rated", "no_pgn", "no_uuid", "kept")
        ),
    )


def find_missing_archives(
    parsed_df: DataFrame, roster_df: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return (roster player, month) pairs with no usable response, along with their failed fetch counts."""
    attempts_df = parsed_df.groupBy(
        normalize_username("username").alias("player"), "month_key"
    ).agg(
        F.count("*").alias("fetches"),
        F.count("games").alias("usable"),
        F.max("fetched_at").alias("last_tried"),
    )
    players_df = get_distinct_players(roster_df).filter(F.col("player") != "")
    expected_df = players_df.withColumn(
        "month_key", F.explode(F.lit(list(months)).cast("array<string>"))
    )
    coverage_df = expected_df.join(attempts_df, ["player", "month_key"], "left").fillna(
        0, ["fetches", "usable"]
    )
    return coverage_df.filter(F.col("usable") == 0).select(
        F.col("player").alias("username"),
        "month_key",
        F.col("fetches").alias("failed_fetches"),
        "last_tried",
    )
