"""Deduplicate games and extract data from their PGN text, without replaying moves."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import pgn


def filter_valid_games(raw_games: DataFrame) -> DataFrame:
    """Filter to rows with a non-null `uuid` and `pgn`."""
    return raw_games.filter(F.col("uuid").isNotNull() & F.col("pgn").isNotNull())


def dedup_games(raw_games: DataFrame) -> DataFrame:
    """Deduplicate games by `uuid`, keeping the lexicographically greatest PGN and the earliest month.

    A truncated PGN is a prefix of the complete one, so the maximum is the complete text. Partial
    aggregation merges duplicates before the shuffle, however many a game has.
    """
    return (
        filter_valid_games(raw_games)
        .groupBy("uuid")
        .agg(F.max("pgn").alias("pgn"), F.min("month_key").alias("month_key"))
    )


def dedup_within_months(raw_games: DataFrame) -> DataFrame:
    """Deduplicate like `dedup_games`, but within each month, so that months can be rebuilt independently."""
    return (
        filter_valid_games(raw_games)
        .groupBy("uuid", "month_key")
        .agg(F.max("pgn").alias("pgn"))
    )


def audit_duplicates(raw_games: DataFrame) -> DataFrame:
    """Report the copy, owner, month and version counts and the ingestion time range of each duplicated game.

    Versions are compared by SHA-256 digest to avoid shuffling the PGN text.
    """
    hashed = raw_games.filter(F.col("uuid").isNotNull()).withColumn(
        "version", F.unhex(F.sha2("pgn", 256))
    )
    audit = hashed.groupBy("uuid").agg(
        F.count("*").alias("copies"),
        F.count_distinct("username").alias("owners"),
        F.count_distinct("month_key").alias("months"),
        F.count_distinct("version").alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return audit.filter(F.col("copies") > 1)


def extract_game_tags(games: DataFrame) -> DataFrame:
    """Return one row per game and tag name, keeping the last value of a repeated tag."""
    tags = games.select("uuid", pgn.header("pgn").alias("header")).select(
        "uuid",
        F.posexplode(
            F.arrays_zip(
                pgn.extract_tag_names("header").alias("tag"),
                pgn.extract_tag_values("header").alias("tag_value"),
            )
        ),
    )
    return tags.groupBy("uuid", F.col("col.tag").alias("tag")).agg(
        F.max_by("col.tag_value", "pos").alias("tag_value")
    )


def extract_main_lines(games: DataFrame) -> DataFrame:
    """Extract each game's moves as written, its ply count, and the result token that ends the movetext."""
    lines = games.withColumn("header", pgn.header("pgn")).withColumn(
        "line", pgn.extract_main_line("pgn", "header")
    )
    parsed = lines.select(
        "uuid",
        pgn.moves("line").alias("moves"),
        pgn.closing_result("line").alias("closing_result"),
    )
    return parsed.select(
        "uuid", "moves", F.size("moves").alias("plies"), "closing_result"
    )


@cache
def _tag_metadata_columns() -> list[Column]:
    return [
        F.nullif(pgn.tag("header", "White"), F.lit("")).alias("white"),
        F.nullif(pgn.tag("header", "Black"), F.lit("")).alias("black"),
        pgn.rating("header", "WhiteElo").alias("white_elo"),
        pgn.rating("header", "BlackElo").alias("black_elo"),
        pgn.outcome("header", pgn.extract_main_line("pgn", "header")).alias("result"),
    ]


def extract_game_metadata(
    games: DataFrame, keep_cols: Sequence[Column | str] = ("uuid",)
) -> DataFrame:
    """Extract each game's players, ratings and outcome. Movetext is parsed only if the Result tag is undecided.

    `keep_cols` may include expressions over the game's `header`.
    """
    metadata = games.withColumn("header", pgn.header("pgn")).select(
        *keep_cols, *_tag_metadata_columns()
    )
    rating = pgn.mean_rating(F.col("white_elo"), F.col("black_elo"))
    return metadata.select(*metadata.columns[:-1], rating.alias("rating"), "result")
