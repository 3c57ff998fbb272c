"""Build the roster of titled players whose games are ingested."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.payloads import (
    cast_element,
    get_array_elements,
    parse_untyped_array,
)
from plyworks.functions.text import split_csv_record, normalize_username, unquote

# Supported chess titles, in order of precedence.
TITLES = ("GM", "WGM", "IM", "WIM", "FM", "WFM", "NM", "WNM", "CM", "WCM")
DEFAULT_TITLES = ("GM",)


def validate_titles(titles: Sequence[str]) -> list[str]:
    """Return the distinct titles in order of precedence. Raise `ValueError` if any is unknown."""
    if unknown := [title for title in titles if title not in TITLES]:
        raise ValueError(f"unknown titles {unknown}; choose from {', '.join(TITLES)}")
    return [title for title in TITLES if title in titles]


def extract_title_holders(
    title_lists: DataFrame, titles: Sequence[str] = DEFAULT_TITLES
) -> DataFrame:
    """Return `title` and `username` for each entry in the latest valid list per title, keeping duplicates."""
    selected_df = title_lists.filter(F.col("title").isin(validate_titles(titles)))
    parsed_df = selected_df.withColumn(
        "parsed", parse_untyped_array("payload", "players")
    )
    usernames = F.transform(
        get_array_elements(F.col("parsed"), "players"),
        lambda name: cast_element(name, "string"),
    )
    recency = F.when(F.isnotnull("names"), F.struct("fetched_at", "list_id"))
    latest_df = (
        parsed_df.withColumn("names", usernames)
        .groupBy("title")
        .agg(F.max_by("names", recency).alias("names"))
    )
    return latest_df.select("title", F.explode("names").alias("username")).filter(
        F.col("username") != ""
    )


def parse_roster_usernames(lines: DataFrame) -> DataFrame:
    """Parse the first CSV field of each non-empty `line` of a roster file as `username`."""
    usernames = lines.filter(F.col("line") != "").withColumn(
        "username", unquote(F.get(split_csv_record("line"), 0))
    )
    return usernames.drop("line")


def get_distinct_players(roster: DataFrame) -> DataFrame:
    """Return the roster's distinct normalized usernames as `player`."""
    return roster.select(normalize_username("username").alias("player")).distinct()
