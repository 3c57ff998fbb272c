"""Find the games that reach a position, using a precomputed index instead of replaying them."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions import fen
from plyworks.operators.games import extract_game_metadata
from plyworks.operators.joins import LookupJoin, fits_broadcast
from plyworks.operators.replay import replay_games, explode_position_visits
from plyworks.sources.files import read_marker, write_marker
from plyworks.sources.scratch import Workspace

log = logging.getLogger(__name__)

NUM_BUCKETS = 32

_VISITS_SCHEMA = (
    "position string, uuid string, first_ply int, next_move string, bucket int"
)
_GAMES_SCHEMA = "uuid string, white string, black string, rating int, result int"


def _position_bucket(num_buckets: int) -> Column:
    return (
        F.pmod(F.xxhash64("position"), F.lit(num_buckets)).cast("int").alias("bucket")
    )


def build_position_index(
    games: DataFrame, index_dir: str, num_buckets: int = NUM_BUCKETS
) -> None:
    """Write each game's first visit to each position, along with game metadata, to a new directory.

    Visits are hash-partitioned by position and sorted, so a small set of searches scans little of the index.
    Buckets skewed by common opening positions are split across several write tasks.
    """
    ply = F.col("visit.ply")
    next_move = F.when(ply + 1 < F.size("positions"), F.get("moves", ply)).alias(
        "next_move"
    )
    first_visits = explode_position_visits(
        replay_games(games), ["uuid", next_move]
    ).filter("first_visit")
    index = first_visits.select(
        "position",
        "uuid",
        F.col("ply").alias("first_ply"),
        "next_move",
        _position_bucket(num_buckets),
    )
    index = index.hint("rebalance", "bucket").sortWithinPartitions("bucket", "position")
    index.write.partitionBy("bucket").parquet(f"{index_dir}/visits")
    extract_game_metadata(games).select(
        "uuid", "white", "black", "rating", "result"
    ).write.parquet(f"{index_dir}/games")
    write_marker(games.sparkSession, f"{index_dir}/_FINISHED", {"buckets": num_buckets})


def find_games(
    spark: SparkSession, index_dir: str, searches: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Find every indexed game that reaches a search's `position`, which may be any well-formed FEN.

    Returns the matching games and the counts of searches that were `invalid` or had no match (`nothing`).
    """
    if not (marker := read_marker(spark, f"{index_dir}/_FINISHED")):
        raise ValueError(f"{index_dir} holds no finished index of positions")
    position = F.when(
        fen.is_valid("position"),
        F.replace(fen.position_from_fields(fen.fields("position")), F.lit("~")),
    )
    with Workspace(spark) as workspace:
        search_counts = workspace.table(
            searches.groupBy(position.alias("position")).count()
        )
        lookup_keys = search_counts.select("position").dropna()
        buckets = [
            row.bucket
            for row in lookup_keys.select(_position_bucket(marker["buckets"]))
            .distinct()
            .collect()
        ]
        index = (
            spark.read.schema(_VISITS_SCHEMA)
            .parquet(f"{index_dir}/visits")
            .filter(F.col("bucket").isin(buckets))
        )
        matches = workspace.result(
            LookupJoin(index, "position", ["uuid"], fits_broadcast(lookup_keys)).join(
                index, lookup_keys
            )
        )

        unmatched = search_counts.join(
            matches.select("position").distinct(), "position", "left_anti"
        )
        reason = F.when(F.isnull("position"), "invalid").otherwise("nothing")
        counts = {"invalid": 0, "nothing": 0} | dict(
            unmatched.groupBy(reason).sum("count").collect()
        )
    log.info("searches without a result: %s", counts)
    games = spark.read.schema(_GAMES_SCHEMA).parquet(f"{index_dir}/games")
    return (
        matches.join(games, "uuid").select(
            "position", "uuid", "first_ply", "next_move", *games.columns[1:]
        ),
        counts,
    )
