"""Collect rated games from a stream of archive responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.operators.archives import (
    is_valid_rated_game,
    parse_archives,
    filter_archives_by_roster,
)
from plyworks.sources.monthly import join_month_key, split_month_key

_SINK_SCHEMA = "fetch_id bigint, game_no int, uuid string, pgn string, payload string, kind string, year string, month string"


class CollectGamesJob:
    """Appends the roster players' rated games to a table partitioned by year and month.

    Malformed payloads go to the `kind=quarantine` partition of the same sink, so that each payload is
    parsed once and both outputs of a micro-batch are committed atomically.
    """

    def __init__(self, roster: DataFrame, output_dir: str):
        self.roster, self.folder = roster, output_dir

    def writer(self, archives_df: DataFrame) -> DataStreamWriter:
        is_malformed = F.isnull("games")
        parsed_df = parse_archives(
            filter_archives_by_roster(archives_df, self.roster)
        ).withColumns(
            {
                "kind": F.when(is_malformed, "quarantine").otherwise("game"),
                "payload": F.when(is_malformed, F.col("payload")),
            }
        )
        exploded_df = parsed_df.select(
            "*", F.posexplode_outer("games").alias("game_no", "game")
        ).select("*", "game.*")
        filtered_df = exploded_df.filter(
            (F.col("kind") == "quarantine") | is_valid_rated_game()
        )
        output_df = split_month_key(
            filtered_df.select(
                "fetch_id", "game_no", "uuid", "pgn", "payload", "kind", "month_key"
            )
        )
        stream_writer = output_df.writeStream.format("parquet").partitionBy(
            "kind", "year", "month"
        )
        return stream_writer.options(
            path=f"{self.folder}/table", checkpointLocation=f"{self.folder}/checkpoint"
        )

    def _stored(self, kind: str) -> DataFrame:
        sink_df = self.roster.sparkSession.read.schema(_SINK_SCHEMA).parquet(
            f"{self.folder}/table"
        )
        return join_month_key(sink_df.filter(F.col("kind") == kind))

    def read(self) -> DataFrame:
        return self._stored("game").select(
            "fetch_id", "game_no", "month_key", "uuid", "pgn"
        )

    def quarantined(self) -> DataFrame:
        return self._stored("quarantine").select("fetch_id", "month_key", "payload")
