"""Streaming jobs over collected games, with columns `uuid`, `pgn`, `month_key` and `landed_at`.

Games are deduplicated by `uuid`, keeping the first record to arrive.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.functions import pgn
from plyworks.functions.outcomes import outcome_count_aggs
from plyworks.operators.games import extract_game_metadata, filter_valid_games
from plyworks.operators.players import merge_sessions, build_partial_sessions
from plyworks.operators.replay import occurrences, replay_games
from plyworks.operators.rows import filter_without_pushdown
from plyworks.operators.statistics import (
    STATS_SCHEMA,
    aggregate_position_stats,
    merge_stats,
)
from plyworks.session import setting
from plyworks.sources.files import list_folder, read_marker, write_marker
from plyworks.sources.keyed import KeyedTable

LATE_THRESHOLD_HOURS = 24
SESSION_GAP_SECONDS = 30 * 60

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _with_copy_counts(raw_games: DataFrame) -> DataFrame:
    """Union each micro-batch's valid records with one row per game holding its running count, `ever_seen`.

    `dropDuplicates` would keep an arbitrary record and shuffle all duplicates of a game to one task. A count is
    partially aggregated before the shuffle, and keeps the PGN text out of the state store.
    """
    raw_games = filter_valid_games(raw_games).select(
        "uuid", "pgn", "month_key", "landed_at"
    )
    return raw_games.unionByName(
        raw_games.groupBy("uuid").agg(F.count("*").alias("ever_seen")),
        allowMissingColumns=True,
    )


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Return the earliest record of each game not seen in a prior batch. Break ties by max PGN, then min month."""
    month = F.replace("month_key", F.lit("-")).cast("int")
    sort_key = F.struct(
        -F.unix_micros("landed_at"), "pgn", -month, "month_key", "landed_at"
    )
    games = batch_df.groupBy("uuid").agg(
        F.max(F.when(F.isnotnull("pgn"), sort_key)).alias("first"),
        (F.count("pgn") == F.max("ever_seen")).alias("is_new"),
    )
    return games.filter("is_new").select(
        "uuid", "first.pgn", "first.month_key", "first.landed_at"
    )


def _filter_games_with_end_time(games: DataFrame) -> DataFrame:
    metadata_df = extract_game_metadata(
        games, [pgn.ended_at("header").alias("ended_at"), "landed_at"]
    )
    return filter_without_pushdown(metadata_df, F.isnotnull("ended_at"))


def _configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store unless a provider is already set. The default keeps every id on the heap."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
        )
        spark.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )


class NewGamesJob(ABC):
    """Base class for jobs that process each game exactly once, in the micro-batch where it first appears."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir

    @abstractmethod
    def apply(self, games: DataFrame, batch_id: int) -> None:
        """Process a micro-batch's new games and commit the output atomically."""

    @abstractmethod
    def is_applied(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Spark may replay the last micro-batch after a restart."""

    def writer(self, raw_games: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.is_applied(batch_id):
                # Spark commits the batch's state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            # A stateful stream disables AQE for its whole session, even downstream of the stateful operator.
            with setting(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"):
                self.apply(_deduplicate_batch(batch_df), batch_id)

        _configure_rocksdb_state_store(raw_games.sparkSession)
        stream_writer = _with_copy_counts(raw_games).writeStream.outputMode("update")
        return stream_writer.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )


class DeduplicateGamesJob(NewGamesJob):
    """Appends the first record of each game to a table, with one directory per micro-batch."""

    def is_applied(self, batch_id: int) -> bool:
        return (
            read_marker(self.spark, f"{self.folder}/table/_batches/{batch_id}")
            is not None
        )

    def apply(self, games: DataFrame, batch_id: int) -> None:
        games.write.mode("overwrite").parquet(f"{self.folder}/table/batch={batch_id}")
        write_marker(self.spark, f"{self.folder}/table/_batches/{batch_id}", {})

    def read(self) -> DataFrame:
        batch_ids = list_folder(self.spark, f"{self.folder}/table/_batches", "[0-9]+")
        reader = self.spark.read.schema(
            "uuid string, pgn string, month_key string, landed_at timestamp_ltz"
        )
        return reader.parquet(
            *(f"{self.folder}/table/batch={batch_id}" for batch_id in batch_ids)
        )


class _SummaryJob(NewGamesJob):
    """Aggregates the new games in each micro-batch and upserts the result into a table."""

    schema: str

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.table = KeyedTable(spark, f"{base_dir}/table", self.schema, self.merge)

    @abstractmethod
    def summarise(self, games: DataFrame) -> DataFrame: ...

    @abstractmethod
    def merge(self, summaries: DataFrame) -> DataFrame: ...

    def is_applied(self, batch_id: int) -> bool:
        return self.table.applied().get("stream", -1) >= batch_id

    def apply(self, games: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.summarise(games), "stream", batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class PositionStatsJob(_SummaryJob):
    """Incrementally updates the statistics for all positions."""

    schema = STATS_SCHEMA

    def summarise(self, games: DataFrame) -> DataFrame:
        return aggregate_position_stats(occurrences(replay_games(games)))

    def merge(self, summaries: DataFrame) -> DataFrame:
        return merge_stats(summaries)


class DailyResultsJob(_SummaryJob):
    """Counts games, outcomes and late arrivals by UTC end date."""

    schema = "end_date date, games bigint, white_wins bigint, draws bigint, black_wins bigint, late_games bigint"

    def summarise(self, games: DataFrame) -> DataFrame:
        end_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("ended_at") / 86_400).cast("int")
        )
        is_late = (
            F.unix_micros("landed_at") - F.unix_micros("ended_at")
            > LATE_THRESHOLD_HOURS * 3_600_000_000
        )
        by_date = _filter_games_with_end_time(games).groupBy(end_date.alias("end_date"))
        return by_date.agg(
            F.count("*").alias("games"),
            *outcome_count_aggs(),
            F.count_if(is_late).alias("late_games"),
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("end_date").agg(
            *(F.sum(column).alias(column) for column in summaries.columns[1:])
        )


class PlayerSessionsJob(_SummaryJob):
    """Sessionizes each player's games. A late-arriving game may extend an existing session or merge two."""

    schema = "player string, first_end timestamp_ltz, last_end timestamp_ltz, games bigint, wins bigint, losses bigint"

    def summarise(self, games: DataFrame) -> DataFrame:
        return build_partial_sessions(
            _filter_games_with_end_time(games), SESSION_GAP_SECONDS
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        return merge_sessions(summaries, SESSION_GAP_SECONDS)
