"""Schemas and reader for the landing tables, each stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

_RAW_GAMES_SCHEMA = "uuid string, pgn string, username string, month_key string, landed_at timestamp_ltz"
_LABELLED_POSITIONS_SCHEMA = (
    "row_id bigint, position string, total bigint, result double"
)

SCHEMAS = {
    "title_lists": "list_id bigint, title string, fetched_at timestamp_ltz, payload string",
    "roster_lines": "line_no bigint, line string",
    "player_archives": "fetch_id bigint, username string, month_key string, fetched_at timestamp_ltz, payload string",
    "raw_games": _RAW_GAMES_SCHEMA,
    "variant_games": _RAW_GAMES_SCHEMA,
    "stats_history": "position string, total bigint, result double, month_key string, batch_id bigint",
    "train_positions": _LABELLED_POSITIONS_SCHEMA,
    "test_positions": _LABELLED_POSITIONS_SCHEMA,
    "labelled_files": "file_id bigint, file_name string, content string",
    "model_weights": "model_name string, tensor string, row_no int, weights array<float>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
