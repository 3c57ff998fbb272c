"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.games import dedup_games
from plyworks.operators.replay import replay_games
from plyworks.operators.roster import parse_roster_usernames
from plyworks.operators.scoring import Evaluator
from plyworks.sources.csv_files import read_labelled, write_labelled
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_roster_usernames(read_table(spark, data_dir, "roster_lines"))


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_games(read_table(spark, data_dir, "raw_games"))


def load_replayed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_games(distinct_games(spark, data_dir))


def load_model_weights(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    return read_table(spark, data_dir, "model_weights").filter(
        F.col("model_name") == model_name
    )


def load_stored_evaluator(
    spark: SparkSession, data_dir: str, model_name: str = "main"
) -> Evaluator:
    return Evaluator.from_table(load_model_weights(spark, data_dir, model_name))


def round_trip_csv(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Write a labelled table in the CSV exchange format and read it back, resolving columns by name."""
    path = new_folder(spark, table_name)
    write_labelled(read_table(spark, data_dir, table_name), path)
    return read_labelled(spark, path)
