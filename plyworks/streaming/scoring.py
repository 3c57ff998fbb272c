"""Score a stream of labelled CSV files, one file per row, with columns `file_id` and `content`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.operators.evaluation import with_scores
from plyworks.operators.labels import parse_labelled_files
from plyworks.operators.scoring import Evaluator


class ScoreFilesJob:
    """Appends each record's `score` and its `error` relative to the label to a table."""

    def __init__(self, spark: SparkSession, evaluator: Evaluator, base_dir: str):
        self.spark = spark
        self.evaluator = evaluator
        self.folder = base_dir

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        scored_df = with_scores(parse_labelled_files(files_df), self.evaluator)
        output_df = scored_df.select(
            "file_id",
            "record_no",
            "score",
            (F.col("score") - F.col("result")).alias("error"),
        )
        sink = output_df.writeStream.format("parquet")
        return sink.options(
            path=f"{self.folder}/table", checkpointLocation=f"{self.folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        schema = "file_id bigint, record_no int, score double, error double"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")
