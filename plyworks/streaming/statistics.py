"""Merge a stream of incremental statistics, with columns `position`, `total`, `result` and `batch_id`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plyworks.functions.outcomes import FREQUENCY_THRESHOLD, pooled_stats_aggs
from plyworks.operators.statistics import STATS_SCHEMA
from plyworks.sources.keyed import KeyedTable


def _merge_in_batch_order(rows: DataFrame) -> DataFrame:
    """Merge each position's rows, one per source batch. A merged row covers all batches up to its `batch_id`."""
    cumulative_df = rows.withColumn(
        "so_far",
        F.sum("total").over(Window.partitionBy("position").orderBy("batch_id")),
    )
    first_frequent_batch = F.min(
        F.when(F.col("so_far") > FREQUENCY_THRESHOLD, F.col("batch_id"))
    )
    return cumulative_df.groupBy("position").agg(
        *pooled_stats_aggs(),
        F.coalesce(F.min("frequent_since_batch"), first_frequent_batch).alias(
            "frequent_since_batch"
        ),
        F.max("batch_id").alias("batch_id"),
    )


class MergeStatsJob:
    """Maintains the merged statistics and tracks the source batch in which each position became frequent.

    Source batches must arrive in `batch_id` order; how they are grouped into micro-batches does not matter.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = base_dir
        schema = f"{STATS_SCHEMA}, frequent_since_batch bigint, batch_id bigint"
        self.table = KeyedTable(
            spark, f"{base_dir}/table", schema, _merge_in_batch_order
        )

    def writer(self, stats_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            self.table.upsert(batch_df, "stream", micro_batch_id)

        null_frequent_since = F.lit(None).cast("bigint").alias("frequent_since_batch")
        updates_df = stats_df.select(
            "position", "total", "result", null_frequent_since, "batch_id"
        )
        return updates_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")
