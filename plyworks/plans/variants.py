"""Compute position statistics for chess variants."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.games import dedup_within_months
from plyworks.operators.statistics import aggregate_position_stats
from plyworks.operators.variants import replay_variants
from plyworks.sources.files import overwrite_table

log = logging.getLogger(__name__)


def build_variant_stats(raw_games: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return monthly statistics per variant and the games that could not be fully replayed.

    Both come from a single replay and a single write, into the `kind=stats` and `kind=quarantine` partitions.
    """
    ply = F.nullif(F.col("ply"), F.lit(0)).alias("ply")
    rejected = F.when(F.isnotnull("reason"), F.struct("uuid", "reason", ply, "move"))
    replayed = replay_variants(
        dedup_within_months(raw_games), ["uuid", "month_key"]
    ).withColumn("rejected", rejected)
    stats_and_rejects = aggregate_position_stats(
        replayed, ["month_key", "variant", "rejected"]
    )
    kind = F.when(F.isnull("rejected"), "stats").otherwise("quarantine")
    stored = overwrite_table(stats_and_rejects.withColumn("kind", kind), path, ["kind"])

    quarantined = stored.filter(F.col("kind") == "quarantine").select(
        "month_key", "variant", "rejected.*"
    )
    log.info(
        "variant games quarantined in %s: %s",
        path,
        dict(quarantined.groupBy("reason").count().collect()),
    )
    return stored.filter(F.col("kind") == "stats").drop("rejected", "kind"), quarantined
