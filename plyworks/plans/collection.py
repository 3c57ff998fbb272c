"""Ingest landed API responses into the roster, the monthly game files and the game store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.archives import (
    archive_audit,
    classify_archives,
    parse_archives,
    extract_rated_games,
    filter_archives_by_roster,
)
from plyworks.operators.games import dedup_games
from plyworks.operators.roster import DEFAULT_TITLES, extract_title_holders
from plyworks.plans.stages import Stages
from plyworks.sources.csv_files import write_roster
from plyworks.sources.files import observe_metrics, overwrite_table
from plyworks.sources.monthly import (
    GameStore,
    MonthlyTable,
    validate_months,
    collect_month_keys,
)
from plyworks.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_CHANGES_SCHEMA = "uuid string, month_key string, pgn string, action string"


def collect_roster(
    title_lists: DataFrame, path: str, titles: Sequence[str] = DEFAULT_TITLES
) -> int:
    """Overwrite the roster with the current holders of the given titles and return the player count."""
    player_count = write_roster(extract_title_holders(title_lists, titles), path)
    log.info("wrote %d players to %s", player_count, path)
    return player_count


def collect_games(
    archives: DataFrame,
    roster: DataFrame,
    game_files: MonthlyTable,
    months: Sequence[str],
) -> dict[str, int]:
    """Overwrite the given months with the roster players' rated games, without deduplicating.

    Returns the counts of `players`, skipped `unusable` payloads and `games` written.
    """
    months, games_per_month = validate_months(months), {}
    parsed = parse_archives(
        filter_archives_by_roster(
            archives.filter(F.col("month_key").isin(months)), roster
        )
    )

    def write_games(observed: DataFrame) -> None:
        games_per_month.update(
            game_files.overwrite(extract_rated_games(observed), months)
        )

    metrics = (
        observe_metrics(
            parsed, write_games, F.count_if(F.isnull("games")).alias("unusable")
        )
        if months
        else {}
    )
    counts = {
        "players": roster.count(),
        "unusable": metrics.get("unusable", 0),
        "games": sum(games_per_month.values()),
    }
    log.info("collected into %s: %s", game_files.root, counts)
    return counts


def audit_archives(archives: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine unusable payloads and return monthly payload and game counts by status."""
    classified = checkpoint(classify_archives(parse_archives(archives)))
    overwrite_table(classified.filter(F.isnull("fates")).drop("fates"), quarantine_path)
    return archive_audit(classified)


def detect_changed_games(store: GameStore, crawled_games: DataFrame) -> DataFrame:
    """Return new or changed games with their `action`. Compares digests, so stored PGNs are not read."""
    stored = (
        store.read()
        .select("uuid", "month_key", "digest")
        .toDF("uuid", "stored_month", "stored_digest")
    )
    joined = store.with_digest(dedup_games(crawled_games)).join(stored, "uuid", "left")
    return joined.filter(~F.col("digest").eqNullSafe(F.col("stored_digest"))).select(
        "uuid",
        F.coalesce("stored_month", "month_key").alias("month_key"),
        "pgn",
        F.when(F.isnull("stored_month"), "inserted")
        .otherwise("updated")
        .alias("action"),
    )


def upsert_games(
    store: GameStore, crawled_games: DataFrame, staging_dir: str
) -> tuple[DataFrame, list[str]]:
    """Upsert crawled games into a store keyed by `uuid`.

    New games are inserted. Existing games whose PGN differs are updated and stay in their month partition.
    Returns those games with their `action`, and the changed months, whose statistics must be recomputed.

    Only the changed months are rewritten. They are fully staged in `staging_dir` first, so rerunning with
    the same directory resumes an interrupted upsert. If the previous upsert finished, a new one starts.
    """
    spark = store.spark
    stages = Stages.of_run(store.spark, staging_dir, "publish", store=store.root)
    changes_path = f"{stages.folder}/changes"
    months_path = f"{stages.folder}/months"

    def stage_changes() -> list[str]:
        store.check_finished()
        changes = overwrite_table(
            detect_changed_games(store, crawled_games), changes_path
        )
        months = collect_month_keys(changes)
        updated_ids = changes.filter(F.col("action") == "updated").select("uuid")
        unchanged = (
            store.read(months)
            .join(updated_ids, "uuid", "left_anti")
            .withColumn("action", F.lit("unchanged"))
        )
        overwrite_table(unchanged.drop("digest").unionByName(changes), months_path)
        return months

    months = stages.once("prepare", stage_changes)
    stages.once(
        "publish",
        lambda: store.overwrite(
            spark.read.schema(_CHANGES_SCHEMA).parquet(months_path), months
        ),
    )
    log.info("games changed in %s; these months need new statistics", months)
    return spark.read.schema(_CHANGES_SCHEMA).parquet(changes_path), months
