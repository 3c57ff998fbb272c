"""Monthly job that aggregates each month's games into occurrence counts and results per position."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.games import dedup_within_months
from plyworks.operators.replay import replay_games
from plyworks.operators.roster import DEFAULT_TITLES, validate_titles
from plyworks.operators.statistics import (
    STATS_SCHEMA,
    monthly_stats,
    compute_monthly_stats_and_rejects,
)
from plyworks.plans.collection import collect_games, collect_roster
from plyworks.plans.stages import Stages
from plyworks.sources.csv_files import read_written_roster
from plyworks.sources.monthly import GameFiles, MonthlyTable, validate_months, month_key
from plyworks.sources.tables import read_table

log = logging.getLogger(__name__)


def open_stats_store(spark: SparkSession, root: str) -> MonthlyTable:
    return MonthlyTable(spark, root, STATS_SCHEMA)


def open_quarantine_store(spark: SparkSession, root: str) -> MonthlyTable:
    return MonthlyTable(
        spark, root, "uuid string, pgn string, reason string, ply int, move string"
    )


def replay_months(copies: DataFrame, months: Sequence[str]) -> DataFrame:
    """Deduplicate games within each of the given months and replay them."""
    return replay_games(
        dedup_within_months(
            copies.filter(F.col("month_key").isin(validate_months(months)))
        )
    )


def build_months(
    copies: DataFrame,
    months: Sequence[str],
    store: MonthlyTable,
    quarantine: MonthlyTable | None = None,
    **metadata: int,
) -> dict[str, int]:
    """Overwrite the statistics for the given months and return the position count per month.

    `copies` holds collected games with `uuid`, `pgn` and `month_key`, and may contain duplicates. If
    `quarantine` is given (see `open_quarantine_store`), games that cannot be fully replayed are written
    there; both outputs come from a single replay.
    """
    replayed = replay_months(copies, months)
    if quarantine:
        stats_and_rejects = compute_monthly_stats_and_rejects(replayed).persist()
        try:
            rejected = stats_and_rejects.filter(F.isnull("position")).select(
                "month_key", "rejected.*"
            )
            log.info("games quarantined: %s", quarantine.overwrite(rejected, months))
            position_counts = store.overwrite(
                stats_and_rejects.filter(F.isnotnull("position")), months, **metadata
            )
        finally:
            stats_and_rejects.unpersist()
    else:
        position_counts = store.overwrite(monthly_stats(replayed), months, **metadata)
    log.info("positions written to %s: %s", store.root, position_counts)
    return position_counts


def rebuild_month(
    copies: DataFrame,
    year: int,
    month: int,
    store: MonthlyTable,
    quarantine: MonthlyTable | None = None,
) -> int:
    """Recompute one month, e.g. to include late-arriving games. Other months' files are left untouched."""
    key = month_key(year, month)
    return build_months(copies, [key], store, quarantine)[key]


def backfill(
    copies: DataFrame,
    months: Sequence[str],
    store: MonthlyTable,
    months_per_step: int = 3,
) -> list[str]:
    """Build the months that are not yet complete, oldest first, and return them.

    An interruption loses at most one batch. Each month's marker records the `run` number that completed it.
    """
    markers = store.finished()
    run_number = 1 + max(
        (marker.get("run", 0) for marker in markers.values()), default=0
    )
    pending = [month for month in validate_months(months) if month not in markers]
    for start in range(0, len(pending), months_per_step):
        build_months(
            copies, pending[start : start + months_per_step], store, run=run_number
        )
    return pending


def run_monthly_stats_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    months: Sequence[str],
    titles: Sequence[str] = DEFAULT_TITLES,
) -> dict[str, int]:
    """Run the pipeline from title lists to monthly statistics and return the row count at each stage.

    Writes `roster`, `games`, `quarantine` and `stats` under `output_dir`, which can be reused across runs:
    each run overwrites the roster and its own months. Rerunning an interrupted job with the same arguments
    resumes from the first incomplete stage.
    """
    titles, months = validate_titles(titles), validate_months(months)
    stages = Stages.of_run(
        spark, output_dir, "stats", data_dir=data_dir, titles=titles, months=months
    )
    roster_path = f"{output_dir}/roster"
    game_files = GameFiles(spark, f"{output_dir}/games")

    def run_roster_stage() -> int:
        return collect_roster(
            read_table(spark, data_dir, "title_lists"), roster_path, titles
        )

    def run_games_stage() -> dict[str, int]:
        archives = read_table(spark, data_dir, "player_archives")
        return collect_games(
            archives, read_written_roster(spark, roster_path), game_files, months
        )

    def run_stats_stage() -> int:
        stores = open_stats_store(spark, f"{output_dir}/stats"), open_quarantine_store(
            spark, f"{output_dir}/quarantine"
        )
        return sum(build_months(game_files.read(months), months, *stores).values())

    counts = {
        "players": stages.once("roster", run_roster_stage),
        "games": stages.once("games", run_games_stage)["games"],
        "positions": stages.once("stats", run_stats_stage),
    }
    log.info("finished %s: %s", output_dir, counts)
    return counts
