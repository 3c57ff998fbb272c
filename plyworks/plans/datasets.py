"""Build the evaluator's training and test datasets from position statistics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import fen
from plyworks.functions.outcomes import FREQUENCY_THRESHOLD
from plyworks.operators.archives import (
    parse_archives,
    extract_rated_games,
    filter_archives_by_roster,
)
from plyworks.operators.examples import has_features, build_training_examples
from plyworks.operators.labels import (
    incomplete_files,
    parse_labelled_files,
    valid_positions,
)
from plyworks.operators.replay import replay_games
from plyworks.operators.statistics import frequent_positions, merge_stats
from plyworks.plans.monthly import build_months, open_stats_store
from plyworks.sources.csv_files import write_labelled
from plyworks.sources.files import observe_row_count, overwrite_table
from plyworks.sources.monthly import collect_month_keys

log = logging.getLogger(__name__)


def export_frequent(
    stats: DataFrame,
    path: str,
    threshold: int = FREQUENCY_THRESHOLD,
    single_file: bool = False,
) -> int:
    """Overwrite a labelled CSV export with the frequent positions in merged statistics and return the row count."""
    row_count = write_labelled(
        frequent_positions(stats, threshold).select("position", "total", "result"),
        path,
        single_file,
    )
    log.info("exported %d positions to %s", row_count, path)
    return row_count


def clean_labelled_positions(labelled: DataFrame, path: str) -> dict[str, int]:
    """Overwrite a labelled CSV with the rows that have a valid position. Return the `kept` and `dropped` counts."""
    counts = {}
    input_count = observe_row_count(
        labelled,
        lambda df: counts.update(kept=write_labelled(valid_positions(df), path)),
    )
    counts["dropped"] = input_count - counts["kept"]
    log.info("cleaned into %s: %s", path, counts)
    return counts


def import_labelled_files(files: DataFrame, report_path: str) -> DataFrame:
    """Parse whole CSV files into records. Files missing a position or result column are listed at `report_path`."""
    if incomplete_count := observe_row_count(
        incomplete_files(files), lambda df: overwrite_table(df, report_path)
    ):
        log.warning(
            "%d files lack a position or result column; see %s",
            incomplete_count,
            report_path,
        )
    return parse_labelled_files(files)


def write_examples(
    labelled: DataFrame, path: str, key_col: str = "row_id"
) -> tuple[DataFrame, int]:
    """Materialize the training examples for reuse across epochs. Return them and the number of dropped rows."""
    examples = overwrite_table(build_training_examples(labelled, [key_col]), path)
    dropped_count = labelled.count() - examples.count()
    log.info("wrote the examples to %s and dropped %d rows", path, dropped_count)
    return examples, dropped_count


def _funnel_metrics(threshold: int) -> list[Column]:
    """Return aggregates that count all positions and those that pass each training filter."""
    is_frequent = F.col("total") > threshold
    squares = fen.squares("position")
    return [
        F.count("position").alias("positions"),
        F.count_if(is_frequent).alias("frequent_positions"),
        F.count_if(is_frequent & fen.is_valid("position")).alias("valid_positions"),
        F.count_if(is_frequent & has_features(squares)).alias("trainable_positions"),
    ]


def build_examples_from_games(
    raw_games: DataFrame,
    history: DataFrame,
    output_dir: str,
    threshold: int = FREQUENCY_THRESHOLD,
) -> tuple[DataFrame, dict[str, int]]:
    """Write `monthly` statistics for new games, `merged` statistics including the history, and `examples`.

    Returns the examples and the counts of distinct, frequent, valid and trainable positions.
    """
    store = open_stats_store(raw_games.sparkSession, f"{output_dir}/monthly")
    months = collect_month_keys(raw_games)
    build_months(raw_games, months, store)
    merged = overwrite_table(
        merge_stats(store.read(months), history), f"{output_dir}/merged"
    )
    examples = build_training_examples(
        frequent_positions(merged, threshold), ["position", "total"]
    )
    counts = merged.agg(*_funnel_metrics(threshold)).first().asDict()
    log.info("positions on the way to %s/examples: %s", output_dir, counts)
    return overwrite_table(examples, f"{output_dir}/examples"), counts


def compute_stage_counts(
    roster: DataFrame, archives: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the row count `n` at each `stage` from the roster to trainable positions, without writing output.

    Game counts are carried on each game's first row, so the archives are read and replayed only once.
    """
    raw_games = extract_rated_games(
        parse_archives(filter_archives_by_roster(archives, roster))
    )
    games = raw_games.groupBy("uuid").agg(
        F.max("pgn").alias("pgn"), F.count("*").alias("copies")
    )
    plies = replay_games(games).select(
        "copies", F.posexplode_outer("positions").alias("ply", "position")
    )
    first_ply_copies = F.when(F.coalesce("ply", F.lit(0)) == 0, F.col("copies"))
    position_counts = plies.groupBy("position").agg(
        F.count("position").alias("total"),
        F.sum(first_ply_copies).alias("games"),
        F.count(first_ply_copies).alias("distinct_games"),
    )
    combined = position_counts.unionByName(
        roster.select(F.lit(1).alias("players")), allowMissingColumns=True
    )
    stage_sums = [
        F.sum(stage).alias(stage) for stage in ("players", "games", "distinct_games")
    ]
    counts = combined.agg(
        *stage_sums, F.sum("total").alias("occurrences"), *_funnel_metrics(threshold)
    ).fillna(0)
    return counts.unpivot([], counts.columns, "stage", "n")
