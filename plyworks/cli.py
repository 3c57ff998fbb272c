"""Run the jobs from the command line, one step at a time or all together."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plyworks.functions.outcomes import FREQUENCY_THRESHOLD
from plyworks.operators.labels import compute_label_histogram, summarize_labels
from plyworks.operators.roster import DEFAULT_TITLES, TITLES
from plyworks.operators.statistics import STATS_SCHEMA, merge_stats, get_top_positions
from plyworks.operators.training import Settings, Trainer
from plyworks.operators.weights import DEFAULT_WIDTH
from plyworks.plans import collection, datasets, merging, monthly, training
from plyworks.session import session_builder
from plyworks.sources import csv_files, downloads
from plyworks.sources.files import validate_no_input_overlap
from plyworks.sources.monthly import GameFiles
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table


def land(spark: SparkSession, table: str, folder: str, data_dir: str) -> None:
    """Ingest a folder of downloaded files into a landing table, which must not already exist."""
    downloads.READERS[table](spark, folder).write.parquet(f"{data_dir}/{table}.parquet")


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    months: list[str],
    titles: list[str],
) -> None:
    """Run the restartable pipeline from title lists to monthly statistics."""
    print(
        monthly.run_monthly_stats_pipeline(spark, data_dir, output_dir, months, titles)
    )


def roster(
    spark: SparkSession, data_dir: str, roster_path: str, titles: list[str]
) -> None:
    """Write the roster of titled players."""
    validate_no_input_overlap(spark, roster_path, data_dir)
    collection.collect_roster(
        read_table(spark, data_dir, "title_lists"), roster_path, titles
    )


def games(
    spark: SparkSession,
    data_dir: str,
    roster_path: str,
    games_dir: str,
    months: list[str],
) -> None:
    """Write the roster players' rated games as monthly game files."""
    archives = read_table(spark, data_dir, "player_archives")
    players = csv_files.read_roster(spark, roster_path)
    collection.collect_games(archives, players, GameFiles(spark, games_dir), months)


def stats(
    spark: SparkSession,
    games_path: str,
    month: str,
    stats_dir: str,
    quarantine: str | None,
) -> None:
    """Overwrite one month's statistics with those computed from a game file or a folder of game files."""
    raw_games = csv_files.read_games(spark, games_path).withColumn(
        "month_key", F.lit(month)
    )
    quarantine_store = (
        monthly.open_quarantine_store(spark, quarantine) if quarantine else None
    )
    monthly.build_months(
        raw_games, [month], monthly.open_stats_store(spark, stats_dir), quarantine_store
    )


def backfill(spark: SparkSession, games_dir: str, stats_dir: str) -> None:
    """Build the statistics of every month that has game files but no finished statistics yet."""
    game_files = GameFiles(spark, games_dir)
    monthly.backfill(
        game_files.read(),
        list(game_files.finished()),
        monthly.open_stats_store(spark, stats_dir),
    )


def merge(
    spark: SparkSession, stats_dir: str, merged_path: str, months: list[str] | None
) -> None:
    """Merge all months of statistics, or those listed, into one table."""
    validate_no_input_overlap(spark, merged_path, stats_dir)
    store = monthly.open_stats_store(spark, stats_dir)
    if months:
        merging.merge_months(store, months, merged_path)
    else:
        merging.merge_all_months(store, merged_path)


def export(
    spark: SparkSession, tables: list[str], csv_path: str, above: int, single_file: bool
) -> None:
    """Export the frequent positions of one or more Parquet tables of statistics as labelled CSV."""
    validate_no_input_overlap(spark, csv_path, *tables)
    stats_df = spark.read.schema(STATS_SCHEMA).parquet(*tables)
    datasets.export_frequent(merge_stats(stats_df), csv_path, above, single_file)
    get_top_positions(csv_files.read_labelled(spark, csv_path)).show(truncate=False)


def profile(spark: SparkSession, csv_path: str) -> None:
    """Show the summary and histogram of the labels in labelled CSV."""
    labelled_df = csv_files.read_labelled(spark, csv_path)
    summarize_labels(labelled_df).show()
    compute_label_histogram(labelled_df).orderBy("bin").show()


def clean(spark: SparkSession, csv_path: str, cleaned_path: str) -> None:
    """Copy labelled CSV without the rows whose position is malformed."""
    validate_no_input_overlap(spark, cleaned_path, csv_path)
    datasets.clean_labelled_positions(
        csv_files.read_labelled(spark, csv_path), cleaned_path
    )


def train(
    spark: SparkSession, csv_path: str, weights_path: str, width: int, **settings: float
) -> None:
    """Train an evaluator on labelled CSV and store its weights."""
    validate_no_input_overlap(spark, weights_path, csv_path)
    labelled_df = csv_files.read_labelled(spark, csv_path)
    if "row_id" not in labelled_df.columns:
        labelled_df = labelled_df.withColumn("row_id", F.monotonically_increasing_id())
    examples, _ = datasets.write_examples(labelled_df, new_folder(spark, "examples"))
    training.train_network(Trainer(examples, Settings(**settings)), weights_path, width)


def evaluate(
    spark: SparkSession, csv_path: str, weights_path: str, model_name: str | None
) -> None:
    """Evaluate a saved model on labelled CSV."""
    print(
        training.evaluate_stored(
            csv_files.read_labelled(spark, csv_path), weights_path, model_name
        ).asDict()
    )


def query(
    spark: SparkSession, name: Callable, data_dir: str, output: str | None
) -> None:
    """Run a predefined query, such as positions.top_positions, and show it or write it as Parquet."""
    result = name(spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _query_named(name: str) -> Callable:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"plyworks.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"there is no query {name} in plyworks.queries"
        ) from None


# argparse settings for each command parameter that is not a plain positional string.
_POSITIONAL_ARGS = {
    "table": dict(choices=downloads.READERS),
    "tables": dict(nargs="+"),
    "name": dict(type=_query_named),
}
_OPTIONS = {
    "titles": dict(nargs="+", choices=TITLES, default=DEFAULT_TITLES),
    "months": dict(nargs="+", metavar="YYYY-MM"),
    "quarantine": dict(
        help="a folder for the games that cannot be replayed to the end"
    ),
    "above": dict(
        type=int,
        default=FREQUENCY_THRESHOLD,
        help="keep positions with more occurrences than this",
    ),
    "single_file": dict(action="store_true"),
    "width": dict(type=int, default=DEFAULT_WIDTH),
    "model_name": dict(help="needed if the table holds several networks"),
    "output": dict(help="a new folder for the result"),
}
_TRAINING_OPTION_TYPES = {
    "seed": int,
    "epochs": int,
    "batch_size": int,
    "learning_rate": float,
    "shards": int,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plyworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (
        land,
        run,
        roster,
        games,
        stats,
        backfill,
        merge,
        export,
        profile,
        clean,
        train,
        evaluate,
        query,
    ):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in inspect.getfullargspec(job).args[1:]:
            if name in _OPTIONS:
                required = name == "months" and job is not merge
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", required=required, **_OPTIONS[name]
                )
            else:
                subparser.add_argument(name, **_POSITIONAL_ARGS.get(name, {}))
    for name, option_type in _TRAINING_OPTION_TYPES.items():
        subparsers.choices["train"].add_argument(
            f"--{name.replace('_', '-')}", type=option_type, default=argparse.SUPPRESS
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plyworks").setLevel(logging.INFO)
    arguments.pop("job")(session_builder().getOrCreate(), **arguments)
