"""Queries that export, import, clean and profile labelled positions, and convert them to training examples."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import examples, labels
from plyworks.operators.statistics import merge_stats
from plyworks.plans import datasets
from plyworks.queries.inputs import round_trip_csv
from plyworks.sources.csv_files import read_labelled
from plyworks.sources.scratch import new_folder
from plyworks.sources.tables import read_table


def _read_train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_positions")


def export_frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export historical positions with more than ten occurrences to a single CSV file, and return its rows.

    Columns: position, total, result.
    """
    path = new_folder(spark, "frequent-positions")
    datasets.export_frequent(
        merge_stats(read_table(spark, data_dir, "stats_history")),
        path,
        single_file=True,
    )
    return read_labelled(spark, path)


def read_labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled CSV files with differing column orders into a single typed table.

    Columns: file_id, record_no, position, total, result.
    """
    files_df = read_table(spark, data_dir, "labelled_files")
    return datasets.import_labelled_files(
        files_df, new_folder(spark, "incomplete-files")
    )


def clean_training_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the training file, dropping rows with malformed positions, and return the remaining rows.

    Columns: row_id, position, total, result.
    """
    path = new_folder(spark, "cleaned-positions")
    datasets.clean_labelled_positions(
        round_trip_csv(spark, data_dir, "train_positions"), path
    )
    return read_labelled(spark, path)


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the test labels.

    Columns: n, mean, stddev, minimum, q25, q50, q75, maximum.
    """
    return labels.summarize_labels(read_table(spark, data_dir, "test_positions"))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the test labels with 20 equal-width bins.

    Columns: bin, lower_edge, upper_edge, n.
    """
    return labels.compute_label_histogram(read_table(spark, data_dir, "test_positions"))


def approx_label_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the training labels in a single pass, without sorting.

    Columns: pct, quantile, n.
    """
    return labels.approx_label_quantiles(_read_train_positions(spark, data_dir))


def halfkp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training position as the evaluator's two sparse lists of HalfKP (king, piece, square) features.

    Columns: row_id, white_idx, black_idx.
    """
    return examples.with_features(_read_train_positions(spark, data_dir)).select(
        "row_id", "white_idx", "black_idx"
    )


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training examples, each with two feature lists and a label.

    Columns: row_id, white_idx, black_idx, label.
    """
    examples_df, _ = datasets.write_examples(
        _read_train_positions(spark, data_dir), new_folder(spark, "examples")
    )
    return examples_df


def epoch_batches(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Shuffle the training examples for each of five epochs and assign them to batches of 32.

    Columns: epoch, row_id, batch_no, slot.
    """
    return examples.assign_epoch_batches(
        examples.trainable(_read_train_positions(spark, data_dir)), seed
    )


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which evaluator features occur in the training data, and how often.

    Columns: side, feature, examples, mean_label.
    """
    return examples.compute_feature_usage(
        examples.build_training_examples(_read_train_positions(spark, data_dir))
    )
