"""Parse, clean and profile labelled positions: tables with a `position` and its label, `result`."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions import fen
from plyworks.functions.text import (
    split_csv_record,
    parse_finite_double,
    is_finite,
    unquote,
    parse_integer,
)
from plyworks.operators.rows import explode_with_index, report, select_values_at_ranks


def _split_csv_files(files: DataFrame) -> DataFrame:
    """Split each file into header `names` and data `records`, dropping the byte order mark and empty lines."""
    lines = F.array_remove(F.split("content", "\\A\ufeff|\r?\n"), "")
    names = F.transform(split_csv_record(F.get("lines", 0)), unquote)
    records = F.slice("lines", 2, F.array_size("lines"))
    return files.withColumn("lines", lines).withColumns(
        {"names": names, "records": records}
    )


def parse_labelled_files(files: DataFrame) -> DataFrame:
    """Parse whole CSV files into one typed row per record. Column order may differ between files."""
    columns = ("position", "total", "result")
    col_indices = [
        (F.array_position("names", name).cast("int") - 1).alias(name)
        for name in columns
    ]
    records = explode_with_index(
        _split_csv_files(files).select("file_id", "records", *col_indices),
        "records",
        "at",
        "record",
    )
    raw_fields = records.withColumn("fields", split_csv_record("record")).select(
        "file_id",
        (F.col("at") + 1).alias("record_no"),
        *(unquote(F.get("fields", name)).alias(name) for name in columns),
    )
    return raw_fields.withColumns(
        {
            "position": F.nullif("position", F.lit("")),
            "total": parse_integer("total"),
            "result": parse_finite_double("result"),
        }
    )


def incomplete_files(files: DataFrame) -> DataFrame:
    """Return the files whose header is missing `position` or `result`, listing the missing columns in `lacks`."""
    missing_cols = F.array_except(F.lit(["position", "result"]), "names")
    return (
        _split_csv_files(files)
        .select("file_id", "file_name", missing_cols.alias("lacks"))
        .filter(F.array_size("lacks") > 0)
    )


def valid_positions(labelled: DataFrame) -> DataFrame:
    """Filter to rows whose `position` is a well-formed FEN, keeping all columns."""
    return labelled.filter(fen.is_valid("position"))


def _filter_finite_labels(labelled: DataFrame) -> DataFrame:
    return labelled.select("result").filter(is_finite("result"))


def summarize_labels(labelled: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact interpolated quartiles of the finite labels.

    Spark's `percentile` would collect every distinct label in one task, so quartiles are selected by rank instead.
    """
    labels = _filter_finite_labels(labelled)
    agg_funcs = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    count, mean, stddev, low, high = labels.agg(
        *(agg_func("result") for agg_func in agg_funcs)
    ).first()
    quartiles = [None] * 3
    if count:
        ranks = [quantile * (count - 1) for quantile in (0.25, 0.5, 0.75)]
        value_by_rank = select_values_at_ranks(
            labels,
            "result",
            [*map(math.floor, ranks), *map(math.ceil, ranks)],
            low,
            high,
        )
        quartiles = [
            value_by_rank[math.floor(rank)] * (1 - rank % 1)
            + value_by_rank[math.ceil(rank)] * (rank % 1)
            for rank in ranks
        ]
    return report(
        labelled.sparkSession,
        [(count, mean, stddev, low, *quartiles, high)],
        "n bigint, mean double, stddev double, minimum double, q25 double, q50 double, q75 double, maximum double",
    )


def compute_label_histogram(labelled: DataFrame, bins: int = 20) -> DataFrame:
    """Count the finite labels in equal-width bins over their range. Only the last bin includes its upper edge.

    Labels are compared directly with the reported edges. `width_bucket` uses division instead, and its
    rounding puts many small-sample means, such as 0.3, in the wrong bin.
    """
    labels = _filter_finite_labels(labelled)
    spark = labelled.sparkSession
    schema = "bin int, lower_edge double, upper_edge double, n bigint"
    low, high = labels.agg(F.min("result"), F.max("result")).first()
    if low is None:
        return report(spark, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + i * ((high - low) / bins) for i in range(bins)] + [high]
    edges_at_or_below = F.filter(
        F.lit(edges[1:-1]).cast("array<double>"), lambda edge: edge <= F.col("result")
    )
    counts = labels.groupBy(F.size(edges_at_or_below).alias("bin")).count()
    empty_bins = report(
        spark, [(i, edges[i], edges[i + 1], 0) for i in range(bins)], schema
    )
    return (
        empty_bins.join(counts, "bin", "left")
        .withColumn("n", F.coalesce("count", "n"))
        .drop("count")
    )


def approx_label_quantiles(
    labelled: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of the finite labels in one pass, with a rank error of about 1 / `accuracy`."""
    summary = _filter_finite_labels(labelled).agg(
        F.percentile_approx(
            "result", [pct / 100 for pct in percentiles], accuracy
        ).alias("quantiles"),
        F.count("*").alias("n"),
    )
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct")
    )
    return exploded.select("pct", F.get("quantiles", "at").alias("quantile"), "n")
