"""Readers and writers for the three CSV formats: the roster, monthly game files and labelled positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.text import count_char
from plyworks.operators.roster import parse_roster_usernames
from plyworks.sources.files import observe_row_count

GAMES_SCHEMA = "uuid string, pgn string"
LABELLED_COLUMN_TYPES = {"row_id": "bigint", "total": "bigint", "result": "double"}

# Standard, lossless CSV. By default Spark would escape quotes with backslashes, trim
# whitespace, and drop NUL characters from fields that contain a quote.
_BASE_CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark infers the record separator from a file's first line break. Without a header, that may be inside a field.
_HEADERLESS_CSV_OPTIONS = _BASE_CSV_OPTIONS | {"lineSep": "\n"}
GAMES_CSV_OPTIONS = _HEADERLESS_CSV_OPTIONS | {"quoteAll": "true"}

# Without a custom `nullValue`, the reader also parses quoted empty strings as null.
_NULL_SENTINEL = "\0null\0"


def write_roster(roster_df: DataFrame, path: str) -> int:
    """Overwrite a roster with `name,0,0` records and return the row count."""
    records_df = roster_df.select(
        "username", F.lit(0).alias("c1"), F.lit(0).alias("c2")
    )
    return observe_row_count(
        records_df,
        lambda df: df.write.options(**_HEADERLESS_CSV_OPTIONS).csv(
            path, mode="overwrite"
        ),
    )


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Parse the `username` from each line of a possibly hand-edited roster. Malformed lines do not affect others."""
    return parse_roster_usernames(spark.read.text(path).toDF("line"))


def read_written_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_roster` output losslessly, including names with line breaks. `c1` and `c2` are placeholders."""
    records_df = (
        spark.read.schema("username string, c1 string, c2 string")
        .options(**_HEADERLESS_CSV_OPTIONS)
        .csv(path)
    )
    return records_df.withColumns(
        {name: F.col(name).try_cast("int") for name in ("c1", "c2")}
    ).fillna("")


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """Read a game file or a directory, such as one `GameFiles` partition. Each file is read by a single task."""
    return (
        spark.read.schema(GAMES_SCHEMA)
        .options(**GAMES_CSV_OPTIONS)
        .csv(path)
        .fillna("")
    )


def write_labelled(labelled_df: DataFrame, path: str, single_file: bool = False) -> int:
    """Overwrite a directory with CSV files that include a header, and return the row count.

    Use `single_file` for tools that cannot read a directory. Only the final write stage then runs
    as a single task.
    """
    output_df = labelled_df.repartition(1) if single_file else labelled_df
    return observe_row_count(
        output_df,
        lambda df: df.write.options(**_BASE_CSV_OPTIONS).csv(
            path, mode="overwrite", header=True
        ),
    )


def read_labelled(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read CSV files with the same header, resolving columns by name. Malformed numbers become null.

    Large files are split across tasks unless they are `multiline`, i.e. a quoted field contains a line break.
    If `multiline` is None, it is detected by first scanning the lines in parallel for unbalanced quotes.
    """
    if multiline is None:
        # A leading U+FEFF (BOM) is stripped at the start of a split, so such records also prevent splitting.
        is_unsplittable = (count_char("value", '"') % 2 == 1) | F.col(
            "value"
        ).startswith("\ufeff")
        multiline = spark.read.text(path).filter(is_unsplittable).count() > 0
    reader = spark.read.options(**_BASE_CSV_OPTIONS).option("multiLine", multiline)
    raw_df = reader.csv(
        path, header=True, enforceSchema=False, nullValue=_NULL_SENTINEL
    )
    if missing_cols := [
        name for name in ("position", "result") if name not in raw_df.columns
    ]:
        raise ValueError(f"the header of {path} lacks {' and '.join(missing_cols)}")
    numeric_cols = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in LABELLED_COLUMN_TYPES.items()
        if name in raw_df.columns
    }
    return raw_df.withColumns(numeric_cols)
