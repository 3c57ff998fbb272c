"""Extract the tags, main line and outcome of a game in Portable Game Notation (PGN).

A game is a header of `[Name "value"]` lines followed by its move text. Repeated regex groups use
possessive quantifiers, so input of any length is matched without recursion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEADER_PATTERN = r"\A(?:(?:\[[^\n]*|[ \t\r]*)(?:\n|\z))*+"
_TAG_LINE_PATTERN = r'\n\[{name}[ \t\r]+"([^\n]*)"\][ \t\r]*+(?![^\n])'
_TAG_NAME_PATTERN = "([A-Za-z0-9_]+)"

_COMMENT_PATTERN = r"\{[^}]*\}?|;[^\n]*"
_TOKEN_CHAR_PATTERN = r"[^ \t\r\n{;)!?$]"
_RESULT_PATTERN = rf"(?:1-0|0-1|1/2-1/2|\*)(?!{_TOKEN_CHAR_PATTERN})"
# Whitespace, unmatched parentheses, annotations, comments and move numbers.
_SEPARATOR_PATTERN = rf"[ \t\r\n)!?]+|{_COMMENT_PATTERN}|(?<!\.)[0-9]+\.+|\$[0-9]*"
# Fast path: most separators are one clock comment and one move number. Trying that first cuts runtime by a third.
_COMMON_SEPARATOR_PATTERN = r"(?> \{[^}]*\} [0-9]+\.+ |)"


def header(pgn: Column | str) -> Column:
    """Extract the leading lines that are blank or start with `[`, each preceded by a newline."""
    return F.concat(F.lit("\n"), F.regexp_extract(pgn, _HEADER_PATTERN, 0))


def tag(header_text: Column | str, name: str) -> Column:
    """Extract a tag's value from a `header`: the last value if the tag is repeated, null if it is missing."""
    values = F.regexp_extract_all(
        header_text, F.lit(_TAG_LINE_PATTERN.format(name=name)), 1
    )
    return F.try_element_at(values, F.lit(-1))


def extract_tag_names(header_text: Column | str) -> Column:
    """Extract all tag names from a `header`, in order and including duplicates."""
    return F.regexp_extract_all(
        header_text, F.lit(_TAG_LINE_PATTERN.format(name=_TAG_NAME_PATTERN)), 1
    )


def extract_tag_values(header_text: Column | str) -> Column:
    """Extract all tag values, in the same order as `extract_tag_names`."""
    return F.regexp_extract_all(
        header_text, F.lit(_TAG_LINE_PATTERN.format(name=_TAG_NAME_PATTERN)), 2
    )


def _strip_variations(move_text: Column) -> Column:
    """Split the text before each parenthesis outside comments, and concatenate the segments at nesting depth 0."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        depth = F.when(segment.startswith("("), acc["depth"] + 1).otherwise(
            F.greatest(acc["depth"] - 1, F.lit(0))
        )
        main_line = F.when(depth == 0, F.concat(acc["kept"], segment)).otherwise(
            acc["kept"]
        )
        return F.struct(depth.alias("depth"), main_line.alias("kept"))

    segments = F.regexp_extract_all(
        F.regexp_replace(move_text, _COMMENT_PATTERN, " "), F.lit("[()]?[^()]*"), 0
    )
    initial_value = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"))
    return F.aggregate(segments, initial_value, merge_segment, lambda acc: acc["kept"])


def extract_main_line(pgn: Column | str, header_text: Column | str) -> Column:
    """Extract the text after the `header`, without variations at any depth. An unclosed variation runs to the end."""
    move_text = F.substr(pgn, F.length(header_text))
    return F.when(F.contains(pgn, F.lit("(")), _strip_variations(move_text)).otherwise(
        move_text
    )


def moves(main_line: Column | str) -> Column:
    """Extract the non-result tokens of a main line verbatim, in a single pass and without checking legality."""
    return F.regexp_extract_all(
        main_line,
        F.lit(
            rf"\G{_COMMON_SEPARATOR_PATTERN}(?:{_SEPARATOR_PATTERN}|{_RESULT_PATTERN})*+({_TOKEN_CHAR_PATTERN}+)"
        ),
        1,
    )


def closing_result(main_line: Column | str) -> Column:
    """Extract the last result token of a main line, or null if there is none."""
    next_result_pattern = rf"\G(?:{_SEPARATOR_PATTERN}|(?!{_RESULT_PATTERN}){_TOKEN_CHAR_PATTERN}+{_COMMON_SEPARATOR_PATTERN})*+({_RESULT_PATTERN})"
    return F.try_element_at(
        F.regexp_extract_all(main_line, F.lit(next_result_pattern), 1), F.lit(-1)
    )


def outcome(header_text: Column | str, main_line: Column | str) -> Column:
    """Return 1 if White won, -1 if Black won, else 0. Falls back to `closing_result` if the tag is missing or `*`."""
    result = F.coalesce(
        F.nullif(tag(header_text, "Result"), F.lit("*")), closing_result(main_line)
    )
    outcome_by_result = F.create_map(F.lit("1-0"), F.lit(1), F.lit("0-1"), F.lit(-1))
    return F.coalesce(F.try_element_at(outcome_by_result, result), F.lit(0))


def rating(header_text: Column | str, tag_name: str) -> Column:
    """Parse a rating tag as an integer; null unless it is one to nine digits."""
    return F.regexp_extract(tag(header_text, tag_name), r"\A[0-9]{1,9}\z", 0).try_cast(
        "int"
    )


def mean_rating(white_rating: Column, black_rating: Column) -> Column:
    return F.floor((white_rating + black_rating) / 2).cast("int")


def ended_at(header_text: Column | str) -> Column:
    """Parse the EndDate and EndTime tags as a UTC timestamp; null unless both are valid and complete."""
    date = F.regexp_extract(
        tag(header_text, "EndDate"), r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z", 0
    )
    time = F.regexp_extract(
        tag(header_text, "EndTime"), r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z", 0
    )
    iso_timestamp = F.concat(F.translate(date, ".", "-"), F.lit("T"), time, F.lit("Z"))
    return F.regexp_extract(iso_timestamp, r"\A.{20}\z", 0).try_cast("timestamp_ltz")
