"""String column helpers for whitespace, player names, numbers and CSV records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]"
NON_WHITESPACE_PATTERN = r"[^ \t\r\n]"

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_LOW_ORDER_DIGITS = 15
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_blank(text: Column | str) -> Column:
    return ~F.rlike(text, F.lit(NON_WHITESPACE_PATTERN))


def count_char(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def pack_short_string(text: Column | str) -> Column:
    """Encode up to seven ASCII characters as an order-preserving bigint. Longer input fails the job.

    Spark needs a sort-based aggregation for the min or max of a string per group, but not of a number.
    """
    length_check = F.when(
        F.octet_length(text) > 7,
        F.raise_error(F.concat(F.lit("too long to be packed: "), text)),
    )
    return length_check.otherwise(
        F.conv(F.hex(F.rpad(text, 7, " ")), 16, 10).cast("bigint")
    )


def unpack_short_string(packed: Column | str) -> Column:
    return F.rtrim(F.unhex(F.hex(packed)).cast("string"))


def normalize_username(name: Column | str) -> Column:
    """Normalize an account name for comparison by trimming whitespace and lowercasing it."""
    return F.lower(F.btrim(name, F.lit(WHITESPACE_CHARS)))


def normalize_player_name(name: Column | str) -> Column:
    """Apply `normalize_username` to a name from a game's tags; null if the name is blank or `?`."""
    normalized = normalize_username(name)
    return F.when(~normalized.isin("", "?"), normalized)


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z", 1
    )


def parse_integer(text: Column | str) -> Column:
    """Parse a signed integer, or return null. Stricter than a cast, which also accepts forms such as `1.0`."""
    return _extract_full_match(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_finite_double(text: Column | str) -> Column:
    """Parse a finite decimal number, or return null. Stricter than a cast, which also accepts `NaN` and `1d`."""
    number = _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")
    return F.when(is_finite(number), number)


def parse_big_integer(digits: Column, least: int = 0) -> Column:
    """Parse digits of any length into a high-order string `head` and a low-order bigint `tail`, with minimum value `least`."""
    head = F.regexp_replace(
        F.left(digits, F.length(digits) - _LOW_ORDER_DIGITS), r"\A0++", ""
    )
    tail = F.right(digits, F.lit(_LOW_ORDER_DIGITS)).try_cast("bigint")
    return F.struct(
        head.alias("head"), F.greatest(tail, F.when(head == "", least)).alias("tail")
    )


def add_to_big_integer(number: Column, increment: Column) -> Column:
    """Add a small increment to a `parse_big_integer` value and return the sum as a string."""
    head = number["head"]
    tail = number["tail"] + increment
    head_prefix = F.rtrim(head, F.lit("9"))
    last_digit = F.right(F.concat(F.lit("0"), head_prefix), F.lit(1)).cast("int")
    zeros = F.repeat(F.lit("0"), F.length(head) - F.length(head_prefix))
    head_with_carry = F.concat(
        F.left(head_prefix, F.length(head_prefix) - 1),
        (last_digit + 1).cast("string"),
        zeros,
    )
    padded_tail = F.lpad(
        (tail % 10**_LOW_ORDER_DIGITS).cast("string"), _LOW_ORDER_DIGITS, "0"
    )
    all_digits = F.concat(
        F.when(tail < 10**_LOW_ORDER_DIGITS, head).otherwise(head_with_carry),
        padded_tail,
    )
    return F.when(head == "", tail.cast("string")).otherwise(all_digits)


def split_csv_record(record: Column | str) -> Column:
    """Split a CSV record into any number of fields, keeping their quotes. An unclosed quote runs to the end."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record),
        F.lit(f',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'),
        1,
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    quoted_text, suffix = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
