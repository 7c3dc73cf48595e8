"""Parse string cells and classify them as missing, numeric or unparseable (``junk``).

Missing and unparseable values must stay distinct: missing throughput indicates a site fault, while
an unparseable value indicates an export fault and says nothing about the site.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, rint, substring, when

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.compose import holds

# Null markers used by spreadsheets and CSV exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
    "None",
)

INFINITY = float("inf")

_KBIT_PER_MBYTE = 8192

# A cast alone would also accept "1d", "0x1p3" and "NAN".
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"\A *+[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf|infinity)) *+\z"


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null or exactly matches a missing token. Never null."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing tokens with null."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def strip_thousands(cell: Column) -> Column:
    """Remove thousands separators (commas)."""
    return replace(cell, lit(","))


def _starts_with_1_to_9(cell: Column) -> Column:
    return (cell >= "1") & (cell < ":")


def to_number(cell: Column) -> Column:
    """Parse the cell as a double, or null if missing or unparseable. Never NaN or negative zero.

    Nearly all cells start with a nonzero digit and end with a digit. A plain cast is correct for
    these, so only the remaining few are validated with the regex.
    """
    stripped = strip_thousands(cell)
    can_cast = _starts_with_1_to_9(cell) & lit("0123456789").contains(
        substring(cell, -1, 1)
    )
    return when(
        can_cast | stripped.rlike(_NUMBER_PATTERN), stripped.try_cast("double") + 0.0
    )


def may_be_off(cell: Column) -> Column:
    """Prefilter for missing, zero or negative cells without parsing. Never null.

    There are no false negatives: a string that starts with 1 to 9 is positive or unparseable,
    unless it is a missing token (``1.#IND``) or underflows to zero (``1e-999``).
    """
    return (
        cell.isNull()
        | ~_starts_with_1_to_9(cell)
        | cell.contains("#")
        | cell.contains("-")
    )


def classify_cell(cell: Column, number: Column) -> Column:
    """Classify a cell as ``number``, ``missing`` or ``junk`` from its raw and parsed values."""
    return (
        when(number.isNotNull(), "number")
        .when(is_missing(cell), "missing")
        .otherwise("junk")
    )


def exact_int(number: Column) -> Column:
    """Cast to a 32-bit integer, or null if the number is fractional or out of range."""
    int_value = number.try_cast("int")
    return when(int_value == number, int_value)


def non_negative_or_null(number: Column) -> Column:
    """Return the number if it is finite and non-negative, otherwise null."""
    return when((number >= 0) & (number < INFINITY), number)


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return when((number > 0) & (number < INFINITY), number)


def kbps_to_mbytes(kbps: Column) -> Column:
    """Convert kbit/s to MB/s, rounding half to even at two decimal places."""
    return rint(kbps / _KBIT_PER_MBYTE * 100) / 100


def is_malformed(settings: Settings = DEFAULTS) -> Column:
    """Flag rows corrupted by the exporter, where ``-,123`` would otherwise parse as a number."""
    return holds(col(settings.malformed_column).contains(settings.malformed_marker))
