"""Parse spreadsheet cell text into numbers, dates and months.

Spark's casts are too permissive for spreadsheet input (``12d``, ``inf``, ``2025-06``), so every
parser validates the format first. None of them depends on the session's ANSI mode, time zone
or time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    find_in_set,
    length,
    lit,
    lower,
    lpad,
    make_date,
    nullif,
    overlay,
    raise_error,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from coverledger.functions.columns import ColumnOrName, as_column, built_once
from coverledger.functions.money import AMOUNT_TYPE, null_to_zero
from coverledger.functions.periods import MONTH_NAMES

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def _full_cell_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


_PLAIN_DECIMAL = _full_cell_pattern(r"[+-]?(?=\.?\d)0*+\d{0,15}(?:\.\d*)?")
_NUMBER_PARTS = _full_cell_pattern(
    r"(?:\+|(-))?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d\d?))?"
)
_CANONICAL_INTEGER = r"\A[1-9]\d{0,14}(?:\.0*)?\z"
_MAX_EXPONENT = 99
_NUMBER_LIMIT = 1e15

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = _full_cell_pattern(
    rf"{_YEAR}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
)
_MONTH_FIRST_DATE = _full_cell_pattern(rf"(\d\d?)/(\d\d?)/({_YEAR})")

_SHORT_MONTHS = [name[:3].lower() for name in MONTH_NAMES]
_SHORT = "|".join(_SHORT_MONTHS)
_LONG = "|".join(MONTH_NAMES)
_NAMED_MONTH = _full_cell_pattern(
    rf"(?i:{_SHORT})-(?:\d\d|{_YEAR})|(?i:{_SHORT}|{_LONG}) {_YEAR}"
)


def _matches(cell: ColumnOrName, pattern: str) -> Column:
    return regexp_like(cell, lit(pattern))


def stripped(cell: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(cell, lit(WHITE_SPACE))


def fill_blank(value: ColumnOrName) -> Column:
    """Cast to string, replacing null with the empty string."""
    return coalesce(as_column(value).cast("string"), lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


@built_once
def clean_text(cell: ColumnOrName) -> Column:
    """Replace null or an exact ``nan`` with the empty string, then trim whitespace."""
    return stripped(when(as_column(cell) != "nan", as_column(cell)).otherwise(""))


@built_once
def is_missing(cell: ColumnOrName) -> Column:
    """Check whether the cell is null, empty or ``nan`` (case-insensitive)."""
    return coalesce(_matches(cell, r"\A(?i:nan)?\z"), lit(True))


@built_once
def is_number(cell: ColumnOrName) -> Column:
    """Check for a decimal number with magnitude below 10^15 and at most a two-digit exponent."""
    # As a double, 9.99...9e14 may round up to the limit. Relaxing the limit is safe when the first
    # significant digit is 9, since no such number lies just above it.
    limit = when(_matches(cell, r"\A[^1-9]*9"), 2 * _NUMBER_LIMIT).otherwise(
        _NUMBER_LIMIT
    )
    in_range = F.abs(stripped(cell).try_cast("double")) < limit
    return coalesce(
        _matches(cell, _PLAIN_DECIMAL) | (_matches(cell, _NUMBER_PARTS) & in_range),
        lit(False),
    )


@built_once
def is_bad_amount(cell: ColumnOrName) -> Column:
    """Check whether the cell is neither missing nor a valid number."""
    return ~(is_number(cell) | is_missing(cell))


@built_once
def parse_amount(cell: ColumnOrName) -> Column:
    """Parse an amount to two decimals, rounding half away from zero; return null if invalid."""
    # The only valid number that fails the cast is a zero with a large exponent, such as 0e99.
    return when(is_number(cell), null_to_zero(stripped(cell).try_cast(AMOUNT_TYPE)))


@built_once
def coerce_amount(cell: ColumnOrName) -> Column:
    """Parse an amount rounded to two decimals; return 0 if missing or invalid."""
    return null_to_zero(parse_amount(cell))


@built_once
def strict_amount(cell: ColumnOrName) -> Column:
    """Parse an amount rounded to two decimals (null if missing). Invalid text fails the query."""
    parse_error = raise_error(concat(lit("Not an amount: "), cell))
    return coalesce(parse_amount(cell), when(~is_missing(cell), parse_error))


@built_once
def plain_number(cell: ColumnOrName) -> Column:
    """Normalize a number to an exact string with no padding, plus sign, exponent or extra zeros.

    ``00123.0`` becomes ``123`` and ``1.5e3`` becomes ``1500``; non-numeric input returns null. The
    decimal point is shifted with string operations to avoid losing precision in a numeric cast.
    """
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(cell, _NUMBER_PARTS, group) for group in (1, 2, 3, 4)
    )
    zeros = lit("0" * _MAX_EXPONENT)
    point_pos = (
        length(integer_part)
        + null_to_zero(exponent.try_cast("int"))
        + (_MAX_EXPONENT + 1)
    )
    digits = btrim(
        overlay(
            concat(zeros, integer_part, fractional_part, zeros), lit("."), point_pos, 0
        ),
        lit("0"),
    )
    signed = concat(sign, regexp_replace(digits, r"\A\.", "0."))
    return when(_matches(cell, _CANONICAL_INTEGER), substring_index(cell, ".", 1)).when(
        is_number(cell), regexp_replace(signed, r"\A-(?=0\.\z)|\.\z", "")
    )


@built_once
def coerce_int(cell: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero; return 0 if missing or invalid."""
    return null_to_zero(substring_index(plain_number(cell), ".", 1).cast("long"))


@built_once
def parse_date(cell: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` to a date; null if invalid."""
    return (
        when(_matches(cell, _ISO_DATE), substring(stripped(cell), 1, 10))
        .when(
            _matches(cell, _MONTH_FIRST_DATE),
            regexp_replace(cell, _MONTH_FIRST_DATE, "$3-$1-$2"),
        )
        .try_cast("date")
    )


@built_once
def parse_month(cell: ColumnOrName) -> Column:
    """Parse ``Jun-25``, ``Jun-2025``, ``Jun 2025`` or ``June 2025`` to the first of the month.

    Matching is case-insensitive, and a two-digit year always means 20yy. Full dates are returned
    without truncation; any other input returns null.
    """
    text = stripped(cell)
    year = lpad(regexp_extract(text, r"\d+", 0), 4, "20").cast("int")
    month = find_in_set(lower(substring(text, 1, 3)), lit(",".join(_SHORT_MONTHS)))
    first_day = make_date(year, month, lit(1))
    return when(_matches(cell, _NAMED_MONTH), first_day).otherwise(parse_date(cell))
