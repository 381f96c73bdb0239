"""Cleaning and validation for the identifiers, codes and placeholders in policy rows."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lower,
    replace,
    trim,
    when,
)

from coverledger.functions.cells import is_missing, plain_number
from coverledger.functions.columns import ColumnOrName, as_column

# Prefix for IDs and dates so that spreadsheets and bulk loaders treat them as text.
LOAD_MARKER = "~"
# Exported and stored codes for a direct sale (one with no relationship manager or agent).
DIRECT_IN_EXPORTS = "DIRECT"
DIRECT_CODE = "0"
# Values that senders enter in place of a date when a policy has no third-party cover.
DATE_PLACEHOLDERS = ("", "blank", "empty")
# Six ASCII digits with no leading zero.
PINCODE_PATTERN = r"\A[1-9][0-9]{5}\z"


def stringify_id(cell: ColumnOrName) -> Column:
    """Cast an ID to string, replacing missing values with the empty string."""
    text = as_column(cell).cast("string")
    return when(is_missing(text), "").otherwise(text)


def normalize_id(cell: ColumnOrName) -> Column:
    """Normalize spreadsheet-formatted IDs (``100234.0``, ``1.00234E+5``); keep other text as is."""
    return coalesce(plain_number(cell), stringify_id(cell))


def composite_key(*parts: ColumnOrName, separator: str = "") -> Column:
    """Concatenate columns into a composite key, treating null as the empty string.

    Without a separator, different inputs can collide, such as (12, 3) and (1, 23).
    """
    return concat_ws(separator, *(coalesce(part, lit("")) for part in parts))


def add_load_marker(text: ColumnOrName) -> Column:
    """Prepend the load marker; return the empty string for null or empty input."""
    text = as_column(text)
    return when(text != "", concat(lit(LOAD_MARKER), text)).otherwise("")


def strip_load_marker(text: ColumnOrName) -> Column:
    """Remove all occurrences of the load marker."""
    return replace(text, lit(LOAD_MARKER))


def recode_direct(code: ColumnOrName) -> Column:
    """Map an exact ``DIRECT`` to the stored code for direct sales."""
    code = as_column(code)
    return when(code == DIRECT_IN_EXPORTS, DIRECT_CODE).otherwise(code)


def null_placeholders(text: ColumnOrName) -> Column:
    """Replace missing-date placeholders with null."""
    text = as_column(text)
    return when(~text.isin(*DATE_PLACEHOLDERS), text)


def zero_nop(cell: ColumnOrName) -> Column:
    """Return 0 if the row counts as a policy, else null. The column is counted, never summed."""
    return when(~is_missing(cell), 0)


def stamp_load_date(load_date: date | None = None) -> Column:
    """Return the load date (default today) as a literal, so task retries get the same value."""
    return lit(load_date or date.today())


def is_personal_code(code: ColumnOrName) -> Column:
    """Check whether an RM or agent code identifies a person: not null, empty or a direct sale."""
    excluded_codes = ("", DIRECT_CODE, DIRECT_IN_EXPORTS.lower())
    return isnotnull(code) & ~lower(code).isin(*excluded_codes)


def validate_pincode(pincode: ColumnOrName, pattern: str = PINCODE_PATTERN) -> Column:
    """Return the trimmed postal code if it matches ``pattern``, otherwise null."""
    trimmed = trim(pincode)
    return when(trimmed.rlike(pattern), trimmed)
