"""Expressions for file names, output names and report column headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    left,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    sha2,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from coverledger.functions.columns import ColumnOrName, as_column

# Derived partition column that names each branch's directory; d_branch stays in the data files.
BRANCH_OUTPUT = "branch_output"

# Path elements are limited to 255 bytes. In partition directory names, Spark percent-encodes the
# characters matched below, so each takes three bytes.
_MAX_ELEMENT_BYTES = 255
_ESCAPED_CHAR_PATTERN = r"""[\x01-\x1f\x7f"#%'/:=?\\{\[\]^]"""
# Number of trailing characters kept when truncating a name, to preserve its suffix.
_PRESERVED_SUFFIX_LENGTH = len("_cleaned")
_DIGEST_LENGTH = 24


def file_name(path: ColumnOrName) -> Column:
    """Return the basename: the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name without its extension. A leading dot is not an extension separator."""
    return regexp_replace(file_name(path), r"(?<!\A)\.[^.]*\z", "")


def file_extension(path: ColumnOrName) -> Column:
    """Return the file extension without the dot, preserving case; empty if there is none."""
    return regexp_extract(file_name(path), r"(?<!\A)\.([^.]*)\z", 1)


def is_workbook_path(path: ColumnOrName) -> Column:
    """Check whether the path ends in ``.xlsx`` or ``.xls`` (case-insensitive)."""
    return as_column(path).rlike(r"(?i)\.xlsx?\z")


def is_csv_path(path: ColumnOrName) -> Column:
    """Check whether the path ends in ``.csv`` (case-sensitive)."""
    return as_column(path).endswith(".csv")


def prepared_name(path: ColumnOrName) -> Column:
    """Return ``cleaned_<stem>``, the name of a workbook's load-ready output."""
    return concat(lit("cleaned_"), file_stem(path))


def cleaned_name(stem: Column) -> Column:
    """Return ``<stem>_cleaned``, the output name for a CSV file with load markers removed."""
    return concat(stem, lit("_cleaned"))


def safe_branch_name(branch: ColumnOrName) -> Column:
    """Replace slashes, backslashes and spaces in a branch name with underscores."""
    return translate(branch, "/\\ ", "___")


def sanitize_path_element(
    name: Column, ascii_only: bool = False, reserved: int = 0
) -> Column:
    """Replace characters that are invalid in a directory name with underscores.

    If the name plus ``reserved`` bytes exceeds the length limit, truncate it just enough to fit
    while preserving its suffix.
    """

    def escaped_byte_length(text: Column) -> Column:
        return octet_length(text) + 2 * regexp_count(text, lit(_ESCAPED_CHAR_PATTERN))

    name = regexp_replace(name, r"[^ -~]|\*" if ascii_only else r"[\x00*]", "_")
    max_bytes = _MAX_ELEMENT_BYTES - reserved
    suffix = right(name, lit(_PRESERVED_SUFFIX_LENGTH))
    candidates = transform(
        sequence(lit(max_bytes), lit(0)), lambda n: concat(left(name, n), suffix)
    )
    truncated = get(
        F.filter(candidates, lambda x: escaped_byte_length(x) <= max_bytes), 0
    )
    return when(escaped_byte_length(name) > max_bytes, truncated).otherwise(name)


def hex_digest(value: ColumnOrName) -> Column:
    """Return a deterministic 96-bit hex digest that distinguishes null from the empty string."""
    hash_input = coalesce(concat(lit("="), as_column(value).cast("string")), lit(""))
    return substring(sha2(hash_input, 256), 1, _DIGEST_LENGTH)


def branch_output_name(branch: ColumnOrName, ascii_only: bool = False) -> Column:
    """Return the sanitized branch name followed by a digest of the original name.

    The digest prevents collisions between names such as ``A/B`` and ``A B``, without making a
    branch's output name depend on which other branches exist.
    """
    prefix = coalesce(nullif(safe_branch_name(branch), lit("")), lit("unnamed"))
    reserved = len(f"{BRANCH_OUTPUT}=-") + _DIGEST_LENGTH
    return concat_ws(
        "-", sanitize_path_element(prefix, ascii_only, reserved), hex_digest(branch)
    )


def metric_month_label(metric: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a ``<metric> - <month>`` column header for the wide efficiency report."""
    return concat(metric, lit(" - "), month)
