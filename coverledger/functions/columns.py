"""Helpers for column references and expression caching."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def built_once(
    rule: Callable[[ColumnOrName], Column],
) -> Callable[[ColumnOrName], Column]:
    """Memoize an expression builder by column name.

    Building each expression node takes several JVM calls. Jobs apply the same parser to a column
    for both validation and conversion, and streaming jobs repeat both in every micro-batch.
    """
    cached_rule = lru_cache(rule)

    @wraps(rule)
    def wrapper(column: ColumnOrName) -> Column:
        return cached_rule(column) if isinstance(column, str) else rule(column)

    return wrapper
