"""Column expressions that the native operators share."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    concat,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from coverledger.functions.columns import ColumnOrName, as_column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate the value once, however often the body or a loop inside it refers to it."""
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """A struct with the named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Whole-number division, which stays exact where a double would not."""
    return call_function("div", as_column(dividend), lit(divisor))


def elements(values: Column, first: Column, last: Column) -> Column:
    """An array's elements from one index through another. ``slice`` would copy the whole array."""
    return transform(sequence(first, last), lambda index: values[index])


def total(values: Column) -> Column:
    """The sum of an array of whole numbers."""
    return aggregate(values, lit(0).cast("long"), lambda so_far, value: so_far + value)


def running_totals(values: Column) -> Column:
    """The running sums of a non-empty array of whole numbers.

    Appending to an array copies it, so the sums are appended in blocks of the root of its length.
    """
    nothing = array().cast("array<long>")

    def last(totals: Column, otherwise: Column) -> Column:
        return coalesce(try_element_at(totals, lit(-1)), otherwise)

    def in_blocks(values: Column) -> Column:
        final = size(values) - 1
        width = ceil(sqrt(size(values))).cast("int")

        def add_block(before: Column, first: Column) -> Column:
            block = aggregate(
                elements(values, first, least(first + width - 1, final)),
                nothing,
                lambda sums, more: array_append(
                    sums, last(sums, last(before, lit(0))) + more
                ),
            )
            return concat(before, block)

        return aggregate(sequence(lit(0), final, width), nothing, add_block)

    return let(values, in_blocks)


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def hash128(*values: ColumnOrName) -> Column:
    """A 128-bit hash, wide enough to stand for the values among any number of rows."""
    return record(high=xxhash64(lit(0), *values), low=xxhash64(lit(1), *values))
