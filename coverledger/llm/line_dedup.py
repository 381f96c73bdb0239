"""Deleting runs of lines that the corpus has shown before.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) takes the smallest line hash of every window as
a fingerprint. Two equal runs that fill a window are certain to share one, so only the
surroundings of fingerprints that occur twice need to be compared. Everything is native.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from coverledger.errors import InputError
from coverledger.llm.expressions import elements, let, record, total
from coverledger.llm.rows import KeyedRows, unpack_rows
from coverledger.operators.joins import join_lookup
from coverledger.storage import materialize


@dataclass(frozen=True)
class MinRunLength:
    """A run counts from this many lines, or from this many characters in fewer lines."""

    lines: int = 3
    characters: int = 200

    def __post_init__(self) -> None:
        if self.lines < 1 or self.characters < 1:
            raise InputError("A run needs at least one line and one character")

    def reached_by(self, lines: Column, characters: Column) -> Column:
        """Whether a run of that size counts."""
        return (lines >= self.lines) | (characters >= self.characters)


def remove_repeated_runs(
    docs: DataFrame, least: MinRunLength = MinRunLength()
) -> DataFrame:
    """Delete from ``text`` every long enough run of lines that also starts somewhere earlier.

    Earlier means in a document with a smaller id, or higher up in the same one, so the first
    showing of a line always stays. Lines are compared by length and 64-bit hash, without the
    blanks, tabs and carriage returns at their ends. Blank lines neither count nor interrupt, and
    go only from between two deleted lines. Adds ``n_lines`` and ``n_removed``, and ``removed_runs``
    with the ``start`` and exclusive ``end`` of each deleted stretch in line numbers from 0.

    A null text stays null, and like an empty one has no lines. A text that loses all lines becomes
    empty. Of repeated rows one keeps its text, and null ids come last. Texts of any length are
    read whole, and other columns pass through.
    """
    keyed = KeyedRows.of(docs)
    hashed = materialize(
        keyed.select("text")
        .select("key", _hash_lines(col("text")).alias("lines"))
        .withColumn("anchors", _window_minima(col("lines"), least))
    )
    runs = _extend_anchors(col("lines"), col("anchors"), least)
    extended = hashed.drop("anchors").join(_find_shared_anchors(hashed), "key")
    doomed = _find_duplicate_lines(materialize(extended.select("key", inline(runs))))

    text = col("row.text")
    removed = col("removed")
    is_untouched = isnull("doomed")
    bridged = when(is_untouched, array()).otherwise(
        _fill_blank_gaps(text, col("doomed"))
    )
    return unpack_rows(
        keyed.rows.join(doomed, "key", "left").withColumn("removed", bridged),
        text=when(is_untouched, text).otherwise(_remove_lines(text, removed)),
        n_lines=when(text != "", size(split(text, "\n"))).otherwise(0).cast("long"),
        n_removed=size(removed).cast("long"),
        removed_runs=_collapse_to_ranges(removed),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _hash_lines(text: Column) -> Column:
    """The ``hash``, ``characters`` and ``number`` of each line that isn't blank."""
    trimmed = transform(split(text, "\n"), _trim_line)
    lines = transform(
        trimmed,
        lambda line, n: record(hash=xxhash64(line), characters=length(line), number=n),
    )
    return F.filter(lines, lambda line: line["characters"] > 0)


def _window_minima(lines: Column, least: MinRunLength) -> Column:
    """Where the fingerprints are. A window is the shortest run from a line that is long enough."""

    def is_full(window: Column) -> Column:
        return least.reached_by(window["lines"], window["characters"])

    def grow(window: Column, index: Column) -> Column:
        is_lowest = lines[index]["hash"] <= lines[window["lowest"]]["hash"]
        grown = record(
            lines=window["lines"] + 1,
            characters=window["characters"] + lines[index]["characters"],
            lowest=when(is_lowest, index).otherwise(window["lowest"]),
        )
        return when(is_full(window), window).otherwise(grown)

    def minimum_from(_: Column, first: Column) -> Column:
        return aggregate(
            sequence(first, F.least(first + least.lines, size(lines)) - 1),
            record(lines=lit(0), characters=lit(0), lowest=first),
            grow,
            lambda window: when(is_full(window), window["lowest"]),
        )

    return array_compact(array_distinct(transform(lines, minimum_from)))


def _find_shared_anchors(hashed: DataFrame) -> DataFrame:
    """For each document, the positions of its fingerprints that also occur at another position."""
    located = transform(
        "anchors",
        lambda anchor: record(anchor=anchor, fingerprint=col("lines")[anchor]["hash"]),
    )
    positions = materialize(hashed.select("key", inline(located)))
    shared = (
        positions.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    return (
        join_lookup(positions, materialize(shared), ["fingerprint"], "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_list("anchor")).alias("anchors"))
    )


def _extend_anchors(lines: Column, anchors: Column, least: MinRunLength) -> Column:
    """Grow each anchor backwards and forwards into every run around it that can count.

    A run need not outgrow a window: if the match goes on, the next window has a shared anchor of
    its own, and their runs overlap. Growing backwards stops at the previous anchor for that reason.
    """

    def around(anchor: Column, n: Column) -> Column:
        earliest = greatest(anchor - least.lines + 1, get(anchors, n - 1) + 1, lit(0))

        def forwards(first: Column) -> Column:
            lasts = sequence(anchor, F.least(first + least.lines, size(lines)) - 1)
            return transform(lasts, lambda last: elements(lines, first, last))

        return flatten(transform(sequence(earliest, anchor), forwards))

    runs = F.filter(
        flatten(transform(anchors, around)),
        lambda run: least.reached_by(size(run), total(run["characters"])),
    )
    return transform(
        runs,
        lambda run: record(
            content=xxhash64(run["hash"], run["characters"]),
            first=run[0]["number"],
            last=element_at(run, -1)["number"],
        ),
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """The ``doomed`` line numbers of each document.

    A run is held against its earliest showing only, so a passage in n documents costs n rows.
    """
    place = struct("key", "first")
    earliest = (
        runs.groupBy("content")
        .agg(F.min(place).alias("earliest"), count("*").alias("showings"))
        .filter(col("showings") > 1)
        .drop("showings")
    )
    numbers = flatten(collect_list(sequence("first", "last")))
    return (
        join_lookup(runs, materialize(earliest), ["content"], "inner")
        .filter(place != col("earliest"))
        .groupBy("key")
        .agg(sort_array(array_distinct(numbers)).alias("doomed"))
    )


def _fill_blank_gaps(text: Column, numbers: Column) -> Column:
    """Sorted line numbers, with the gaps filled in that hold only blank lines."""

    def bridged(lines: Column) -> Column:
        def up_to_next(number: Column, at: Column) -> Column:
            gap = sequence(number, coalesce(get(numbers, at + 1) - 1, number))
            is_blank = forall(
                gap, lambda n: (n == number) | (_trim_line(lines[n]) == "")
            )
            return when(is_blank, gap).otherwise(array(number))

        return flatten(transform(numbers, up_to_next))

    return let(split(text, "\n"), bridged)


def _remove_lines(text: Column, removed: Column) -> Column:
    def remaining(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    return let(split(text, "\n"), remaining)


def _collapse_to_ranges(numbers: Column) -> Column:
    """Sorted numbers as ranges of consecutive ones."""

    def lacking_neighbour(side: int) -> Column:
        return F.filter(
            numbers, lambda n, at: ~get(numbers, at + side).eqNullSafe(n + side)
        )

    return zip_with(
        lacking_neighbour(-1),
        lacking_neighbour(1),
        lambda first, last: record(start=first, end=last + 1),
    )
