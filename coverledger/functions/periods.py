"""Calendar months, month labels, fiscal years and reporting periods."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    date_format,
    lit,
    lower,
    nullif,
    trunc,
    when,
)

from coverledger.errors import InputError
from coverledger.functions.columns import ColumnOrName, as_column

# Hardcoded so that labels are in English regardless of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
FISCAL_YEAR_START_MONTH = 4


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as a month label such as ``Apr-25``."""
    return date_format(date_col, "MMM-yy")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def fiscal_year(date_col: ColumnOrName) -> Column:
    """Return the starting year of the April-to-March fiscal year that contains the date."""
    return F.year(add_months(date_col, 1 - FISCAL_YEAR_START_MONTH))


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to a date and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def format_month_label(day: date) -> str:
    """Format a Python date the same way as ``month_label``."""
    return f"{MONTH_NAMES[day.month - 1][:3]}-{day.year % 100:02d}"


def parse_month_number(label: ColumnOrName) -> Column:
    """Parse a digit string to its numeric value, or a full month name to its month number."""
    digits = when(as_column(label).rlike(r"\A[0-9]+\z"), as_column(label))
    month_names = lit([name.lower() for name in MONTH_NAMES])
    month_from_name = nullif(array_position(month_names, lower(label)), lit(0))
    return coalesce(digits.try_cast("decimal(38,0)"), month_from_name)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise InputError(
                f"The period ends on {self.end}, before its start {self.start}"
            )

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the period."""
        month_span = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return [shift_month(self.start, offset) for offset in range(month_span + 1)]

    @property
    def labels(self) -> list[str]:
        """The label of each month in the period, such as ``Apr-25``."""
        return [format_month_label(month) for month in self.months]
