"""Calendar-year slices.

A year filter is written as a half-open range on the raw column, which Parquet
can use for row-group skipping, rather than as year(col) = Y, which it cannot.
A NULL date belongs to no year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True, order=True)
class LoadTime:
    """The time that the rows of one load carry, in any year that Spark can hold.

    Python's datetime ends with the year 9999, while a feed with times in the wrong
    unit spreads over far later years.
    """

    year: int
    rest: str = "01-01 00:00:00.000000"

    @classmethod
    def of(cls, when: dt.datetime | LoadTime) -> LoadTime:
        return when if isinstance(when, LoadTime) else cls(when.year, when.strftime("%m-%d %H:%M:%S.%f"))

    @classmethod
    def of_year(cls, year: int) -> LoadTime:
        """When the yearly run of `year` takes place: at the start of the next year."""
        return cls(year + 1)

    def column(self) -> Column:
        return F.lit(f"{'-' * (self.year < 0)}{abs(self.year):04d}-{self.rest}").cast("timestamp_ntz")


def in_year_date(c: str | Column, year: int) -> Column:
    """Rows whose DATE column falls in the year."""
    first, after = (LoadTime(y).column().cast("date") for y in (year, year + 1))
    return (_col(c) >= first) & (_col(c) < after)


def in_year_timestamp(c: str | Column, year: int) -> Column:
    """Rows whose TIMESTAMP_NTZ column falls in the year."""
    return (_col(c) >= LoadTime(year).column()) & (_col(c) < LoadTime(year + 1).column())


def epoch_ms(year: int) -> int:
    """Epoch milliseconds of 1 January of the year, UTC wall time."""
    before = year - 1
    days = 365 * before + before // 4 - before // 100 + before // 400
    return (days + 1 - dt.date(1970, 1, 1).toordinal()) * 86_400_000


def in_year_epoch_ms(c: str | Column, year: int, slack_ms: int = 0) -> Column:
    """Rows whose epoch-millisecond column falls in the year, widened by slack_ms on both sides."""
    return _col(c).between(epoch_ms(year) - slack_ms, epoch_ms(year + 1) - 1 + slack_ms)


def load_date_of_year(year_col: str | Column) -> Column:
    """Load timestamp of a yearly run: 1 January of the following year, 00:00:00."""
    return F.make_timestamp_ntz(_col(year_col) + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
