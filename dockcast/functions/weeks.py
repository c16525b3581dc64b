"""The planning calendar. Weeks are sequential integers that may be zero or negative and do not wrap at year end."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52
END_WEEK = 52


@dataclass(frozen=True)
class Calendar:
    """A range of ``n_weeks`` consecutive weeks ending with ``end_week``."""

    end_week: int = END_WEEK
    n_weeks: int = 10

    def __post_init__(self) -> None:
        if self.n_weeks < 1:
            raise ValueError(f"A calendar needs at least one week, not {self.n_weeks}.")

    @property
    def first_week(self) -> int:
        return self.end_week - self.n_weeks + 1

    def each_week(self) -> Column:
        """Return an expression that explodes each row into one row per week."""
        return F.expr(f"explode(sequence({self.first_week:d}, {self.end_week:d}))")

    def covers(self, week_col: str = "week") -> Column:
        """Return whether a week is within the calendar's range."""
        return F.expr(
            f"{week_col} >= {self.first_week:d} AND {week_col} <= {self.end_week:d}"
        )


def current_week() -> int:
    """Return today's ISO week number."""
    return datetime.date.today().isocalendar().week


def week_of_year(week_col: str = "week") -> Column:
    """Convert a sequential week number to a week of the year, from 1 to 52."""
    return F.expr(f"int(pmod({week_col} - 1L, {WEEKS_PER_YEAR})) + 1")


def annual_sinusoid(week_col: str = "week") -> Column:
    """Return a sine wave with a period of one year that peaks in week 13."""
    return F.expr(f"sin(2 * pi() * {week_col} / {WEEKS_PER_YEAR})")
