"""Date helpers for time windows, outcome labels, ages and calendar features."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_DAYS = 180
HORIZON_DAYS = 180
DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class WindowGrid:
    """Tumbling windows of `days` days. Window 0 starts at `origin`; earlier windows have negative ids.

    If `origin` is None (e.g. when no visit has a date), every date maps to a null window.
    """

    origin: date | None
    days: int = WINDOW_DAYS

    def __post_init__(self):
        if self.days < 1:
            raise ValueError(f"a window must last at least one day, not {self.days}")

    def _origin(self) -> Column:
        return F.lit(self.origin.isoformat() if self.origin else None).cast("date")

    def window_of(self, date_col: Column | str) -> Column:
        return F.floor(F.datediff(date_col, self._origin()) / self.days).cast("int")

    def start_of(self, window_id: Column) -> Column:
        return F.date_add(self._origin(), window_id * self.days)

    def days_left(self, date_col: Column | str) -> Column:
        """Return the number of days from `date_col` to the start of the next window (1 to `days`)."""
        return self.days - F.pmod(F.datediff(date_col, self._origin()), self.days)


# Incrementally updated tables need a fixed origin, since it cannot be derived from rows that have not arrived yet.
FIXED_GRID = WindowGrid(date(2010, 1, 1))


def is_within_days(start: Column | str, end: Column | str, days: int) -> Column:
    """Return whether `end` is 0 to `days - 1` days after `start`, or null if either is null."""
    return F.datediff(end, start).between(0, days - 1)


def outcome_label(
    index_date: Column | str, death_date: Column | str, horizon_days: int = HORIZON_DAYS
) -> Column:
    """Return 1 if death occurs within the horizon starting on `index_date`, else 0. Never null."""
    return F.when(is_within_days(index_date, death_date, horizon_days), 1).otherwise(0)


def visit_duration_days() -> Column:
    """Return the visit duration in days: negative if the end precedes the start, null if the visit is open."""
    return F.datediff("visit_end_date", "visit_start_date")


def calendar_age(
    date_col: Column | str, year_of_birth: str = "year_of_birth"
) -> Column:
    """Return the age as the year of `date_col` minus the birth year."""
    return F.year(date_col) - F.col(year_of_birth)


def exact_age(date_col: Column | str, year_of_birth: str = "year_of_birth") -> Column:
    """Return the fractional years since 1 January of the birth year, or null if that year is outside 1 to 9999."""
    birth_date = F.when(
        F.col(year_of_birth).between(1, 9999),
        F.make_date(year_of_birth, F.lit(1), F.lit(1)),
    )
    return F.datediff(date_col, birth_date) / DAYS_PER_YEAR


def calendar_parts(date_col: Column | str, prefix: str) -> dict[str, Column]:
    """Return year, month, day-of-month and weekday (Monday is 0) columns, keyed by `<prefix>_<part>`."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "weekday": F.weekday,
    }
    return {
        f"{prefix}_{name}": extract(date_col) for name, extract in extractors.items()
    }
