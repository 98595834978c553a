"""Time scopes that define how visits and events are grouped into feature table rows."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.frames import Tables
from caretrail.functions.dates import WINDOW_DAYS, WindowGrid, is_within_days
from caretrail.schema import PERSON, VISIT

_NUM_ORIGIN_CANDIDATES = 100


def get_last_visits(visits_df: DataFrame, output_col: str = "anchor_date") -> DataFrame:
    """Return the latest visit start date for each person with a dated visit."""
    dated_df = visits_df.where("visit_start_date IS NOT NULL")
    return dated_df.groupBy("person_id").agg(
        F.max("visit_start_date").alias(output_col)
    )


def get_latest_windows(df: DataFrame) -> DataFrame:
    """Return the row with the highest `window_id` for each person. `df` must have one row per person and window."""
    row_number = F.row_number().over(
        Window.partitionBy("person_id").orderBy(F.desc("window_id"))
    )
    return df.withColumn("_rank", row_number).where("_rank = 1").drop("_rank")


def build_window_grid(tables: Tables, days: int = WINDOW_DAYS) -> WindowGrid:
    """Build a window grid whose origin is the earliest visit of any known person.

    That visit is nearly always among the earliest few overall, so those are checked first to avoid a shuffle.
    """
    start_dates_df = (
        tables[VISIT.name]
        .select("person_id", F.col("visit_start_date").alias("day"))
        .dropna()
    )

    def find_origin(candidates_df: DataFrame) -> date | None:
        return (
            tables[PERSON.name]
            .join(candidates_df, "person_id")
            .agg(F.min("day"))
            .first()[0]
        )

    earliest_df = F.broadcast(
        start_dates_df.orderBy("day").limit(_NUM_ORIGIN_CANDIDATES)
    )
    origin = find_origin(earliest_df) or find_origin(
        start_dates_df.groupBy("person_id").agg(F.min("day").alias("day"))
    )
    return WindowGrid(origin, days)


class Scope(ABC):
    """Assigns visits and events to feature rows. Inputs must have `person_id` and `day` columns."""

    keys: tuple[str, ...] = ("person_id",)
    keeps_people_without_visits = False
    # Whether `place` performs a join, in which case its input must be pre-aggregated by person and day.
    places_by_join = False

    @abstractmethod
    def place(self, df: DataFrame) -> DataFrame:
        """Filter to the rows in scope and add the `keys` columns that identify their feature row."""

    @abstractmethod
    def age_day(self) -> Column:
        """Return a visit aggregate for the date on which the person's age is calculated."""

    def recency(self, date_col: str) -> Column | None:
        """Return an aggregate for the days from the latest `date_col` to the scope's reference date, if it has one."""
        return None

    def label_days(self, horizon_days: int) -> Column:
        """Return a visit aggregate for the dates from which the label horizon is measured.

        The array size is bounded by the number of calendar days, however many visits a person has.
        """
        return F.collect_set("day")

    def visit_figures(self) -> list[Column]:
        """Return additional aliased visit aggregates specific to this scope."""
        return []

    def choose(self, summary_df: DataFrame) -> DataFrame:
        """Filter the per-key visit summaries to those that become feature rows."""
        return summary_df


class FullHistoryScope(Scope):
    """One row per person, covering all of their records, including undated ones."""

    keeps_people_without_visits = True

    def place(self, df: DataFrame) -> DataFrame:
        return df

    def age_day(self) -> Column:
        return F.max("day")


@dataclass(frozen=True)
class TumblingWindowScope(Scope):
    """One row per person and window with a visit. For scoring, `latest_only` keeps each person's latest window."""

    grid: WindowGrid
    latest_only: bool = False

    keys = ("person_id", "window_id")

    def place(self, df: DataFrame) -> DataFrame:
        return df.where("day IS NOT NULL").withColumn(
            "window_id", self.grid.window_of("day")
        )

    def age_day(self) -> Column:
        return self.grid.start_of(F.col("window_id"))

    def recency(self, date_col: str) -> Column:
        return self.grid.days_left(F.max(date_col))

    def label_days(self, horizon_days: int) -> Column:
        if self.grid.days > horizon_days:
            return super().label_days(horizon_days)
        # The horizons of the first and last visit overlap, so they cover those of all visits in between.
        return F.array(F.min("day"), F.max("day"))

    def visit_figures(self) -> list[Column]:
        return [self.recency("day").alias("days_since_latest_visit")]

    def choose(self, summary_df: DataFrame) -> DataFrame:
        return get_latest_windows(summary_df) if self.latest_only else summary_df


@dataclass(frozen=True)
class LookbackScope(Scope):
    """One row per person, covering a lookback of `days` days ending on their last visit (`anchor_date` in `anchors`)."""

    anchors: DataFrame
    days: int = WINDOW_DAYS

    places_by_join = True

    def place(self, df: DataFrame) -> DataFrame:
        return df.join(self.anchors, "person_id").where(
            is_within_days("day", "anchor_date", self.days)
        )

    def age_day(self) -> Column:
        return F.max("anchor_date")

    def recency(self, date_col: str) -> Column:
        return F.datediff(F.max("anchor_date"), F.max(date_col))

    def label_days(self, horizon_days: int) -> Column:
        return F.array(F.max("anchor_date"))

    def visit_figures(self) -> list[Column]:
        return [F.max("anchor_date").alias("anchor_date")]
