"""Training cohort selection, prediction dates and features for the demographic baseline model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.features.builder import VISIT_COLUMNS, earliest_deaths
from caretrail.frames import Tables, union_all
from caretrail.functions.dates import HORIZON_DAYS, exact_age
from caretrail.functions.numbers import to_flag
from caretrail.operators.joins import salted_join
from caretrail.operators.sampling import exact_sample, seeded_hash
from caretrail.schema import DEATH, LOAD_SEQ, PERSON, VISIT
from caretrail.sources.workspace import staged

CONTROL_SAMPLE_SIZE = 30_000
CONTROL_SEED = 42

# Gender and race concept IDs that are one-hot encoded for the baseline model.
DEMOGRAPHIC_FLAG_CODES = {"gender": (8532,), "race": (8516, 8515, 8527, 8557, 8657)}
DEMOGRAPHIC_FLAGS = tuple(
    f"{attribute}_{code}"
    for attribute, codes in DEMOGRAPHIC_FLAG_CODES.items()
    for code in codes
)


def _is_near_death(days: int) -> Column:
    return F.datediff("death_date", "visit_start_date") <= days


def filter_visits_near_death(
    visits_df: DataFrame, death_df: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Keep visits that start at most `days` before the person's earliest death date, or any time after it."""
    return salted_join(
        visits_df, earliest_deaths(death_df), "person_id", "inner"
    ).where(_is_near_death(days))


def build_cohort(
    visits_df: DataFrame, death_df: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return `(person_id, prediction_date, death)` for each person with at least one visit.

    For cases, the prediction date comes from their first visit, in load order, that passes
    `filter_visits_near_death`. For everyone else, it comes from their last visit.
    """
    first_near_death_date = F.min_by(
        "visit_start_date", F.when(_is_near_death(days), F.col(LOAD_SEQ))
    )
    return (
        visits_df.groupBy("person_id", "visit_start_date")
        .agg(F.min(LOAD_SEQ).alias(LOAD_SEQ))
        .join(earliest_deaths(death_df), "person_id", "left")
        .groupBy("person_id")
        .agg(
            F.coalesce(first_near_death_date, F.max("visit_start_date")).alias(
                "prediction_date"
            ),
            to_flag(first_near_death_date.isNotNull()).alias("death"),
        )
    )


def with_demographic_flags(df: DataFrame) -> DataFrame:
    """Add the 0/1 columns listed in `DEMOGRAPHIC_FLAGS`."""
    return df.withColumns(
        {
            f"{attribute}_{code}": to_flag(F.col(f"{attribute}_concept_id") == code)
            for attribute, codes in DEMOGRAPHIC_FLAG_CODES.items()
            for code in codes
        }
    )


def build_cohort_demographics(cohort_df: DataFrame, person_df: DataFrame) -> DataFrame:
    """Return known cohort members with a valid birth year, with `DEMOGRAPHIC_FLAGS` and `age` at the prediction date."""
    people_df = with_demographic_flags(
        person_df.where("year_of_birth BETWEEN 1 AND 9999")
    )
    age = exact_age("prediction_date").alias("age")
    return cohort_df.join(people_df, "person_id").select(
        *cohort_df.drop("prediction_date").columns, age, *DEMOGRAPHIC_FLAGS
    )


@dataclass(frozen=True)
class MinMaxScaling:
    """A fitted min-max scaler. Values outside the fitted range are not clipped to [0, 1]."""

    low: float | None
    high: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        return cls(*df.agg(F.min(column), F.max(column)).first())

    def scale(self, column: str) -> Column:
        """Scale `column`. Nulls map to 0, as do all values if the fitted min and max are equal."""
        if self.low == self.high:
            return F.lit(0.0)
        return F.coalesce(
            (F.col(column) - self.low) / (self.high - self.low), F.lit(0.0)
        )


def mark_cases(df: DataFrame, death_df: DataFrame) -> DataFrame:
    """Add `is_case`, true for people with any death record. `df` must have one row per person."""
    cases_df = (
        death_df.select("person_id").distinct().withColumn("is_case", F.lit(True))
    )
    return df.join(cases_df, "person_id", "left").fillna(False, "is_case")


def downsample_controls(
    tables: Tables,
    sample_size: int = CONTROL_SAMPLE_SIZE,
    seed: int = CONTROL_SEED,
    unit: str = "row",
) -> DataFrame:
    """Return all visits of cases (known people who died) and the visits from a fixed-size sample of controls.

    `unit="row"` samples `sample_size` visit rows, counting a person without visits as one row, so controls
    lose part of their history. `unit="person"` samples `sample_size` people and keeps all their visits.
    """
    visits_df = tables[VISIT.name].select(*VISIT_COLUMNS, LOAD_SEQ)
    people_df = staged(
        mark_cases(tables[PERSON.name].select("person_id"), tables[DEATH.name])
    )
    cases_df, controls_df = (
        people_df.where(predicate).drop("is_case")
        for predicate in ("is_case", "NOT is_case")
    )

    def get_visits(group_df: DataFrame) -> DataFrame:
        return salted_join(visits_df, group_df, "person_id", "left_semi")

    if unit == "person":
        sample_df = get_visits(
            exact_sample(
                controls_df,
                seeded_hash(seed, "person_id"),
                sample_size,
                people_df.count(),
            )
        )
    elif unit == "row":
        placeholders_df = controls_df.join(
            visits_df.select("person_id").distinct(), "person_id", "left_anti"
        )
        candidates_df = union_all([get_visits(controls_df), placeholders_df])
        sample_df = exact_sample(
            candidates_df,
            seeded_hash(seed, "person_id", LOAD_SEQ),
            sample_size,
            visits_df.count(),
        )
    else:
        raise ValueError(f"unit must be 'row' or 'person', not {unit!r}")
    return union_all(
        [get_visits(cases_df), sample_df.where(F.col(LOAD_SEQ).isNotNull())]
    )
