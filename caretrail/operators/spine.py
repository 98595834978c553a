"""The visit spine, which joins people, visits and deaths, and its per-person aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.frames import Tables
from caretrail.functions.dates import calendar_age, visit_duration_days
from caretrail.functions.numbers import sum_or_zero
from caretrail.operators.cleaning import get_clean_table
from caretrail.operators.concepts import (
    VISIT_TYPE_COUNTS,
    ConceptNameLookup,
    visit_type_count_aggs,
)
from caretrail.operators.record_joins import PERSON_JOIN_KEYS, JoinSpec, RecordJoiner
from caretrail.schema import CONCEPT, DEATH, PERSON, VISIT

LAST_YEAR_DAYS = 365

PERSON_COLUMNS = (
    "person_id",
    "year_of_birth",
    "month_of_birth",
    "day_of_birth",
    "birth_datetime",
    "ethnicity_concept_id",
    "race_concept_id",
    "gender_concept_id",
    "race_concept_name",
)


def build_spine(tables: Tables) -> DataFrame:
    """Return one row per person, cleaned visit and death record, with nulls for missing visits or deaths."""
    timeline_columns = (
        "preceding_visit_occurrence_id",
        "visit_start_date",
        "visit_end_date",
    )
    extra_concept_columns = ("visit_type_concept_id", "discharge_to_concept_id")
    visit_spec = JoinSpec(
        VISIT,
        PERSON_JOIN_KEYS,
        (*timeline_columns, "visit_concept_id", *extra_concept_columns),
    )
    death_spec = JoinSpec(
        DEATH,
        PERSON_JOIN_KEYS,
        ("death_date", "death_datetime", "death_type_concept_id"),
    )

    people = tables[PERSON.name]
    concept_lookup, joiner = run_concurrently(
        people.sparkSession,
        lambda: ConceptNameLookup(tables[CONCEPT.name]),
        lambda: RecordJoiner(tables, [death_spec, visit_spec]),
    )
    people_with_race = concept_lookup.with_race_name(people).select(*PERSON_COLUMNS)
    joined_df = joiner.attach(
        people_with_race,
        [death_spec, visit_spec],
        joiner.person_grids([death_spec, visit_spec]),
    )
    return concept_lookup.with_visit_name(joiner.unpacked(joined_df)).select(
        *PERSON_COLUMNS,
        VISIT.key,
        *timeline_columns,
        F.coalesce("visit_end_date", "visit_start_date").alias("filled_end_date"),
        visit_duration_days().alias("visit_duration"),
        "visit_concept_id",
        "visit_concept_name",
        *extra_concept_columns,
        *death_spec.columns,
    )


def build_person_profiles(tables: Tables) -> DataFrame:
    """Compute per-person aggregates of the spine without building it.

    The spine repeats each visit once per death record. To avoid that fan-out, both sides are pre-aggregated
    to one row per person and day, which bounds their size, and then weighted by the number of death records.
    """
    concept_lookup = ConceptNameLookup(tables[CONCEPT.name])
    visits = get_clean_table(
        tables,
        VISIT,
        "person_id",
        "visit_concept_id",
        "visit_start_date",
        "visit_end_date",
    )
    daily_visits = (
        concept_lookup.with_visit_name(visits)
        .groupBy("person_id", "visit_start_date")
        .agg(
            F.count("*").alias("visits"),
            sum_or_zero(visit_duration_days()).alias("stay_days"),
            *visit_type_count_aggs(),
        )
    )
    deaths = (
        tables[DEATH.name]
        .groupBy("person_id", "death_date")
        .agg(
            F.count("*").alias("reports"),
            F.max("death_datetime").alias("death_datetime"),
        )
        .groupBy("person_id")
        .agg(
            F.collect_list(F.struct("death_date", "reports")).alias("reports_by_date"),
            F.sum("reports").alias("reports"),
            F.max("death_datetime").alias("death_datetime"),
        )
    )
    reports_within_year = F.expr(
        f"""aggregate(reports_by_date, 0L, (so_far, death) -> so_far +
                IF(datediff(death.death_date, visit_start_date) < {LAST_YEAR_DAYS}, death.reports, 0))"""
    )
    utilization = (
        daily_visits.join(deaths, "person_id", "left")
        .groupBy("person_id")
        .agg(
            F.sum("visits").alias("number_of_visits"),
            *[
                F.expr(f"sum({name} * coalesce(reports, 1)) AS {name}")
                for name in VISIT_TYPE_COUNTS
            ],
            F.sum(F.col("stay_days") * reports_within_year).alias(
                "stay_days_last_year"
            ),
        )
    )
    count_columns = utilization.columns[1:]
    people = concept_lookup.with_race_name(tables[PERSON.name])
    profiles = (
        people.join(utilization, "person_id", "left")
        .join(deaths, "person_id", "left")
        .fillna(0, count_columns)
    )
    return profiles.select(
        *PERSON_COLUMNS,
        *count_columns,
        (F.col("stay_days_last_year") / (LAST_YEAR_DAYS / 100)).alias(
            "stay_percent_last_year"
        ),
        calendar_age("death_datetime").alias("age_at_death"),
    )
