"""Shared builder for all feature tables: aggregates visits and each event domain over a time scope.

Each source is aggregated to the scope's keys before it is joined, starting with map-side partial
aggregation. The joins therefore see one row per person and window, however many records a person has.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.features.scopes import Scope
from caretrail.frames import Tables, union_all
from caretrail.functions.dates import (
    HORIZON_DAYS,
    calendar_age,
    visit_duration_days,
    is_within_days,
)
from caretrail.functions.indicators import LIST_PREFIXES
from caretrail.functions.numbers import to_flag
from caretrail.operators.concepts import (
    UNKNOWN_RACE,
    VISIT_TYPE_COUNTS,
    ConceptNameLookup,
    visit_type_count_aggs,
)
from caretrail.schema import (
    CONCEPT,
    CONDITIONS,
    DEATH,
    DOMAINS,
    DRUGS,
    PERSON,
    VISIT,
    Domain,
)

LABEL = "death_in_next_window"
DEMOGRAPHICS = ("ethnicity_concept_id", "race_concept_id", "gender_concept_id")
VISIT_TOTALS = ("number_of_visits", "named_visit_count", "visit_duration")

# The only visit columns that the feature tables need.
VISIT_COLUMNS = (
    VISIT.key,
    "person_id",
    "visit_concept_id",
    "visit_start_date",
    "visit_end_date",
)


@dataclass(frozen=True)
class Measure:
    """A feature column `name`, computed by applying `aggregate` to the SQL expression `value` over a domain's events.

    If the aggregate can be computed from daily partial results, set `per_day` to the daily aggregate so
    that lookback scopes avoid shuffling every event.
    """

    name: str
    domain: Domain
    value: str
    aggregate: Callable[[str], Column]
    per_day: Callable[[str], Column] | None = None


def _sum_as_double(value: str) -> Column:
    return F.sum(value).cast("double")


STANDARD_MEASURES = (
    Measure(
        "condition_status_concept_id",
        CONDITIONS,
        "condition_status_concept_id",
        F.max,
        F.max,
    ),
    Measure(
        "total_quantity_of_drugs", DRUGS, "nvl(quantity, 0)", _sum_as_double, F.sum
    ),
)


def earliest_deaths(death: DataFrame) -> DataFrame:
    """Return the earliest reported `death_date` for each person."""
    return death.groupBy("person_id").agg(F.min("death_date").alias("death_date"))


def get_visits_in_scope(scope: Scope, tables: Tables) -> DataFrame:
    """Return the visits within `scope`, with a `day` column and the scope's keys."""
    return scope.place(tables[VISIT.name].withColumn("day", F.col(VISIT.date_column)))


def _join_people(
    summary_df: DataFrame, people_df: DataFrame, scope: Scope
) -> DataFrame:
    return people_df.join(
        summary_df,
        "person_id",
        "left" if scope.keeps_people_without_visits else "inner",
    )


def _with_label(df: DataFrame, death: DataFrame, horizon_days: int) -> DataFrame:
    died_within_horizon = F.exists(
        "_label_days", lambda day: is_within_days(day, "death_date", horizon_days)
    )
    labelled = df.join(earliest_deaths(death), "person_id", "left").withColumn(
        LABEL, to_flag(died_within_horizon)
    )
    return labelled.drop("_label_days", "death_date")


def build_labels(
    tables: Tables, scope: Scope, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build only the key columns and the label of a feature table, with the label named `label`."""
    label_days = scope.label_days(horizon_days).alias("_label_days")
    summary_df = scope.choose(
        get_visits_in_scope(scope, tables).groupBy(*scope.keys).agg(label_days)
    )
    df = _join_people(summary_df, tables[PERSON.name].select("person_id"), scope)
    return _with_label(df, tables[DEATH.name], horizon_days).withColumnRenamed(
        LABEL, "label"
    )


def aggregate_daily_visits(visits_df: DataFrame, *aggs: Column) -> DataFrame:
    """Compute `aggs` per person and `day`, plus `number_of_visits`, the count of visit IDs last seen that day.

    Summing that count from any day onward gives the number of distinct visits. `aggs` must ignore all-null rows.
    """
    last_seen_df = visits_df.groupBy(
        "person_id", F.col(VISIT.key).alias("_last_seen")
    ).agg(F.max("day").alias("day"))
    grouped = union_all([visits_df, last_seen_df]).groupBy("person_id", "day")
    return grouped.agg(F.count("_last_seen").alias("number_of_visits"), *aggs)


def _aggregate_visits(
    tables: Tables, names: ConceptNameLookup, scope: Scope, horizon_days: int
) -> DataFrame:
    visits_df = names.with_visit_name(
        tables[VISIT.name].select(*VISIT_COLUMNS, F.col(VISIT.date_column).alias("day"))
    )
    total_aggs = [
        F.count("visit_concept_name").alias("named_visit_count"),
        F.sum(visit_duration_days()).alias("visit_duration"),
        *visit_type_count_aggs(),
    ]
    if scope.places_by_join:
        visits_df = aggregate_daily_visits(visits_df, *total_aggs)
        total_aggs = [
            F.sum(name).alias(name) for name in (*VISIT_TOTALS, *VISIT_TYPE_COUNTS)
        ]
    else:
        total_aggs.append(F.count_distinct(VISIT.key).alias("number_of_visits"))
    date_aggs = [
        scope.age_day().alias("_age_day"),
        scope.label_days(horizon_days).alias("_label_days"),
    ]
    return scope.choose(
        scope.place(visits_df)
        .groupBy(*scope.keys)
        .agg(*total_aggs, *scope.visit_figures(), *date_aggs)
    )


def _aggregate_events(
    tables: Tables, scope: Scope, domain: Domain, measures: Sequence[Measure]
) -> DataFrame:
    domain_measures = [measure for measure in measures if measure.domain == domain]
    events_df = tables[domain.table.name].selectExpr(
        "person_id",
        f"{domain.table.date_column} AS day",
        domain.code,
        domain.type,
        *[f"{measure.value} AS {measure.name}" for measure in domain_measures],
    )
    list_cols = {domain.code: domain.code_list, domain.type: domain.type_list}
    collect_template = "collect_set({})"
    if scope.places_by_join and all(measure.per_day for measure in domain_measures):
        daily_aggs = [
            measure.per_day(measure.name).alias(measure.name)
            for measure in domain_measures
        ]
        events_df = events_df.groupBy("person_id", "day").agg(
            *daily_aggs, *[F.collect_set(name).alias(name) for name in list_cols]
        )
        collect_template = "array_distinct(flatten(collect_list({})))"
    aggs = [
        *[
            measure.aggregate(measure.name).alias(measure.name)
            for measure in domain_measures
        ],
        *[
            F.expr(f"sort_array({collect_template.format(column)}) AS {name}")
            for column, name in list_cols.items()
        ],
    ]
    if (recency := scope.recency("day")) is not None:
        aggs.append(recency.alias(domain.recency_column))
    return scope.place(events_df).groupBy(*scope.keys).agg(*aggs)


def with_event_summaries(
    df: DataFrame,
    tables: Tables,
    scope: Scope,
    domains: Sequence[Domain] = DOMAINS,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Join each domain's recency, list columns and `measures` onto `df`, which must contain the scope's keys.

    Each aggregation is already partitioned by those keys, so the joins shuffle only `df`, and only once.
    """
    for domain in domains:
        df = df.join(
            _aggregate_events(tables, scope, domain, measures), list(scope.keys), "left"
        )
    list_cols = [
        name for domain in domains for name in (domain.code_list, domain.type_list)
    ]
    return df.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in list_cols}
    )


def build_features(
    tables: Tables,
    scope: Scope,
    *,
    labelled: bool = True,
    horizon_days: int = HORIZON_DAYS,
    domains: Sequence[Domain] = DOMAINS,
    measures: Sequence[Measure] = STANDARD_MEASURES,
    names: ConceptNameLookup | None = None,
) -> DataFrame:
    """Build demographic, utilization, recency and code list features for known people, one row per scope key.

    Input rows are not deduplicated, and events are matched by person and date, never by visit ID.
    A domain without events yields null scalars and empty lists. Code lists include all codes unless
    the tables come from `AllowList.applied_to`. The label is 1 if the person's earliest death falls
    within `horizon_days` of one of the scope's `label_days`. If `labelled` is false, the death table
    is never read. If `names` is omitted, concept names are loaded from the concept table.
    """
    names = names or ConceptNameLookup(tables[CONCEPT.name])
    visit_summary_df = _aggregate_visits(tables, names, scope, horizon_days)
    people_df = tables[PERSON.name].select("person_id", "year_of_birth", *DEMOGRAPHICS)
    df = _join_people(
        visit_summary_df, names.with_race_name(people_df, UNKNOWN_RACE), scope
    )
    df = df.withColumn("old", calendar_age("_age_day"))
    if labelled:
        df = _with_label(df, tables[DEATH.name], horizon_days)
    return _select_output_columns(
        with_event_summaries(df, tables, scope, domains, measures), scope, measures
    )


def _select_output_columns(
    df: DataFrame, scope: Scope, measures: Sequence[Measure]
) -> DataFrame:
    """Select the available output columns in a fixed order and fill null visit counts with 0."""
    column_order = [
        *scope.keys,
        "anchor_date",
        *DEMOGRAPHICS,
        "race_concept_name",
        "days_since_latest_visit",
        *VISIT_TOTALS,
        "old",
        *VISIT_TYPE_COUNTS,
        LABEL,
        *[domain.recency_column for domain in DOMAINS],
        *[measure.name for measure in measures],
        *LIST_PREFIXES,
    ]
    available_cols = set(df.columns)
    ordered_df = df.selectExpr(
        *[name for name in column_order if name in available_cols]
    )
    return ordered_df.fillna(0, [*VISIT_TOTALS, *VISIT_TYPE_COUNTS])
