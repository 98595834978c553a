"""Feature table audits: excluded records and sensitivity to parameter choices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.features.builder import LABEL, earliest_deaths, aggregate_daily_visits
from caretrail.features.scopes import LookbackScope, get_last_visits
from caretrail.frames import Tables, union_all
from caretrail.functions.dates import WindowGrid, outcome_label
from caretrail.operators.codes import union_events
from caretrail.schema import DEATH, DOMAINS, PERSON, VISIT

_SOURCE_TABLES = {
    "visit": VISIT.name,
    **{domain.name: domain.table.name for domain in DOMAINS},
}


def _union_events_and_visits(tables: Tables) -> DataFrame:
    """Union all events with the visits, which get the domain `visit` and their visit ID as `concept_id`."""
    visits_df = tables[VISIT.name].selectExpr(
        "'visit' AS domain",
        "person_id",
        "visit_start_date AS day",
        "visit_occurrence_id AS concept_id",
    )
    return union_all([union_events(tables), visits_df])


def compute_days_to_death(tables: Tables, max_days: int) -> DataFrame:
    """Compute the days from the last dated record to death per person and source, capped at `max_days`.

    Survivors get `max_days`, so these columns leak the label and must never be used as model features.
    """
    last_date_aggs = [
        F.expr(f"max(IF(domain = '{name}', day, NULL)) AS last_{name}")
        for name in _SOURCE_TABLES
    ]
    last_dates_df = (
        _union_events_and_visits(tables).groupBy("person_id").agg(*last_date_aggs)
    )
    people_df = tables[PERSON.name].join(
        earliest_deaths(tables[DEATH.name]), "person_id", "left"
    )
    return people_df.join(last_dates_df, "person_id", "left").selectExpr(
        "person_id",
        "death_date",
        *[
            f"IF(last_{name} IS NULL, NULL, least(datediff(death_date, last_{name}), {max_days})) AS {name}_days"
            for name in _SOURCE_TABLES
        ],
    )


def sweep_lookbacks(
    tables: Tables, lookback_lengths: Sequence[int], horizon_days: int
) -> DataFrame:
    """Count visits, event rows and distinct codes per known person and lookback length.

    Records are pre-aggregated by day and joined once, using the longest lookback. All lengths are
    computed in a single aggregation and only exploded into rows at the end.
    """
    lookback_lengths = sorted(set(lookback_lengths))
    keys = ("person_id", "anchor_date")
    visits_df = aggregate_daily_visits(
        tables[VISIT.name].selectExpr("person_id", VISIT.key, "visit_start_date AS day")
    )
    events_df = union_events(tables).groupBy("person_id", "day", "domain")
    events_df = events_df.agg(
        F.count("*").alias("rows"), F.collect_set("concept_id").alias("codes")
    )
    daily_df = LookbackScope(
        get_last_visits(tables[VISIT.name]), lookback_lengths[-1]
    ).place(union_all([visits_df, events_df]))

    def build_metrics_sql(days: int) -> str:
        in_lookback = f"datediff(anchor_date, day) < {days}"
        predicates = {
            domain.name: f"{in_lookback} AND domain = '{domain.name}'"
            for domain in DOMAINS
        }
        code_counts = [
            f"size(array_distinct(flatten(collect_list(IF({predicate}, codes, NULL)))))"
            for predicate in predicates.values()
        ]
        fields = [
            f"{days} AS lookback_days",
            f"sum(IF({in_lookback}, nvl(number_of_visits, 0), 0)) AS number_of_visits",
            *[
                f"sum(IF({predicate}, rows, 0)) AS {name}_rows"
                for name, predicate in predicates.items()
            ],
            f"bigint({' + '.join(code_counts)}) AS distinct_codes",
        ]
        return f"struct({', '.join(fields)})"

    sweep_df = daily_df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(map(build_metrics_sql, lookback_lengths))}) AS sweep")
    )
    label = outcome_label("anchor_date", "death_date", horizon_days).alias(LABEL)
    return (
        sweep_df.join(tables[PERSON.name], "person_id", "left_semi")
        .join(earliest_deaths(tables[DEATH.name]), "person_id", "left")
        .select("person_id", F.inline("sweep"), label)
    )


def audit_window_losses(tables: Tables, grid: WindowGrid) -> DataFrame:
    """Count each table's rows and people by status: `used` in windowed features, or the exclusion reason."""
    table_names = list(_SOURCE_TABLES.values())
    window_counts_df = (
        _union_events_and_visits(tables)
        .groupBy(
            "person_id",
            F.isnull("day").alias("undated"),
            grid.window_of("day").alias("window_id"),
        )
        .agg(
            *[
                F.expr(f"count_if(domain = '{source}') AS {name}")
                for source, name in _SOURCE_TABLES.items()
            ]
        )
    )
    status = (
        F.when(F.col("known").isNull(), "unknown_person")
        .when(F.col("undated"), "undated")
        .when(F.col("window_id") < 0, "before_origin")
        .when(F.col(VISIT.name) == 0, "no_visit_in_window")
        .otherwise("used")
    )
    return (
        window_counts_df.join(
            tables[PERSON.name].selectExpr("person_id", "true AS known"),
            "person_id",
            "left",
        )
        .groupBy("person_id", status.alias("fate"))
        .agg(*[F.sum(name).alias(name) for name in table_names])
        .unpivot("fate", table_names, "table_name", "rows")
        .where("rows > 0")
        .groupBy("table_name", "fate")
        .agg(F.sum("rows").alias("row_count"), F.count("*").alias("people"))
    )


def find_unscored_people(tables: Tables) -> DataFrame:
    """Return people who get no feature row for lack of a dated visit, with the reason and their event count."""
    visit_counts_df = (
        tables[VISIT.name]
        .groupBy("person_id")
        .agg(F.count("visit_start_date").alias("dated_visits"))
    )
    event_counts_df = (
        union_events(tables).groupBy("person_id").agg(F.count("*").alias("event_rows"))
    )
    unscored_df = (
        tables[PERSON.name]
        .join(visit_counts_df, "person_id", "left")
        .where("nvl(dated_visits, 0) = 0")
    )
    return unscored_df.join(event_counts_df, "person_id", "left").selectExpr(
        "person_id",
        "IF(dated_visits IS NULL, 'no_visit', 'undated_visits') AS reason",
        "nvl(event_rows, 0) AS event_rows",
    )
