"""Reports on people, visits and deaths.

Most reports describe the visit spine without building it. Each side of the join is pre-aggregated to
one row per person, which avoids the fan-out of joining a person's visits to their death records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.features.scopes import get_last_visits
from caretrail.frames import Tables, fill_missing_rows, create_local_df, union_reports
from caretrail.functions.dates import calendar_age, calendar_parts
from caretrail.functions.numbers import sum_or_zero
from caretrail.operators.chains import resolve_chains
from caretrail.operators.cleaning import get_clean_table
from caretrail.operators.concepts import ConceptNameLookup
from caretrail.operators.histograms import build_bar_histogram
from caretrail.operators.joins import salted_join
from caretrail.operators.ordering import with_row_number, get_top_rows, with_position
from caretrail.schema import CONCEPT, DEATH, PERSON, TABLES, VISIT
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.side_files import CAUSE_REPORT, parse_cause_report
from caretrail.sources.tables import InputFolder

TOP_PEOPLE = 20


def _with_death_reports(people: DataFrame, tables: Tables) -> DataFrame:
    report_counts = (
        tables[DEATH.name].groupBy("person_id").agg(F.count("*").alias("death_reports"))
    )
    return people.join(report_counts, "person_id", "left")


def _summarize_care_per_person(tables: Tables) -> DataFrame:
    """Return each person with their count of cleaned `visits` and `span_days` from first start to last end."""
    span_days = F.datediff(F.max("visit_end_date"), F.min("visit_start_date")).alias(
        "span_days"
    )
    visits = get_clean_table(
        tables, VISIT, "person_id", "visit_start_date", "visit_end_date"
    )
    visit_stats = visits.groupBy("person_id").agg(
        F.count("*").alias("visits"), span_days
    )
    return (
        tables[PERSON.name]
        .join(visit_stats, "person_id", "left")
        .fillna(0, ["visits", "span_days"])
    )


def people_by_race(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total and deceased people by race name. People without a race name are grouped under null."""
    tables = InputFolder(spark, input_dir)
    people = ConceptNameLookup(tables[CONCEPT.name]).with_race_name(tables[PERSON.name])
    return (
        _with_death_reports(people, tables)
        .groupBy("race_concept_name")
        .agg(
            F.count("*").alias("people"),
            F.count("death_reports").alias("deceased_people"),
        )
    )


def death_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct deceased people overall and by death type, year and month, ranked by descending count.

    Year and month come from `death_datetime`; records where it is null go in the null bucket.
    """
    buckets = InputFolder(spark, input_dir)[DEATH.name].selectExpr(
        "person_id",
        """stack(4, 'total', bigint(NULL),
                    'type', death_type_concept_id,
                    'year', bigint(year(death_datetime)),
                    'month', bigint(month(death_datetime))) AS (report, bucket)""",
    )
    total_placeholder = create_local_df(
        spark, [(None, "total", None)], "person_id bigint, report string, bucket bigint"
    )
    death_count = F.count_distinct("person_id").alias("deaths")
    counts = (
        buckets.union(total_placeholder).groupBy("report", "bucket").agg(death_count)
    )
    return with_position(
        counts, [F.desc("deaths"), F.asc_nulls_last("bucket")], by=["report"]
    )


def visits_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count cleaned visits by visit concept name, for everyone in the person table and for the deceased."""
    tables = InputFolder(spark, input_dir)
    group_keys = ("person_id", "visit_concept_id")
    visit_counts = (
        get_clean_table(tables, VISIT, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("visits"))
    )
    people = _with_death_reports(tables[PERSON.name], tables).join(
        visit_counts, "person_id", "left"
    )
    counts = (
        ConceptNameLookup(tables[CONCEPT.name])
        .with_visit_name(people)
        .groupBy("visit_concept_name")
        .agg(
            sum_or_zero("visits").alias("number_of_visits"),
            sum_or_zero(F.when(F.col("death_reports") > 0, F.col("visits"))).alias(
                "visits_of_deceased"
            ),
        )
    )
    return with_position(
        counts, [F.desc("number_of_visits"), F.asc_nulls_last("visit_concept_name")]
    )


def top_visitors(
    spark: SparkSession, input_dir: str, count: int = TOP_PEOPLE
) -> DataFrame:
    """List the people with the most visit spine rows, where each visit repeats once per death record."""
    tables = InputFolder(spark, input_dir)
    visit_counts = _with_death_reports(
        _summarize_care_per_person(tables), tables
    ).selectExpr(
        "person_id",
        "visits * nvl(death_reports, 1) AS number_of_visits",
        "visits AS distinct_visits",
    )
    return get_top_rows(visit_counts, [F.desc("number_of_visits"), "person_id"], count)


def _get_care_spans(tables: Tables, deceased_only: bool) -> DataFrame:
    people = _summarize_care_per_person(tables)
    if deceased_only:
        people = _with_death_reports(people, tables).where("death_reports > 0")
    return people.select("person_id", "span_days")


def longest_care_spans(
    spark: SparkSession,
    input_dir: str,
    count: int = TOP_PEOPLE,
    deceased_only: bool = False,
) -> DataFrame:
    """List the people with the most days from first visit to last discharge (0 if either date is null)."""
    spans = _get_care_spans(InputFolder(spark, input_dir), deceased_only)
    return get_top_rows(spans, [F.desc("span_days"), "person_id"], count)


def care_span_histogram(
    spark: SparkSession, input_dir: str, deceased_only: bool = False
) -> DataFrame:
    """Build a text histogram of the days from first visit to last discharge."""
    return build_bar_histogram(
        _get_care_spans(InputFolder(spark, input_dir), deceased_only), "span_days"
    )


def death_age_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a text histogram of age at death, weighted by visit count. Survivors have no bucket."""
    tables = InputFolder(spark, input_dir)
    death_year = F.trunc("death_datetime", "year").alias("death_year")
    report_counts = (
        tables[DEATH.name]
        .groupBy("person_id", death_year)
        .agg(F.count("*").alias("reports"))
    )
    people_with_deaths = _summarize_care_per_person(tables).join(
        report_counts, "person_id", "left"
    )
    histogram_columns = {
        "age": calendar_age("death_year"),
        "weight": F.expr("visits * nvl(reports, 1)"),
    }
    return build_bar_histogram(
        people_with_deaths.withColumns(histogram_columns), "age", "weight"
    )


def cause_report_ranking(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the cause-of-death report's rows by deaths, and write its footer to the `cause_notes` table.

    The report mixes totals with detail rows, so summing its rows would double-count.
    """
    causes, notes = parse_cause_report(
        InputFolder(spark, input_dir).side_file(CAUSE_REPORT)
    )
    OutputFolder(spark, output_dir, "causes").write_table(notes, "cause_notes")
    return with_row_number(causes, [F.desc_nulls_last("deaths"), "line_no"]).selectExpr(
        "int(position) AS position",
        "cause",
        "cause_code",
        "deaths",
        "population",
        "crude_rate",
    )


def event_date_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the date range, row count and person count of each table that has a date column."""
    tables = InputFolder(spark, input_dir)
    date_columns = {
        name: table.date_column for name, table in TABLES.items() if table.date_column
    }
    events = union_reports(
        {
            name: tables[name].selectExpr("person_id", f"{column} AS day")
            for name, column in date_columns.items()
        }
    )
    by_person, by_day = (
        events.groupBy("table_name", column).count() for column in ("person_id", "day")
    )
    person_stats = by_person.groupBy("table_name").agg(
        F.count("person_id").alias("people"),
        F.max("count").alias("largest_person_rows"),
    )
    date_stats = by_day.groupBy("table_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("day").isNull(), F.col("count"))).alias("undated_rows"),
        F.count("day").alias("distinct_dates"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    expected_tables = create_local_df(
        spark, [(name,) for name in date_columns], "table_name string"
    )
    return fill_missing_rows(
        person_stats.join(date_stats, "table_name"), expected_tables
    ).select(
        "table_name",
        "row_count",
        "undated_rows",
        "people",
        "distinct_dates",
        "first_date",
        "last_date",
        "largest_person_rows",
    )


def visit_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each cleaned visit to the first visit in its chain, and detect dangling references and cycles."""
    parent_column = "preceding_visit_occurrence_id"
    visits = get_clean_table(
        InputFolder(spark, input_dir), VISIT, VISIT.key, parent_column
    )
    return resolve_chains(visits, VISIT.key, parent_column).withColumnRenamed(
        "end_key", "first_visit_id"
    )


def last_visit_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each visit with the person's latest visit date, its date parts and the days until that date."""
    visits = InputFolder(spark, input_dir)[VISIT.name]
    days_before_last = F.datediff("last_visit_date", "visit_start_date").alias(
        "days_before_last"
    )
    return (
        salted_join(visits, get_last_visits(visits, "last_visit_date"), "person_id")
        .select(
            VISIT.key,
            "person_id",
            "visit_start_date",
            "last_visit_date",
            days_before_last,
        )
        .withColumns(calendar_parts("last_visit_date", "last"))
    )
