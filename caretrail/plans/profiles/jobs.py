"""Jobs that profile the clinical tables and the windowed training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import map_concurrently
from caretrail.features.builder import LABEL, Measure, build_features
from caretrail.features.scopes import TumblingWindowScope, build_window_grid
from caretrail.features.standard import window_table
from caretrail.frames import create_local_df, union_reports
from caretrail.operators.cleaning import fill_missing
from caretrail.operators.histograms import build_value_histograms
from caretrail.operators.profiling import (
    approx_distinct,
    approx_quartiles,
    describe_numeric_columns,
    describe_string_columns,
    find_constant_columns,
    find_narrow_types,
    find_redundant_columns,
    get_numeric_columns,
    with_narrow_types,
)
from caretrail.schema import (
    CONDITION,
    DOMAINS,
    DRUGS,
    MEASUREMENT,
    PERSON,
    TABLES,
    VISIT,
)
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.tables import InputFolder
from caretrail.sources.workspace import staged

HISTOGRAM_BINS = {
    "outpatient_visit_count": 50,
    "old": 75,
    "total_quantity_of_drugs": 100,
}
OUTCOME_FEATURES = ("old", "outpatient_visit_count")


def feature_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the training table's numeric columns: counts, mode, mean, stddev and exact quartiles."""
    features = window_table(InputFolder(spark, input_dir), allow_list=None)
    return describe_numeric_columns(
        features, get_numeric_columns(features, exclude=TumblingWindowScope.keys)
    )


def feature_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the training rows in equal-width bins of outpatient visits, age and drug quantity."""
    tables = InputFolder(spark, input_dir)
    exact_quantity = Measure("total_quantity_of_drugs", DRUGS, "quantity", F.sum)
    features = build_features(
        tables,
        TumblingWindowScope(build_window_grid(tables)),
        domains=[DRUGS],
        measures=[exact_quantity],
    )
    return build_value_histograms(features, HISTOGRAM_BINS)


def outcome_by_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count training rows, distinct people and death labels by age and by outpatient visit count."""
    tables = InputFolder(spark, input_dir)
    features = fill_missing(
        build_features(
            tables, TumblingWindowScope(build_window_grid(tables)), domains=()
        )
    )
    unpivoted = features.unpivot(
        ["person_id", LABEL], list(OUTCOME_FEATURES), "feature", "feature_value"
    )
    return unpivoted.groupBy("feature", "feature_value").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("person_id").alias("people"),
        F.sum(LABEL).alias("deaths"),
    )


def narrow_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table with nulls as 0 and numeric columns downcast to the smallest lossless type."""
    features = staged(fill_missing(window_table(InputFolder(spark, input_dir))))
    column_ranges = find_narrow_types(features)
    OutputFolder(spark, output_dir, "narrow").write_table(
        with_narrow_types(features, column_ranges), "windows_narrow"
    )
    return create_local_df(
        spark,
        column_ranges,
        "column_name string, minimum double, maximum double, narrow_type string",
    )


def category_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile string columns in the person, visit and event tables: completeness, cardinality, top values."""
    tables = InputFolder(spark, input_dir)
    table_names = [PERSON.name, VISIT.name, *[domain.table.name for domain in DOMAINS]]
    return union_reports(
        {name: describe_string_columns(tables[name]) for name in table_names}
    )


def redundant_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find columns in the person, visit and condition tables that are redundant with an earlier column."""
    tables = InputFolder(spark, input_dir)
    table_names = [PERSON.name, VISIT.name, CONDITION.name]
    reports = map_concurrently(
        spark, lambda name: find_redundant_columns(tables[name]), table_names
    )
    return union_reports(dict(zip(table_names, reports)))


def constant_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find constant columns, which carry no information, in all ten tables."""
    tables = InputFolder(spark, input_dir)
    return union_reports({name: find_constant_columns(tables[name]) for name in TABLES})


def approx_measurement_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each measurement in one pass: exact count and range, approximate quartiles and patient count."""
    measurements = InputFolder(spark, input_dir)[MEASUREMENT.name].selectExpr(
        "measurement_concept_id", "double(value_as_number) AS value", "person_id"
    )
    return (
        measurements.where("measurement_concept_id IS NOT NULL AND value IS NOT NULL")
        .groupBy("measurement_concept_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("value").alias("minimum"),
            *approx_quartiles("value"),
            F.max("value").alias("maximum"),
            approx_distinct("person_id").alias("approx_people"),
        )
    )
