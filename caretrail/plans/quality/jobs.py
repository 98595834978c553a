"""Data quality jobs. Each returns a report, and raises on constraint violations only if `strict` is set."""

from pyspark.sql import DataFrame, SparkSession

from caretrail.frames import union_reports
from caretrail.operators.cleaning import get_clean_table
from caretrail.operators.constraints import (
    CONCEPT_RULES,
    KEYED_TABLES,
    check_concept_values,
    check_foreign_keys,
    check_primary_keys,
    check_required_columns,
    check_text_lengths,
    raise_on_violations,
    get_key_columns,
)
from caretrail.schema import CONCEPT, DRUG, VISIT
from caretrail.sources.deliveries import validate_lines, summarize_violations
from caretrail.sources.tables import InputFolder


def primary_key_check(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the nine primary keys are non-null and unique, before and after cleaning."""
    report = check_primary_keys(InputFolder(spark, input_dir))
    return raise_on_violations(report, "NOT passed") if strict else report


def foreign_key_check(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Check the 48 foreign keys from the cleaned tables to the person, visit and concept tables."""
    tables = InputFolder(spark, input_dir)
    clean_tables = {
        table.name: get_clean_table(tables, table, *get_key_columns(table))
        for table in KEYED_TABLES
    }
    report = check_foreign_keys(clean_tables)
    return raise_on_violations(report) if strict else report


def concept_value_check(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Check the cleaned concept table for empty names and codes, and for invalid flag values."""
    concepts = get_clean_table(
        InputFolder(spark, input_dir), CONCEPT, CONCEPT.key, *CONCEPT_RULES
    )
    report = check_concept_values(concepts)
    return raise_on_violations(report) if strict else report


def text_length_check(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Check every string column in the ten tables against its declared maximum length."""
    report = check_text_lengths(InputFolder(spark, input_dir))
    return raise_on_violations(report) if strict else report


def required_column_check(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the required columns in the ten tables contain no nulls."""
    report = check_required_columns(InputFolder(spark, input_dir))
    return raise_on_violations(report) if strict else report


def delivery_schema_check(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Report schema violations in visit and drug files by file, column and rule, with count and first line."""
    tables = InputFolder(spark, input_dir)
    validated = {
        table.name: validate_lines(tables.delivery_lines(table), table)
        for table in (VISIT, DRUG)
    }
    report = union_reports(
        {name: summarize_violations(lines) for name, lines in validated.items()}
    ).select(
        "file_id", "table_name", "column_name", "rule", "violations", "first_line_no"
    )
    return raise_on_violations(report) if strict else report
