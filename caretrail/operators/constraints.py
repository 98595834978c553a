"""Data quality checks for constraints that a database would enforce but Parquet does not.

Each check returns a report of violation counts without raising. Use `raise_on_violations` to fail on a report.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import (
    Tables,
    fill_missing_rows,
    create_local_df,
    union_reports,
    union_all,
)
from caretrail.functions.numbers import sum_or_zero
from caretrail.operators.profiling import aggregate_per_column
from caretrail.schema import CONCEPT, DEATH, PERSON, TABLES, VISIT, Table

KEYED_TABLES = tuple(table for table in TABLES.values() if table is not DEATH)

# Concept ID columns whose values do not have to exist in the concept table.
_UNCONSTRAINED_CONCEPT_COLUMNS = (
    "admitting_source_concept_id",
    "obs_event_field_concept_id",
)

# SQL check constraints for the concept table, by column. Nulls pass every rule.
CONCEPT_RULES = {
    "concept_name": "concept_name <> ''",
    "concept_code": "concept_code <> ''",
    "standard_concept": "standard_concept IN ('C', 'S')",
    "invalid_reason": "invalid_reason IN ('D', 'U')",
}

_MAX_FAILURES_SHOWN = 20


class ConstraintViolation(ValueError):
    """Raised when the data violates an enforced constraint."""


class ForeignKey(NamedTuple):
    table_name: str
    column_name: str
    parent_table: str


def _get_parent_table(table: Table, column: str) -> Table | None:
    if column == table.key or column in _UNCONSTRAINED_CONCEPT_COLUMNS:
        return None
    return next(
        (parent for parent in (PERSON, VISIT, CONCEPT) if column.endswith(parent.key)),
        None,
    )


FOREIGN_KEYS = tuple(
    ForeignKey(table.name, column, parent.name)
    for table in KEYED_TABLES
    for column in table.columns
    if (parent := _get_parent_table(table, column))
)


def get_key_columns(table: Table) -> list[str]:
    """Return the table's primary and foreign key columns, the only ones `check_foreign_keys` reads."""
    return [
        table.key,
        *[fk.column_name for fk in FOREIGN_KEYS if fk.table_name == table.name],
    ]


def raise_on_violations(
    report_df: DataFrame, failure_condition: str = "violations > 0"
) -> DataFrame:
    """Raise with the first rows that match `failure_condition`, or return the report if there are none."""
    failures = report_df.where(failure_condition).take(_MAX_FAILURES_SHOWN)
    if failures:
        raise ConstraintViolation("\n".join(str(row.asDict()) for row in failures))
    return report_df


def check_primary_keys(tables: Tables) -> DataFrame:
    """Count null and duplicate primary keys per table, before (stage `raw`) and after cleaning (`cleaned`).

    Both stages are derived from one row count per key, since cleaning keeps none, one or all of a key's rows.
    """
    indexed_tables = list(enumerate(KEYED_TABLES))
    keys_df = union_all(
        tables[table.name].selectExpr(f"{index} AS table_no", f"{table.key} AS key")
        for index, table in indexed_tables
    )
    is_deduplicated = F.col("table_no").isin(
        [index for index, table in indexed_tables if table.deduplicated]
    )
    is_null_key = F.col("key").isNull()
    row_count = F.col("rows")
    counts_df = (
        keys_df.groupBy("table_no", "key")
        .agg(F.count("*").alias("raw"))
        .where("key IS NULL OR raw > 1")
        .withColumn(
            "cleaned",
            F.when(is_null_key, 0).when(is_deduplicated, 1).otherwise(F.col("raw")),
        )
        .unpivot(["table_no", "key"], ["raw", "cleaned"], "stage", "rows")
        .groupBy("table_no", "stage")
        .agg(
            sum_or_zero(F.when(is_null_key, row_count)).alias("null_key_rows"),
            F.count_if(~is_null_key & (row_count > 1)).alias("repeated_keys"),
            sum_or_zero(F.when(~is_null_key, row_count - 1)).alias("surplus_rows"),
        )
    )
    stages = [
        (index, table.name, stage)
        for index, table in indexed_tables
        for stage in ("raw", "cleaned")
    ]
    expected_df = create_local_df(
        keys_df.sparkSession, stages, "table_no int, table_name string, stage string"
    )
    passed = F.expr("null_key_rows = 0 AND repeated_keys = 0")
    return (
        fill_missing_rows(counts_df, expected_df)
        .drop("table_no")
        .withColumn("passed", passed)
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Count each foreign key's non-null values and those missing from its parent table.

    Each table is scanned once for all of its foreign keys. Values are aggregated before the join to
    the parent keys, so a hot key (such as a code on a third of the rows) is looked up only once.
    """
    parent_indexes = {
        parent.name: index for index, parent in enumerate((PERSON, VISIT, CONCEPT))
    }

    def unpivot_foreign_keys(table: Table) -> DataFrame | None:
        entries = [
            f"{index}, {parent_indexes[fk.parent_table]}, {fk.column_name}"
            for index, fk in enumerate(FOREIGN_KEYS)
            if fk.table_name == table.name
        ]
        stack_sql = (
            f"stack({len(entries)}, {', '.join(entries)}) AS (key_no, parent_no, value)"
        )
        return tables[table.name].selectExpr(stack_sql) if entries else None

    fk_values_df = union_all(
        df for df in map(unpivot_foreign_keys, KEYED_TABLES) if df is not None
    )
    parent_keys_df = union_all(
        tables[name].selectExpr(
            f"{index} AS parent_no", f"{TABLES[name].key} AS value", "true AS found"
        )
        for name, index in parent_indexes.items()
    )
    is_orphan = F.col("found").isNull()
    counts_df = (
        fk_values_df.where("value IS NOT NULL")
        .groupBy("key_no", "parent_no", "value")
        .count()
        .join(parent_keys_df.distinct(), ["parent_no", "value"], "left")
        .groupBy("key_no")
        .agg(
            F.sum("count").alias("checked_rows"),
            sum_or_zero(F.when(is_orphan, F.col("count"))).alias("violations"),
            F.count_if(is_orphan).alias("missing_values"),
        )
    )
    expected_df = create_local_df(
        fk_values_df.sparkSession,
        [(index, *fk) for index, fk in enumerate(FOREIGN_KEYS)],
        "key_no int, table_name string, column_name string, parent_table string",
    )
    return fill_missing_rows(counts_df, expected_df).drop("key_no")


def check_concept_values(concept_df: DataFrame) -> DataFrame:
    """Count the violations of each rule in `CONCEPT_RULES` and report the lowest violating concept ID."""
    return aggregate_per_column(
        concept_df,
        {
            column: f"""count(*) AS checked_rows, count_if(NOT ({rule})) AS violations,
                        min(IF(NOT ({rule}), concept_id, NULL)) AS first_concept_id"""
            for column, rule in CONCEPT_RULES.items()
        },
    )


def _aggregate_table_columns(
    tables: Tables, aggs_by_table: dict[str, dict[str, str]]
) -> DataFrame:
    reports = {
        name: aggregate_per_column(tables[name], aggs)
        for name, aggs in aggs_by_table.items()
        if aggs
    }
    return union_reports(reports)


def check_text_lengths(tables: Tables) -> DataFrame:
    """Count the values that exceed each string column's declared maximum length, in code points."""
    aggs_by_table = {
        table.name: {
            field.name: f"""{field.max_length} AS max_length, count({field.name}) AS filled_rows,
                            count_if(length({field.name}) > {field.max_length}) AS violations,
                            max(length({field.name})) AS longest"""
            for field in table.fields
            if field.max_length is not None
        }
        for table in TABLES.values()
    }
    return _aggregate_table_columns(tables, aggs_by_table)


def check_required_columns(tables: Tables) -> DataFrame:
    """Count the nulls in each required column."""
    aggs_by_table = {
        table.name: {
            field.name: f"count(*) AS checked_rows, count_if({field.name} IS NULL) AS violations"
            for field in table.fields
            if field.required
        }
        for table in TABLES.values()
    }
    return _aggregate_table_columns(tables, aggs_by_table)


def run_all_checks(tables: Tables) -> DataFrame:
    """Return `(table_name, column_name, rule, violations)` for every check, including those that pass."""
    pk_by_table = F.create_map(
        *[F.lit(name) for table in KEYED_TABLES for name in (table.name, table.key)]
    )
    pk_report_df = check_primary_keys(tables).where("stage = 'raw'")
    reports = {
        "primary_key": pk_report_df.withColumns(
            {
                "column_name": pk_by_table[F.col("table_name")],
                "violations": F.expr("null_key_rows + surplus_rows"),
            }
        ),
        "foreign_key": check_foreign_keys(tables),
        "value": check_concept_values(tables[CONCEPT.name]).withColumn(
            "table_name", F.lit(CONCEPT.name)
        ),
        "length": check_text_lengths(tables),
        "required": check_required_columns(tables),
    }
    return union_all(
        report_df.selectExpr(
            "table_name", "column_name", f"'{rule}' AS rule", "violations"
        )
        for rule, report_df in reports.items()
    )
