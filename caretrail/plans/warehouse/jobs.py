"""Jobs that load, clean and join the clinical tables."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import map_concurrently, run_concurrently
from caretrail.frames import Tables, fill_missing_rows, create_local_df, union_reports
from caretrail.operators.cleaning import get_clean_table, fill_end_date, first_per_key
from caretrail.operators.constraints import run_all_checks, raise_on_violations
from caretrail.operators.profiling import aggregate_per_column
from caretrail.operators.spine import build_spine, build_person_profiles
from caretrail.operators.wide_table import denormalize
from caretrail.schema import (
    CONCEPT,
    CONDITION,
    DATE,
    DECIMAL,
    DRUG,
    LOAD_SEQ,
    STRING,
    TABLES,
    TIMESTAMP,
    VISIT,
    Table,
)
from caretrail.sources.deliveries import LINE_KEY, load_delivery
from caretrail.sources.outputs import COMPACT_CODEC, OutputFolder
from caretrail.sources.side_files import COLUMN_CATALOG, parse_column_catalog
from caretrail.sources.tables import InputFolder

CHECKSUM_MODULUS = 9973

# SQL templates that convert a value of each type to an integer for checksums. Integers are used as is.
_CHECKSUM_SQL_BY_TYPE = {
    DECIMAL: "CAST({} * 10000000000BD AS decimal(38, 0))",
    DATE: "unix_date({})",
    TIMESTAMP: "86400L * unix_date(date({0})) + 3600 * hour({0}) + 60 * minute({0}) + second({0})",
    STRING: "bigint(conv(left(md5({}), 8), 16, 10))",
}

DRUG_FEATURE_COLUMNS = (
    "drug_exposure_id",
    "person_id",
    "drug_concept_id",
    "drug_exposure_start_date",
    "drug_type_concept_id",
    "quantity",
    "days_supply",
    "visit_occurrence_id",
)


def _get_sort_columns(table: Table) -> list[str]:
    return (
        [table.key]
        if table.key in (CONCEPT.key, "person_id")
        else ["person_id", table.key]
    )


def _union_row_keys(tables: Tables) -> DataFrame:
    """Return `(table_name, key, person_id, load_seq)` for every row of the ten tables."""

    def select_keys(table: Table) -> DataFrame:
        extra_columns = [
            column for column in ("person_id", LOAD_SEQ) if column in table.columns
        ]
        return tables[table.name].selectExpr(f"{table.key} AS key", *extra_columns)

    return union_reports({name: select_keys(table) for name, table in TABLES.items()})


def _build_summary(raw_tables: Tables, stored_tables: Tables) -> DataFrame:
    """Reconcile each table's input row count with the rows actually written."""
    raw_grouped, stored_grouped = (
        _union_row_keys(tables).groupBy("table_name")
        for tables in (raw_tables, stored_tables)
    )
    raw_stats = raw_grouped.agg(
        F.count("*").alias("rows_in"), F.expr("count_if(key IS NULL) AS null_key_rows")
    )
    stored_stats = stored_grouped.agg(
        F.count("*").alias("rows_stored"),
        F.count_distinct("person_id").alias("people"),
        F.sum(F.pmod(LOAD_SEQ, F.lit(CHECKSUM_MODULUS))).alias("seq_checksum"),
    )
    non_unique_tables = [
        name for name, table in TABLES.items() if not table.deduplicated
    ]
    non_unique_grouped = (
        _union_row_keys(stored_tables)
        .where(F.col("table_name").isin(non_unique_tables))
        .groupBy("table_name")
    )
    key_counts = non_unique_grouped.agg(F.count_distinct("key").alias("distinct_keys"))
    expected_tables = create_local_df(
        raw_stats.sparkSession,
        [
            (t.name, "person_id" in t.columns, t.sequenced, t.deduplicated)
            for t in TABLES.values()
        ],
        "table_name string, personal boolean, sequenced boolean, deduplicated boolean",
    )
    stats = raw_stats.join(stored_stats, "table_name", "left").join(
        key_counts, "table_name", "left"
    )
    return fill_missing_rows(stats, expected_tables).selectExpr(
        "table_name",
        "rows_in",
        "null_key_rows",
        "rows_in - null_key_rows - rows_stored AS repeated_rows",
        "rows_stored",
        "IF(deduplicated, rows_stored, distinct_keys) AS distinct_keys",
        "IF(personal, people, NULL) AS people",
        "IF(sequenced, seq_checksum, NULL) AS seq_checksum",
    )


def warehouse_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the warehouse: clean the ten tables, write them clustered by person, and validate them.

    The output folder can be used as input to other jobs. Constraint violations are written to the
    `violations` table without dropping any rows, and fail the job only if `strict` is set. Returns the
    input, dropped and stored row counts per table, with a checksum of the stored rows' `load_seq`.
    """
    raw_tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "warehouse")
    output.require_apart_from(input_dir)

    def write_clean_table(table: Table) -> DataFrame:
        return output.write_clustered(
            get_clean_table(raw_tables, table), table.name, _get_sort_columns(table)
        )

    stored_tables = dict(
        zip(TABLES, map_concurrently(spark, write_clean_table, TABLES.values()))
    )
    violations, summary = run_concurrently(
        spark,
        lambda: output.write_table(run_all_checks(stored_tables), "violations"),
        lambda: output.write_table(
            _build_summary(raw_tables, stored_tables), "build_summary"
        ),
    )
    if strict:
        raise_on_violations(violations)
    return summary


def column_checksums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute counts and a checksum for every column of the ten tables, to verify that two copies match.

    The results are independent of row order and file format, so an export can be reconciled with its import.
    """
    tables = InputFolder(spark, input_dir)

    def compute_checksums(table: Table) -> DataFrame:
        def build_agg_sql(name: str, data_type: str) -> str:
            integer_sql = _CHECKSUM_SQL_BY_TYPE.get(data_type, "{}").format(name)
            return f"count(*), count({name}), nvl(sum(bigint(pmod({integer_sql}, {CHECKSUM_MODULUS}))), 0)"

        agg_exprs = {
            field.name: build_agg_sql(field.name, field.type) for field in table.fields
        }
        return aggregate_per_column(tables[table.name], agg_exprs).toDF(
            "column_name", "stored_rows", "filled_rows", "checksum"
        )

    return union_reports(
        {name: compute_checksums(table) for name, table in TABLES.items()}
    )


def load_files(
    spark: SparkSession, input_dir: str, table_name: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files delivered for a table, matching columns by header name.

    Valid lines are cast to the schema and stored; invalid lines are quarantined with their raw text and the
    rules they violate. Returns one row per data line; rejected lines have `accepted` false and null values.
    """
    table = TABLES[table_name]
    output = OutputFolder(spark, output_dir, "delivery")
    lines = InputFolder(spark, input_dir).delivery_lines(table)
    delivery = load_delivery(lines, table, output, f"delivered_{table.name}")
    return delivery.lines.selectExpr(
        *LINE_KEY, "accepted", *[field.name for field in table.fields]
    )


def load_visit_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered visit files with the declared schema, quarantining invalid lines; see `load_files`."""
    return load_files(spark, input_dir, VISIT.name, output_dir)


def scan_drug_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = DRUG_FEATURE_COLUMNS,
) -> DataFrame:
    """Read only the given columns from the delivered drug files, parsing float-formatted ids as integers.

    A line is rejected only if it is malformed or one of these columns is invalid. The number of rejected
    lines is reported in `scan_report.json`.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "drug_scan")
    delivery = load_delivery(
        tables.delivery_lines(DRUG), DRUG, output, "scanned_drugs", columns
    )
    output.report({"lines_left_out": delivery.quarantined.count()}, "scan_report")
    return delivery.accepted


def clean_conditions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate conditions by id, fill missing end dates, and write the result clustered by person.

    The first loaded row per id is kept. `source_rows` is the number of input rows with that id.
    """
    conditions = InputFolder(spark, input_dir)[CONDITION.name].where(
        F.col(CONDITION.key).isNotNull()
    )
    deduplicated = first_per_key(
        conditions, [CONDITION.key], [LOAD_SEQ], F.count("*").alias("source_rows")
    )
    cleaned = fill_end_date(deduplicated, "condition_start_date", "condition_end_date")
    output = OutputFolder(spark, output_dir, "conditions")
    return output.write_clustered(
        cleaned, "clean_conditions", _get_sort_columns(CONDITION)
    ).select(
        CONDITION.key,
        "person_id",
        "condition_concept_id",
        "condition_start_date",
        "condition_end_date",
        "condition_type_concept_id",
        "condition_status_concept_id",
        "visit_occurrence_id",
        LOAD_SEQ,
        "source_rows",
    )


def visit_spine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write visits joined to demographics, concept names and deaths, exposed as the SQL view `visit_spine`."""
    spine = build_spine(InputFolder(spark, input_dir))
    return OutputFolder(spark, output_dir, "spine").write_view(spine, "visit_spine")


def person_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per person: visit counts, days in care in the last year of life, and age at death."""
    profiles = build_person_profiles(InputFolder(spark, input_dir))
    return OutputFolder(spark, output_dir, "profile").write_view(
        profiles, "person_profile"
    )


def denormalized_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    drugs_by_visit: bool = False,
) -> DataFrame:
    """Write a denormalized table that joins every person to all of their records.

    The stored table has every source column. Returns each row's ids and the columns whose names appear
    in multiple source tables.
    """
    wide_df = denormalize(InputFolder(spark, input_dir), drugs_by_visit)
    view_name = "denormalized_by_visit" if drugs_by_visit else "denormalized_records"
    stored_df = OutputFolder(spark, output_dir, "denormalized").write_view(
        wide_df, view_name, COMPACT_CODEC
    )
    return stored_df.select(
        "person_id",
        "visit_occurrence_id",
        "condition_occurrence_id",
        "observation_id",
        "observation_period_id",
        "measurement_id",
        "procedure_occurrence_id",
        "drug_exposure_id",
        "death_date",
        "provider_id",
        "stop_reason",
        "value_as_number",
        "quantity",
    )


def denormalized_by_visit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized table with each drug joined only to its own visit, greatly reducing fan-out."""
    return denormalized_records(spark, input_dir, output_dir, drugs_by_visit=True)


def useful_columns_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each patient table with only the columns that the catalog marks as useful.

    Returns each of those catalog entries, whether the column exists, and its total and non-null row counts.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "useful_columns")
    catalog = parse_column_catalog(tables.side_file(COLUMN_CATALOG))
    join_keys = ["table_name", "column_name"]
    key_schema = "table_name string, column_name string"
    declared_columns = [
        (name, column)
        for name in TABLES
        if name != CONCEPT.name
        for column in TABLES[name].columns
    ]
    useful_columns = defaultdict(set)
    for name, column in (
        create_local_df(spark, declared_columns, key_schema)
        .join(catalog, join_keys, "left_semi")
        .collect()
    ):
        useful_columns[name].add(column)

    def extract_table(name: str) -> list[tuple]:
        columns = [
            column for column in TABLES[name].columns if column in useful_columns[name]
        ]
        stored_df = output.write_table(tables.scan(name, columns), f"useful/{name}")
        counts = aggregate_per_column(
            stored_df, {column: f"count(*), count({column})" for column in columns}
        )
        return [
            (name, column, True, row_count, non_null_count)
            for column, row_count, non_null_count in counts.collect()
        ]

    column_stats = [
        row
        for rows in map_concurrently(spark, extract_table, list(useful_columns))
        for row in rows
    ]
    stats_schema = f"{key_schema}, found boolean, table_rows bigint, filled_rows bigint"
    return catalog.join(
        create_local_df(spark, column_stats, stats_schema), join_keys, "left"
    ).fillna(False, "found")
