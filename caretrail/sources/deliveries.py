"""Ingestion of external CSV deliveries, which may have malformed lines and a different header in each file."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import ensure_min_partitions
from caretrail.functions.parsing import (
    unquote_csv_field,
    parse_value,
    split_record,
    strip_quotes,
)
from caretrail.operators.joins import broadcast_if_small, skew_join
from caretrail.schema import STRING, Field, Table
from caretrail.sources.outputs import OutputFolder

LINE_KEY = ("file_id", "line_no")


def _parse_headers(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each file's column count and the index of each requested field, or -1 if it is missing."""
    column_names = F.transform(split_record(F.col("line")), strip_quotes).alias(
        "_names"
    )
    indices_sql = ", ".join(
        f"int(array_position(_names, '{field.name}')) - 1" for field in fields
    )
    headers = lines.where("line_no = 1").select("file_id", column_names)
    return headers.selectExpr(
        "file_id", "array_size(_names) AS _width", f"array({indices_sql}) AS _places"
    )


def _rule_violation_sql(field: Field) -> str | None:
    """Build a SQL expression that yields `<column>:<rule>` if the field violates a rule, and null otherwise."""
    raw_column = f"_{field.name}"
    conditions = {}
    if field.required:
        conditions["required"] = f"{raw_column} IS NULL"
    if field.type != STRING:
        conditions["type"] = f"{raw_column} IS NOT NULL AND {field.name} IS NULL"
    if field.max_length is not None:
        conditions["length"] = f"length({raw_column}) > {field.max_length}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{field.name}:{rule}'"
        for rule, condition in conditions.items()
    )
    return f"CASE {when_clauses} END" if conditions else None


def validate_lines(
    lines: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each data line and validate it against the table schema, optionally limited to `columns`.

    Returns `file_id`, `line_no`, the raw `line`, the typed columns and `reason`, a comma-separated
    list of `<column>:<rule>` violations that is empty for a valid line. The rules are `required`,
    `type` and `length`. A line that is not a well-formed record for its file gets `*:malformed`.
    """
    fields = (
        table.fields if columns is None else [table.field(name) for name in columns]
    )
    headers = broadcast_if_small(_parse_headers(lines, fields))
    records = skew_join(
        ensure_min_partitions(lines.where("line_no > 1")), headers, "file_id"
    )
    records = records.withColumn("_fields", split_record(F.col("line")))
    raw_df = records.select(
        *LINE_KEY,
        "line",
        F.expr("array_size(_fields) = _width AS _well_formed"),
        *[
            unquote_csv_field(f"get(_fields, _places[{index}])").alias(f"_{field.name}")
            for index, field in enumerate(fields)
        ],
    )
    typed_df = raw_df.withColumns(
        {field.name: parse_value(f"_{field.name}", field.type) for field in fields}
    )
    concat_args = ", ".join(["','", *filter(None, map(_rule_violation_sql, fields))])
    return typed_df.selectExpr(
        *LINE_KEY,
        "line",
        *[field.name for field in fields],
        f"IF(_well_formed, concat_ws({concat_args}), '*:malformed') AS reason",
    )


def summarize_violations(validated_df: DataFrame) -> DataFrame:
    """Count `validate_lines` violations per file, column and rule, with the first offending line number."""
    violations = F.when(F.col("reason") != "", F.split("reason", ","))
    violation_counts = (
        validated_df.select(*LINE_KEY, F.explode(violations).alias("broken"))
        .groupBy("file_id", "broken")
        .agg(F.count("*").alias("violations"), F.min("line_no").alias("first_line_no"))
    )
    return violation_counts.select(
        "file_id",
        F.substring_index("broken", ":", 1).alias("column_name"),
        F.substring_index("broken", ":", -1).alias("rule"),
        "violations",
        "first_line_no",
    )


@dataclass(frozen=True)
class LoadedDelivery:
    """The stored result of a load: one row per data line, partitioned into accepted and rejected rows."""

    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid, typed rows with their source file and line number."""
        return self.lines.where("accepted").drop("accepted", "line", "reason")

    @property
    def quarantined(self) -> DataFrame:
        """The rejected lines with their raw text and rule violations."""
        return self.lines.where("NOT accepted").select(*LINE_KEY, "line", "reason")


def load_delivery(
    lines: DataFrame,
    table: Table,
    output: OutputFolder,
    name: str,
    columns: Sequence[str] | None = None,
) -> LoadedDelivery:
    """Parse the lines once and write table `name`, with valid rows typed and invalid lines as raw text."""
    validated_df = validate_lines(lines, table, columns).withColumn(
        "accepted", F.col("reason") == ""
    )
    value_columns = columns or [field.name for field in table.fields]
    result_df = validated_df.selectExpr(
        *LINE_KEY,
        *[f"IF(accepted, {column}, NULL) AS {column}" for column in value_columns],
        *[f"IF(accepted, NULL, {column}) AS {column}" for column in ("line", "reason")],
        "accepted",
    )
    return LoadedDelivery(
        output.write_table(result_df, name, partition_by=["accepted"])
    )
