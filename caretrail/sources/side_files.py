"""Parsers for the auxiliary text files supplied with the tables. Each takes `(file_name, line_no, line)` rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import union_all
from caretrail.functions.indicators import extract_code_tokens
from caretrail.functions.parsing import (
    unquote_csv_field,
    parse_digits,
    split_record,
    strip_quotes,
)
from caretrail.operators.joins import skew_join

ALLOW_LIST = "allow_list.txt"
SELECTED_LIST = "selected_list.txt"
COLUMN_CATALOG = "column_catalog.csv"
CAUSE_REPORT = "cause_report.tsv"


def parse_feature_list(lines: DataFrame) -> DataFrame:
    """Extract the distinct code indicators from free text as `(feature, domain, concept_id)`.

    `concept_id` is null if the numeric suffix has a leading zero or overflows a bigint.
    """
    digits = F.substring_index("feature", "_", -1)
    concept_id = digits.try_cast("bigint")
    return (
        lines.select(F.explode(extract_code_tokens("line")).alias("feature"))
        .distinct()
        .select(
            "feature",
            F.substring_index("feature", "_", 1).alias("domain"),
            F.when(concept_id.cast("string") == digits, concept_id).alias("concept_id"),
        )
    )


def parse_column_catalog(lines: DataFrame) -> DataFrame:
    """Return the distinct `(table_name, column_name)` pairs that the catalog flags as useful."""
    entries = lines.where("line_no > 1").select(F.split("line", ",").alias("entry"))
    flagged_entries = entries.where("array_size(entry) = 4 AND get(entry, 3) = 'TRUE'")
    return flagged_entries.selectExpr(
        "entry[0] AS table_name", "entry[1] AS column_name"
    ).distinct()


def parse_cause_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse a tab-separated cause-of-death report into typed data rows and footer notes."""
    records = lines.where("line_no > 1").withColumn(
        "fields", F.transform(F.split("line", "\t"), strip_quotes)
    )
    _, cause, code, deaths, population, rate = (
        F.get("fields", index) for index in range(6)
    )
    is_data_row = (F.array_size("fields") == 6) & (code != "")
    causes = records.where(is_data_row).select(
        "line_no",
        cause.alias("cause"),
        code.alias("cause_code"),
        parse_digits(deaths).alias("deaths"),
        parse_digits(population).alias("population"),
        F.when(
            rate.rlike(r"\A[0-9]++(?:\.[0-9]++)?+\z"), rate.try_cast("double")
        ).alias("crude_rate"),
    )
    return causes, records.where(~is_data_row).select(
        "line_no", F.col("line").alias("note")
    )


@dataclass(frozen=True)
class VocabularyFile:
    """An external vocabulary file: RFC 4180 CSV if its name ends in `.csv`, otherwise unquoted TSV."""

    name: str
    columns: tuple[str, ...]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the vocabulary entries, dropping lines with the wrong field count or an invalid concept ID."""
        if self.name.endswith(".csv"):
            fields = split_record(F.col("line"))
            values = [
                unquote_csv_field(f"get(fields, {index})")
                for index in range(len(self.columns))
            ]
        else:
            fields = F.split("line", "\t")
            values = [
                F.nullif(F.get("fields", index), F.lit(""))
                for index in range(len(self.columns))
            ]
        records = lines.where("line_no > 1").withColumn("fields", fields)
        entries = records.where(F.array_size("fields") == len(self.columns)).select(
            "file_name",
            "line_no",
            *[value.alias(name) for name, value in zip(self.columns, values)],
        )
        return entries.withColumn(
            "concept_id", parse_digits(F.col("concept_id"))
        ).dropna(subset="concept_id")


# External vocabulary files, in order of precedence.
VOCABULARY_FILES = (
    VocabularyFile(
        "vocabulary_main.tsv",
        ("concept_id", "concept_name", "domain_id", "vocabulary_id"),
    ),
    VocabularyFile(
        "vocabulary_extra.csv", ("vocabulary_id", "concept_id", "concept_name")
    ),
)


def merge_vocabularies(vocabularies: Sequence[DataFrame]) -> DataFrame:
    """Union parsed vocabularies. `preferred` flags each concept ID's first occurrence, by file and then line."""
    entries = union_all(
        vocabulary.withColumn("_place", F.struct(F.lit(rank).alias("file"), "line_no"))
        for rank, vocabulary in enumerate(vocabularies)
    )
    first_occurrences = entries.groupBy("concept_id").agg(
        F.min("_place").alias("_first")
    )
    is_preferred = (F.col("_place") == F.col("_first")).alias("preferred")
    return skew_join(entries, first_occurrences, "concept_id").select(
        *entries.drop("_place").columns, is_preferred
    )
