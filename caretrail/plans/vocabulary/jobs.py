"""Jobs that build and compare code lists, dictionaries and feature lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import run_concurrently
from caretrail.frames import union_all
from caretrail.operators.codes import (
    union_events,
    compare_feature_lists,
    match_dictionaries,
    count_people_per_code,
    count_people_per_indicator,
    summarize_coverage,
    with_people_counts,
)
from caretrail.operators.concepts import with_concept_details
from caretrail.operators.joins import skew_join
from caretrail.operators.profiling import approx_distinct
from caretrail.schema import CONCEPT, PERSON
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.side_files import (
    ALLOW_LIST,
    SELECTED_LIST,
    VOCABULARY_FILES,
    merge_vocabularies,
    parse_feature_list,
)
from caretrail.sources.tables import InputFolder

# Codes recorded for more than this many patients are common enough to be shared.
COMMON_CODE_PEOPLE_THRESHOLD = 100


def _read_external_vocabularies(tables: InputFolder) -> list[DataFrame]:
    return [file.parse(tables.side_file(file.name)) for file in VOCABULARY_FILES]


def frequent_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    more_than: int = COMMON_CODE_PEOPLE_THRESHOLD,
) -> DataFrame:
    """Write the shareable codes (those with over `more_than` patients), both per table and combined."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "frequent_codes")
    common_codes = count_people_per_code(tables).where(F.col("people") > more_than)
    enriched = with_concept_details(common_codes, tables[CONCEPT.name])
    codes = output.write_table(
        enriched.select(*common_codes.columns, "concept_name", "vocabulary_id"), "codes"
    )
    run_concurrently(
        spark,
        lambda: output.write_csv(codes, "all_codes"),
        lambda: output.write_csv(codes, "codes_by_table", partition_by=["table_name"]),
    )
    return codes


def approx_code_prevalence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many patients have each event code, to size the feature space before building it."""
    return (
        union_events(InputFolder(spark, input_dir))
        .where("concept_id IS NOT NULL")
        .groupBy("domain", "concept_id")
        .agg(
            F.count("*").alias("event_rows"),
            approx_distinct("person_id").alias("approx_people"),
        )
        .withColumn("common", F.col("approx_people") > COMMON_CODE_PEOPLE_THRESHOLD)
    )


def feature_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a data dictionary of indicator features, and a list of those with no concept name.

    Only events of people in the person table are included.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "feature_dictionary")
    person_codes = union_events(tables).drop("day").distinct()
    events = skew_join(
        person_codes, tables[PERSON.name].select("person_id"), "person_id", "left_semi"
    )
    enriched = with_concept_details(
        count_people_per_indicator(events), tables[CONCEPT.name]
    )
    entries = enriched.select(
        "feature", "concept_id", "concept_name", "vocabulary_id", "people"
    )
    dictionary = output.write_table(entries, "feature_dictionary")
    output.write_csv(
        dictionary.where("concept_name IS NULL").select("feature", "people"),
        "unnamed_features",
    )
    return dictionary


def vocabulary_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the CSV supplement to the external TSV vocabulary.

    Rows with duplicate ids are all kept, with one per id marked `preferred`. Malformed lines are counted
    in `merge_report.json`.
    """
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "vocabulary")
    merged, line_count = run_concurrently(
        spark,
        lambda: output.write_table(
            merge_vocabularies(_read_external_vocabularies(tables)), "vocabulary"
        ),
        union_all(tables.side_file(file.name) for file in VOCABULARY_FILES)
        .where("line_no > 1")
        .count,
    )
    output.report({"lines_left_out": line_count - merged.count()}, "merge_report")
    return merged


def vocabulary_coverage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure event code coverage of the internal and external vocabularies, and write the unmatched codes."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "coverage")
    dictionaries = {
        "house": tables[CONCEPT.name],
        "outside": union_all(_read_external_vocabularies(tables)).where(
            "concept_name IS NOT NULL"
        ),
    }
    matches = output.write_table(
        match_dictionaries(union_events(tables), dictionaries), "code_matches"
    )
    output.write_csv(
        matches.where("NOT named").drop("named"),
        "unmatched_codes",
        partition_by=["dictionary"],
    )
    return summarize_coverage(matches, list(dictionaries))


def feature_list_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the allow-list with the newly selected feature list, including the patient count per code."""
    tables = InputFolder(spark, input_dir)
    old_features, new_features = (
        parse_feature_list(tables.side_file(name))
        for name in (ALLOW_LIST, SELECTED_LIST)
    )
    diff = with_people_counts(
        compare_feature_lists(old_features, new_features), union_events(tables)
    )
    return diff.select("feature", "domain", "status", "people")
