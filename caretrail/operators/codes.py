"""Concept code usage, distinct person counts and dictionary coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import Tables, fill_missing_rows, create_local_df, union_all
from caretrail.functions.indicators import indicator_name
from caretrail.functions.numbers import sum_or_zero
from caretrail.operators.joins import skew_join
from caretrail.schema import DOMAINS, MEASUREMENT, PERSON, VISIT

# The primary concept code column of each table.
CODE_COLUMN_BY_TABLE = {
    PERSON.name: "race_concept_id",
    VISIT.name: "visit_concept_id",
    **{domain.table.name: domain.code for domain in DOMAINS},
    MEASUREMENT.name: "measurement_concept_id",
}


def union_events(tables: Tables) -> DataFrame:
    """Union the four event tables as `(domain, person_id, day, concept_id, type_concept_id)`. Supports streaming."""
    return union_all(
        tables[domain.table.name].selectExpr(
            f"'{domain.name}' AS domain",
            "person_id",
            f"{domain.table.date_column} AS day",
            f"{domain.code} AS concept_id",
            f"{domain.type} AS type_concept_id",
        )
        for domain in DOMAINS
    )


def count_people_per_code(tables: Tables) -> DataFrame:
    """Return exact distinct counts as `(table_name, concept_id, people)` for each code in `CODE_COLUMN_BY_TABLE`."""
    person_codes_df = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{column} AS concept_id", "person_id"
        )
        for name, column in CODE_COLUMN_BY_TABLE.items()
    )
    people_count = F.count_distinct("person_id").alias("people")
    return (
        person_codes_df.where("concept_id IS NOT NULL")
        .groupBy("table_name", "concept_id")
        .agg(people_count)
    )


def count_people_per_indicator(events: DataFrame) -> DataFrame:
    """Return `(feature, concept_id, people)` for each concept and type code in the output of `union_events`."""
    unpivot_expr = (
        "stack(2, 'concept', concept_id, 'type', type_concept_id) AS (kind, concept_id)"
    )
    indicator_cols = ("domain", "kind", "concept_id")
    return (
        events.selectExpr("person_id", "domain", unpivot_expr)
        .where("concept_id IS NOT NULL")
        .groupBy(*indicator_cols)
        .agg(F.count_distinct("person_id").alias("people"))
        .select(
            indicator_name(*indicator_cols).alias("feature"), "concept_id", "people"
        )
    )


def match_dictionaries(
    events: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `event_rows` count and a `named` match flag for each domain, observed code and dictionary."""
    codes = events.where("concept_id IS NOT NULL").groupBy("domain", "concept_id")
    codes = codes.agg(F.count("*").alias("event_rows"))
    for name, dictionary in dictionaries.items():
        lookup_df = (
            dictionary.select("concept_id").distinct().withColumn(name, F.lit(True))
        )
        codes = codes.join(lookup_df, "concept_id", "left")
    matches = codes.unpivot(
        ["domain", "concept_id", "event_rows"],
        list(dictionaries),
        "dictionary",
        "named",
    )
    return matches.fillna(False, "named")


def summarize_coverage(matches: DataFrame, dictionary_names: list[str]) -> DataFrame:
    """Count unmatched codes and rows per domain and dictionary in the output of `match_dictionaries`."""
    is_unmatched = ~F.col("named")
    counts_df = matches.groupBy("domain", "dictionary").agg(
        F.count("*").alias("codes"),
        F.count_if(is_unmatched).alias("unmatched_codes"),
        sum_or_zero(F.when(is_unmatched, F.col("event_rows"))).alias("unmatched_rows"),
    )
    pairs = [(domain.name, name) for domain in DOMAINS for name in dictionary_names]
    expected_keys_df = create_local_df(
        matches.sparkSession, pairs, "domain string, dictionary string"
    )
    unmatched_share = F.try_divide("unmatched_codes", "codes").alias("unmatched_share")
    return fill_missing_rows(counts_df, expected_keys_df).select(
        "domain",
        "dictionary",
        "codes",
        "unmatched_codes",
        unmatched_share,
        "unmatched_rows",
    )


def compare_feature_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two parsed feature lists, setting `status` to `kept`, `dropped` (old only) or `added` (new only)."""
    combined_df = union_all(
        [
            old.withColumn("status", F.lit("dropped")),
            new.withColumn("status", F.lit("added")),
        ]
    )
    status = F.when(F.min("status") != F.max("status"), "kept").otherwise(
        F.min("status")
    )
    return combined_df.groupBy(*old.columns).agg(status.alias("status"))


def with_people_counts(features: DataFrame, events: DataFrame) -> DataFrame:
    """Add a `people` column to a parsed feature list, counting the distinct people with an event for each code."""
    join_keys = ["domain", "concept_id"]
    matched_events_df = skew_join(
        events, features.select(*join_keys), join_keys, "left_semi"
    )
    counts_df = matched_events_df.groupBy(*join_keys).agg(
        F.count_distinct("person_id").alias("people")
    )
    return features.join(counts_df, join_keys, "left").fillna(0, "people")
