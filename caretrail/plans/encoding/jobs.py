"""Jobs that encode, export and split the feature tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.features.allow_list import AllowList
from caretrail.features.builder import (
    LABEL,
    build_labels,
    get_visits_in_scope,
    with_event_summaries,
)
from caretrail.features.encoding import (
    apply_category_codes,
    fit_category_codes,
    fit_vocabulary,
    encode_multi_hot,
)
from caretrail.features.layout import FeatureLayout
from caretrail.features.matrix import count_cells, read_matrix, write_matrix
from caretrail.features.scopes import (
    TumblingWindowScope,
    FullHistoryScope,
    get_latest_windows,
    build_window_grid,
)
from caretrail.features.standard import window_table
from caretrail.functions.dates import visit_duration_days
from caretrail.functions.indicators import (
    parse_codes,
    format_codes,
    parse_days,
    format_days,
)
from caretrail.operators import sampling
from caretrail.operators.concepts import UNKNOWN_RACE, ConceptNameLookup
from caretrail.schema import CONCEPT, CONDITION, CONDITIONS, PERSON, VISIT
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.tables import InputFolder
from caretrail.sources.workspace import staged

# Maps each person-level categorical column to its encoded output column.
CATEGORY_CODES = {
    "ethnicity_concept_id": "ethnicity_code",
    "gender_concept_id": "gender_code",
    "race_concept_id": "race_code",
    "condition_status_concept_id": "status_code",
    "race_concept_name": "race_name_code",
}


def multi_hot_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode all codes and types as a sparse multi-hot vector per person and window, and write the vocabulary."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "multi_hot")
    scope = TumblingWindowScope(build_window_grid(tables))
    windows = get_visits_in_scope(scope, tables).select(*scope.keys).distinct()
    matched_windows = windows.join(tables[PERSON.name], "person_id", "left_semi")
    features_df = staged(with_event_summaries(matched_windows, tables, scope))
    vocabulary = output.write_table(fit_vocabulary(features_df), "vocabulary")
    return output.write_table(
        encode_multi_hot(features_df, scope.keys, vocabulary), "vectors"
    )


def wide_matrix_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-person indicators as a wide gzip CSV, read it back without a schema, and count its cells."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "wide_matrix")
    filtered_tables = AllowList.read(tables).applied_to(tables)
    features_df = staged(
        with_event_summaries(
            tables[PERSON.name].select("person_id"), filtered_tables, FullHistoryScope()
        )
    )
    return count_cells(
        read_matrix(spark, write_matrix(features_df, output, "indicator_matrix"))
    )


def category_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode five categorical columns, fitting on the training set and applying the saved mapping."""
    tables = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, "category_codes")
    status_column = "condition_status_concept_id"
    statuses = (
        tables[CONDITION.name]
        .groupBy("person_id")
        .agg(F.max(status_column).alias(status_column))
    )
    people_with_race = ConceptNameLookup(tables[CONCEPT.name]).with_race_name(
        tables[PERSON.name], UNKNOWN_RACE
    )
    people = staged(
        people_with_race.join(statuses, "person_id", "left")
        .select(
            "person_id", sampling.is_test_person().alias("is_test"), *CATEGORY_CODES
        )
        .fillna(0)
    )
    mapping_df = fit_category_codes(people.where("NOT is_test"), list(CATEGORY_CODES))
    encoded_df = apply_category_codes(
        people, output.write_table(mapping_df, "category_codes"), CATEGORY_CODES
    )
    return encoded_df.select("person_id", "is_test", *CATEGORY_CODES.values())


def aligned_scoring_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align each person's latest window to the numeric and indicator features from training, sorted by name.

    The layout is fitted on the training set and applied using only `layout.json`. Missing features are
    filled with 0, and `dropped_features` counts each row's indicators that were not seen in training.
    """
    output = OutputFolder(spark, output_dir, "aligned_matrix")
    features_df = output.write_table(
        window_table(InputFolder(spark, input_dir)), "windows_train"
    )
    train_df = features_df.where(~sampling.is_test_person())
    layout = FeatureLayout.fit(
        train_df, exclude=[*TumblingWindowScope.keys, LABEL, "race_concept_name"]
    )
    output.write_json(asdict(layout), "layout")
    aligned_df = FeatureLayout(**output.read_json("layout")).align(
        get_latest_windows(features_df)
    )
    return aligned_df.select("person_id", "features", "dropped_features")


def stratified_folds(
    spark: SparkSession,
    input_dir: str,
    folds: int = sampling.NUM_FOLDS,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Assign all people to shuffled folds, stratified exactly by label."""
    return sampling.assign_folds(
        build_labels(InputFolder(spark, input_dir), FullHistoryScope()), folds, seed
    )


def stratified_holdout(
    spark: SparkSession,
    input_dir: str,
    share: float = sampling.HOLDOUT_FRACTION,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split the windowed rows into `train` and `valid`, stratified by label and grouped by person."""
    tables = InputFolder(spark, input_dir)
    return sampling.with_holdout(
        staged(build_labels(tables, TumblingWindowScope(build_window_grid(tables)))),
        share,
        seed,
    )


def text_feature_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and read back the legacy text format: comma-separated code sets and durations in days."""
    tables = InputFolder(spark, input_dir)
    durations = (
        tables[VISIT.name]
        .groupBy("person_id")
        .agg(F.sum(visit_duration_days()).alias("days"))
    )
    people = (
        tables[PERSON.name]
        .select("person_id")
        .join(durations, "person_id", "left")
        .fillna(0, "days")
    )
    serialized_df = with_event_summaries(
        people, tables, FullHistoryScope(), domains=[CONDITIONS]
    ).select(
        "person_id",
        format_codes(F.col(CONDITIONS.code_list)).alias("codes_text"),
        format_days(F.col("days")).alias("duration_text"),
    )
    reloaded_df = OutputFolder(spark, output_dir, "text_features").write_csv(
        serialized_df, "text_features"
    )
    return reloaded_df.fillna("").withColumns(
        {
            "codes": parse_codes("codes_text"),
            "visit_duration": parse_days("duration_text"),
        }
    )
