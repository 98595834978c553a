"""Tests for feature tables and their exports, with hand-computed results for four synthetic patients."""

import shutil
from datetime import date
from decimal import Decimal
from itertools import product

import duckdb
import pytest
from pyspark.sql import functions as F
from caretrail.features.builder import LABEL, Measure, build_features
from caretrail.features.cohorts import MinMaxScaling, downsample_controls
from caretrail.features.layout import FeatureLayout
from caretrail.features.scopes import (
    TumblingWindowScope,
    FullHistoryScope,
    build_window_grid,
)
from caretrail.features.standard import history_table, lookback_table, window_table
from caretrail.functions.indicators import LIST_PREFIXES
from caretrail.plans.features import jobs
from caretrail.schema import DRUGS
from caretrail.sources.side_files import ALLOW_LIST
from caretrail.sources.tables import InputFolder
from tests.helpers import get_final_plan, read_csv_files, to_sorted_rows
from tests.records import write_input_dataset

DRUG_FEATURE_COLUMNS = (
    "days_since_latest_drug_exposure",
    "total_quantity_of_drugs",
    "drug_concept_id_list",
)


def build_records(columns: str, *rows: tuple) -> list[dict]:
    def parse_if_date(value):
        return date.fromisoformat(value) if isinstance(value, str) else value

    return [dict(zip(columns.split(), map(parse_if_date, row))) for row in rows]


@pytest.fixture(scope="module")
def patients(spark, tmp_path_factory) -> InputFolder:
    """Person 1 dies 180 days after visit 11 and 179 after visit 12; person 2 has a visit after death."""
    input_dir = write_input_dataset(
        tmp_path_factory.mktemp("patients"),
        side_files={ALLOW_LIST: ["drug_concept_501"]},
        person=build_records(
            "person_id year_of_birth", (1, 1940), (2, 1980), (3, None), (4, 1950)
        ),
        death=build_records(
            "person_id death_date",
            (1, "2010-12-26"),
            (2, "2010-01-31"),
            (2, "2010-03-01"),
        ),
        visit_occurrence=build_records(
            "visit_occurrence_id person_id visit_start_date visit_end_date",
            (10, 1, "2010-01-01", "2010-01-04"),
            (11, 1, "2010-06-29", None),
            (12, 1, "2010-06-30", "2010-06-30"),
            (20, 2, "2010-02-01", "2010-02-01"),
            (30, 3, "2010-07-10", None),
        ),
        drug_exposure=build_records(
            "person_id drug_concept_id drug_exposure_start_date quantity",
            (1, 501, "2010-01-02", Decimal(10)),
            (1, 502, "2010-06-30", None),
            (1, 501, "2009-12-31", Decimal(5)),
            (2, 501, "2010-08-01", Decimal(7)),
        ),
    )
    return InputFolder(spark, input_dir)


def test_window_table_matches_expected_features(patients):
    columns = (
        "number_of_visits",
        "visit_duration",
        "days_since_latest_visit",
        "old",
        LABEL,
    )
    assert to_sorted_rows(
        window_table(patients).select(
            *TumblingWindowScope.keys, *columns, *DRUG_FEATURE_COLUMNS
        )
    ) == [
        (1, 0, 2, 3, 1, 70, 0, 179, 10, [501]),
        (1, 1, 1, 0, 180, 70, 1, 180, 0, []),
        (2, 0, 1, 0, 149, 30, 0, None, None, []),
        (3, 1, 1, 0, 170, None, 0, None, None, []),
    ]


@pytest.mark.parametrize(
    ("days", "horizon_days", "expected"),
    [
        (180, 180, (2, 1, 0, 10, [501])),
        (182, 179, (3, 0, 0, 15, [501])),
        (1, 180, (1, 1, 0, 0, [])),
    ],
)
def test_lookback_and_horizon_are_independent(patients, days, horizon_days, expected):
    df = lookback_table(patients, days=days, horizon_days=horizon_days).where(
        "person_id = 1"
    )
    assert to_sorted_rows(
        df.select("number_of_visits", LABEL, *DRUG_FEATURE_COLUMNS)
    ) == [expected]


def test_history_table_keeps_all_people_and_counts_each_drug_exposure_once(patients):
    df = history_table(patients).select(
        "person_id", "number_of_visits", "total_quantity_of_drugs", LABEL
    )
    assert to_sorted_rows(df) == [
        (1, 3, 15, 1),
        (2, 1, 7, 0),
        (3, 1, None, 0),
        (4, 0, None, 0),
    ]


def test_allow_list_can_be_overridden_or_disabled(patients, tmp_path):
    (tmp_path / "list.txt").write_text("olddrug_concept_502drug_concept_7")
    for allow_list, expected_codes in (
        (str(tmp_path / "list.txt"), [502]),
        (None, [501, 502]),
    ):
        df = history_table(patients, allow_list=allow_list).where("person_id = 1")
        assert to_sorted_rows(df.select(DRUGS.code_list)) == [(expected_codes,)]


def test_build_features_supports_custom_measures(patients):
    max_dose = Measure("largest_dose", DRUGS, "double(quantity)", F.max)
    df = build_features(patients, FullHistoryScope(), measures=[max_dose])
    assert to_sorted_rows(df.select("person_id", "largest_dose")) == [
        (1, 10),
        (2, 7),
        (3, None),
        (4, None),
    ]


def test_label_considers_every_visit_when_window_exceeds_horizon(spark, tmp_path):
    visit_dates = ("2010-01-01", "2010-09-01", "2011-06-01")
    input_dir = write_input_dataset(
        tmp_path,
        person=build_records("person_id", (1,), (2,)),
        death=build_records(
            "person_id death_date", (1, "2010-10-01"), (2, "2010-08-01")
        ),
        visit_occurrence=build_records(
            "person_id visit_start_date", *product((1, 2), visit_dates)
        ),
    )
    df = window_table(InputFolder(spark, input_dir), window_days=720)
    assert to_sorted_rows(df.select("person_id", LABEL)) == [(1, 1), (2, 0)]


@pytest.mark.parametrize("strangers", [1, 500])
def test_window_origin_ignores_visits_with_unknown_person_ids(
    spark, tmp_path, strangers
):
    visits = [
        (1, "2010-03-01"),
        (1, None),
        *[(-index, "2010-01-01") for index in range(strangers)],
    ]
    input_dir = write_input_dataset(
        tmp_path,
        person=build_records("person_id", (1,)),
        visit_occurrence=build_records("person_id visit_start_date", *visits),
    )
    assert build_window_grid(InputFolder(spark, input_dir)).origin == date(2010, 3, 1)


def test_window_plan_scans_each_table_once_without_broadcasts(
    spark, awkward_dir, as_on_a_cluster
):
    plan = get_final_plan(window_table(InputFolder(spark, awkward_dir)))
    assert plan.count("FileScan") == 7
    assert not any(
        operator in plan
        for operator in ("Broadcast", "Cartesian", "Python", "SinglePartition")
    )


@pytest.mark.parametrize(
    "job", [jobs.window_features, jobs.lookback_features, jobs.history_features]
)
def test_score_mode_does_not_require_death_table(spark, patients, tmp_path, job):
    input_dir = shutil.copytree(
        patients.root, tmp_path / "input", ignore=shutil.ignore_patterns("death.*")
    )
    assert LABEL not in job(spark, input_dir, mode="score").columns


def test_unknown_mode_raises(spark, patients):
    with pytest.raises(ValueError, match="'train' or 'score'"):
        jobs.window_features(spark, patients.root, mode="test")


def test_resumed_job_does_not_read_input(spark, patients, output, tmp_path):
    expected = to_sorted_rows(jobs.history_features(spark, patients.root, output.root))
    assert (
        to_sorted_rows(
            jobs.history_features(spark, tmp_path / "gone", output.root, resume=True)
        )
        == expected
    )


def test_exported_csv_matches_feature_table(spark, awkward_dir, output):
    feature_rows = (
        jobs.window_features_train(spark, awkward_dir, output.root)
        .toArrow()
        .to_pylist()
    )
    csv_rows = read_csv_files(output.path("windows_train.csv"))
    csv_rows_by_key = {
        (int(csv_row["person_id"]), int(csv_row["window_id"])): csv_row
        for csv_row in csv_rows
    }
    assert len(csv_rows) == len(feature_rows)
    for row in feature_rows:
        csv_row = csv_rows_by_key[row["person_id"], row["window_id"]]
        active_indicators = {
            f"{prefix}{code}"
            for name, prefix in LIST_PREFIXES.items()
            for code in row.pop(name)
        }
        for name, value in row.items():
            csv_value = csv_row.pop(name)
            assert csv_value == "" if value is None else type(value)(csv_value) == value
        assert csv_row == dict.fromkeys(csv_row, "0") | dict.fromkeys(
            active_indicators, "1"
        )


def test_controls_can_be_downsampled_by_person(spark, planted_dir):
    tables = InputFolder(spark, planted_dir)
    sampled_counts = dict(
        downsample_controls(tables, 25, unit="person")
        .groupBy("person_id")
        .count()
        .collect()
    )
    visit_counts = dict(
        tables["visit_occurrence"].groupBy("person_id").count().collect()
    )
    case_ids = {row.person_id for row in tables["death"].collect()}
    assert sampled_counts.items() <= visit_counts.items()
    assert case_ids <= sampled_counts.keys()
    assert len(sampled_counts) == len(case_ids) + 25


def test_saved_age_range_reproduces_scaled_age(spark, planted_dir, output):
    demographics_df = jobs.demographic_features(spark, planted_dir, output.root)
    rescaled_age = MinMaxScaling(**output.read_json("age_range")).scale("age")
    assert demographics_df.where(rescaled_age != F.col("scaled_age")).isEmpty()
    assert (
        len(read_csv_files(output.path("demographics.csv"))) == demographics_df.count()
    )


def test_layout_fills_missing_features_and_drops_unseen_codes(frame):
    ddl = "old int, dose double, race string, drug_concept_id_list array<bigint>"
    train_df = frame(ddl, [(70, 1.5, "b", [10, 9]), (None, None, "a", [9])])
    layout = FeatureLayout.fit(train_df)
    assert layout.names == ["old", "dose", "race", "drug_concept_10", "drug_concept_9"]
    assert FeatureLayout.fit(train_df, min_rows=2).indicators == ["drug_concept_9"]

    scoring_df = frame(ddl, [(None, 0.0, "unseen", [9, 11]), (3, 0.0, "b", [])]).drop(
        "dose"
    )
    vectors = [
        list(row.features.toArray()) for row in layout.vectorize(scoring_df).collect()
    ]
    assert vectors == [[0, 0, 2, 0, 1], [3, 0, 1, 0, 0]]
