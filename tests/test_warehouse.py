"""Tests for warehouse, quality and vocabulary job outputs and side effects beyond the SQL-defined results."""

from datetime import date
from itertools import product, takewhile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caretrail.operators import record_joins
from caretrail.operators.constraints import ConstraintViolation
from caretrail.operators.wide_table import denormalize
from caretrail.plans.quality import jobs as quality
from caretrail.plans.reports.jobs import (
    cause_report_ranking,
    last_visit_calendar,
    longest_care_spans,
)
from caretrail.plans.vocabulary import jobs as vocabulary
from caretrail.plans.warehouse import jobs
from caretrail.schema import (
    CONDITION,
    DRUG,
    MEASUREMENT,
    OBSERVATION,
    PROCEDURE,
    TABLES,
    VISIT,
)
from caretrail.sources.tables import InputFolder
from tests.helpers import (
    assert_same_rows,
    max_partition_fraction,
    read_csv_files,
    to_sorted_rows,
    run_sql,
)
from tests.records import write_input_dataset


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    with pytest.raises(ConstraintViolation):
        jobs.warehouse_build(spark, awkward_dir, warehouse_dir, strict=True)
    return warehouse_dir


@pytest.mark.parametrize("table", TABLES.values(), ids=TABLES)
def test_stored_tables_are_sorted_and_deduplication_keeps_first_row(
    awkward_dir, warehouse, table
):
    query = f"SELECT * FROM {table.name} WHERE {table.key} IS NOT NULL"
    if table.deduplicated:
        query += f" QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY load_seq) = 1"
    stored_table = pq.read_table(
        sorted(Path(warehouse, f"{table.name}.parquet").glob("part-*"))
    )
    assert_same_rows(stored_table, run_sql(awkward_dir, query))
    sort_keys = stored_table[
        "person_id" if "person_id" in table.columns else table.key
    ].to_pylist()
    assert sort_keys == sorted(sort_keys)


def test_rebuilding_from_warehouse_drops_no_rows(spark, warehouse):
    assert (
        jobs.warehouse_build(spark, warehouse).where("rows_in <> rows_stored").isEmpty()
    )


def test_warehouse_build_rejects_same_input_and_output_path(spark, warehouse):
    with pytest.raises(ValueError, match="must differ"):
        jobs.warehouse_build(spark, warehouse, f"file:{warehouse}/")


def test_strict_checks_raise_only_on_violations(spark, awkward_dir):
    assert not quality.required_column_check(spark, awkward_dir, strict=True).isEmpty()
    with pytest.raises(ConstraintViolation, match="malformed|required|type|length"):
        quality.delivery_schema_check(spark, awkward_dir, strict=True)


def test_visit_spine_is_queryable_by_name_in_sql(spark, awkward_dir):
    spine_df = jobs.visit_spine(spark, awkward_dir)
    assert (
        spark.sql("SELECT count(*) FROM visit_spine").first()[0] == spine_df.count() > 0
    )


def test_denormalized_table_has_each_source_column_once(spark, empty_dir, output):
    jobs.denormalized_records(spark, empty_dir, output.root)
    schema_columns = {
        column
        for name, table in TABLES.items()
        if name != "concept"
        for column in table.columns
    }
    excluded_columns = {
        "observation_event_id",
        "obs_event_field_concept_id",
        "value_as_datetime",
    }
    expected = schema_columns - excluded_columns - {"load_seq", "death_datetime"}
    assert sorted(output.read_table("denormalized_records").columns) == sorted(expected)


def test_single_visit_with_high_join_fanout_is_split_across_files(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(record_joins, "ROWS_PER_CELL", 1000)
    settings({"spark.sql.shuffle.partitions": 16})
    row_counts = {CONDITION: 12, OBSERVATION: 3, MEASUREMENT: 20, PROCEDURE: 8, DRUG: 9}
    visit = {"person_id": 1, VISIT.key: 1}
    events = {
        table.name: [visit | {table.key: key} for key in range(count)]
        for table, count in row_counts.items()
    }
    wide_df = jobs.denormalized_records(
        spark,
        write_input_dataset(
            tmp_path, person=[visit], visit_occurrence=[visit], **events
        ),
    )
    assert to_sorted_rows(wide_df.select([table.key for table in row_counts])) == list(
        product(*map(range, row_counts.values()))
    )
    rows_per_file = [
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in wide_df.inputFiles()
    ]
    assert max(rows_per_file) <= sum(rows_per_file) / 4


def test_denormalize_does_not_shuffle_join_output(
    spark, awkward_dir, as_on_a_cluster, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    denormalize(InputFolder(spark, awkward_dir)).explain()
    plan_nodes = [
        (len(line) - len(line.lstrip(" :+-")), line)
        for line in capsys.readouterr().out.splitlines()
    ]
    assert any("SortMergeJoin" in line for _, line in plan_nodes)
    for index, (depth, line) in enumerate(plan_nodes):
        if "Exchange hashpartitioning" in line:
            descendants = takewhile(
                lambda node, exchange_depth=depth: node[0] > exchange_depth,
                plan_nodes[index + 1 :],
            )
            assert not any(
                "SortMergeJoin" in descendant for _, descendant in descendants
            )


def test_last_visit_calendar_spreads_duplicate_visits_across_partitions(
    spark, tmp_path, settings, as_on_a_cluster
):
    settings({"spark.sql.shuffle.partitions": 32})
    base_visit = {"person_id": 0, "visit_start_date": date(2020, 1, 1), "load_seq": 0}
    visits = [base_visit | {"person_id": i if i % 3 else 0} for i in range(45_000)]
    assert (
        max_partition_fraction(
            last_visit_calendar(
                spark, write_input_dataset(tmp_path, visit_occurrence=visits)
            )
        )
        < 0.15
    )


def test_scanned_and_skipped_line_counts_reconcile_with_input(
    spark, awkward_dir, output
):
    scanned_df = jobs.scan_drug_files(
        spark, awkward_dir, output.root, columns=["person_id", "refills"]
    )
    assert scanned_df.columns == ["file_id", "line_no", "person_id", "refills"]
    query = (
        "SELECT * FROM delivery_line WHERE table_name = 'drug_exposure' AND line_no > 1"
    )
    skipped_count = output.read_json("scan_report")["lines_left_out"]
    assert scanned_df.count() + skipped_count == run_sql(awkward_dir, query).num_rows


def test_extracts_contain_only_existing_useful_columns(spark, awkward_dir, output):
    jobs.useful_columns_extract(spark, awkward_dir, output.root)
    assert output.read_table("useful/person").columns == ["year_of_birth"]
    assert output.read_table("useful/drug_exposure").columns == ["sig", "load_seq"]


def test_code_lists_are_written_per_table_and_combined(spark, awkward_dir, output):
    codes_df = vocabulary.frequent_codes(spark, awkward_dir, output.root, more_than=5)
    assert len(read_csv_files(output.path("all_codes.csv"))) == codes_df.count()
    drug_codes = read_csv_files(
        output.path("codes_by_table.csv/table_name=drug_exposure")
    )
    assert len(drug_codes) == codes_df.where("table_name = 'drug_exposure'").count() > 0


def test_malformed_dictionary_lines_are_counted(spark, awkward_dir, output):
    vocabulary.vocabulary_merge(spark, awkward_dir, output.root)
    assert output.read_json("merge_report") == {"lines_left_out": 5}


def test_cause_report_preserves_footer_lines(spark, awkward_dir, output):
    cause_report_ranking(spark, awkward_dir, output.root)
    assert [
        line_no for line_no, _ in to_sorted_rows(output.read_table("cause_notes"))
    ] == [5, 6]


def test_care_spans_can_be_filtered_to_deceased_patients(spark, awkward_dir):
    spans_df = longest_care_spans(spark, awkward_dir, count=1000, deceased_only=True)
    deceased_ids = run_sql(
        awkward_dir, "SELECT person_id FROM person SEMI JOIN death USING (person_id)"
    )
    assert_same_rows(spans_df.select("person_id"), deceased_ids)
