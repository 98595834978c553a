"""Incrementally maintained tables must not depend on arrival order, batch boundaries or restarts."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from caretrail.plans.incremental.jobs import (
    merge_visit_delivery,
    refresh_window_drugs,
    stream_clean_drugs,
    stream_window_codes,
)
from caretrail.schema import DEATH, DOMAINS, DRUG, VISIT
from caretrail.sources.keyed_table import KeyedTable
from caretrail.sources.tables import InputFolder
from caretrail.streaming import tables as maintained
from caretrail.streaming.feeds import read_feed, build_table_feed
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql
from tests.records import build_arrow_table, write_input_dataset

FEED_TABLE_NAMES = [
    table.name for table in (VISIT, DEATH, *[domain.table for domain in DOMAINS])
]


class SimulatedCrashError(Exception):
    """Injected failure, raised at points where a job could be killed."""


def write_feed_files(
    source_dir: str, input_dir: Path, parts: range, file_format: str = "parquet"
) -> None:
    """Shuffle each feed table, split it into four parts and write the selected parts as input files."""
    for name in FEED_TABLE_NAMES:
        source_table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        shuffled_indices = np.random.default_rng(1).permutation(source_table.num_rows)
        feed_dir = input_dir / f"{name}.{file_format}"
        feed_dir.mkdir(exist_ok=True)
        for part in parts:
            part_table = source_table.take(shuffled_indices[part::4])
            path = feed_dir / f"{part}.{file_format}"
            if file_format == "csv":
                duckdb.from_arrow(part_table).write_csv(str(path))
            else:
                pq.write_table(part_table, path)


def test_csv_stream_orders_rows_by_arrival_and_rejects_modified_files(
    spark, output, tmp_path
):
    def ingest_csv(name: str, *lines: str) -> list[tuple]:
        (tmp_path / "drug_exposure.csv" / name).write_text(
            "\n".join(["drug_exposure_id,person_id", *lines])
        )
        return to_sorted_rows(
            stream_clean_drugs(spark, str(tmp_path), output.root, 1).select(
                DRUG.key, "person_id"
            )
        )

    (tmp_path / "drug_exposure.csv").mkdir()
    assert ingest_csv("b.csv", "1,10", "2,20", "1,11") == [(1, 10), (2, 20)]
    assert ingest_csv("a.csv", "2,21", "3,30") == [(1, 10), (2, 20), (3, 30)]
    with pytest.raises(ValueError, match="has changed"):
        ingest_csv("a.csv", "4,40")


def test_single_person_batch_reads_one_state_bucket(
    spark, awkward_dir, maintained_table, monkeypatch
):
    visits_df = InputFolder(spark, awkward_dir)[VISIT.name]
    loaded_paths = set()
    original_load = KeyedTable._load
    batch_df = visits_df.selectExpr("*", "0 AS days")
    table = maintained_table("lookback_state")
    table.apply_batch(batch_df, 0)
    monkeypatch.setattr(
        KeyedTable,
        "_load",
        lambda self, paths: loaded_paths.update(paths) or original_load(self, paths),
    )
    table.apply_batch(batch_df.where("person_id = 7"), 1)
    assert (
        len(
            list(
                Path(table.table.path, "ledger", "changes-0000000000").glob("bucket=*")
            )
        )
        > 4
    )
    assert len({Path(path).name for path in loaded_paths if "ledger" in path}) == 1


def test_stream_uses_rocksdb_state_store_regardless_of_session_conf(
    spark, awkward_dir, output
):
    provider_conf_key = "spark.sql.streaming.stateStore.providerClass"
    stream_window_codes(spark, awkward_dir, output.root, batches=1)
    assert (
        "RocksDB" in Path(output.path("window_codes/checkpoint/offsets/0")).read_text()
    )
    assert "RocksDB" not in spark.conf.get(provider_conf_key)


@pytest.fixture
def maintained_table(spark, awkward_dir, output):
    tables = InputFolder(spark, awkward_dir)
    path = output.path("table")

    def build_feed(table):
        return build_table_feed(tables, table, output)

    builders = {
        "window_visits": lambda: maintained.window_visits(
            build_feed(VISIT), tables["concept"], path
        ),
        "clean_drugs": lambda: maintained.build_deduplicated_table(
            build_feed(DRUG), DRUG, path
        ),
        "lookback_state": lambda: maintained.build_lookback_visits_table(
            build_feed(VISIT), path
        ),
        "outcome_labels": lambda: maintained.build_visit_labels_table(
            build_feed(VISIT), build_feed(DEATH), path
        ),
    }
    return lambda name: builders[name]()


def test_duplicate_visits_are_aggregated_before_state_is_written(
    spark, tmp_path, output
):
    base_visit = {"person_id": 1, "visit_start_date": date(2010, 1, 1)}
    visits = [base_visit | {VISIT.key: i % 2} for i in range(3000)]
    tables = InputFolder(
        spark, write_input_dataset(tmp_path / "input", visit_occurrence=visits)
    )
    feed = build_table_feed(tables, VISIT, output, batches=1)
    counts_table = maintained.window_visits(
        feed, tables["concept"], output.path("table")
    )
    assert to_sorted_rows(
        counts_table.catch_up().select("visit_rows", "number_of_visits")
    ) == [(3000, 2)]
    assert pq.read_table(output.path("table/ledger/changes-0000000000")).num_rows == 2


def test_drugs_with_null_id_are_quarantined_with_all_columns(
    spark, awkward_dir, maintained_table
):
    drugs_table = maintained_table("clean_drugs")
    assert drugs_table.catch_up().columns == DRUG.columns
    expected = run_sql(
        awkward_dir, f"SELECT * FROM {DRUG.name} WHERE {DRUG.key} IS NULL"
    )
    assert_same_rows(
        maintained.get_quarantine_table(spark, DRUG, drugs_table.table.path).read(),
        expected,
    )


def test_late_arriving_earlier_death_date_flips_labels_in_both_directions(
    spark, tmp_path
):
    def write_records(table, *dates: date) -> None:
        rows = [{"person_id": 1, table.date_column: event_date} for event_date in dates]
        (tmp_path / table.name).mkdir(exist_ok=True)
        pq.write_table(
            build_arrow_table(table, rows),
            tmp_path / table.name / f"{dates[0]}.parquet",
        )

    def refresh_labels() -> list[int]:
        feeds = [
            read_feed(spark, str(tmp_path / table.name), table.ddl)
            for table in (VISIT, DEATH)
        ]
        return [
            row[-1]
            for row in to_sorted_rows(
                maintained.build_visit_labels_table(
                    *feeds, str(tmp_path / "out")
                ).catch_up()
            )
        ]

    write_records(DEATH, date(2021, 2, 1))
    write_records(VISIT, date(2020, 1, 1), date(2021, 1, 1))
    assert refresh_labels() == [0, 1]
    write_records(DEATH, date(2020, 2, 1))
    assert refresh_labels() == [1, 0]
