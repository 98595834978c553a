"""Tests for readers and writers. All records and malformed lines are synthetic."""

import csv
import gzip
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from caretrail.schema import DEATH, DRUG
from caretrail.sources.deliveries import load_delivery
from caretrail.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from caretrail.sources.outputs import OutputFolder
from caretrail.sources.tables import InputFolder, read_lines
from caretrail.sources.workspace import checkpoint_dataframe, get_shared_root, staged
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_final_plan,
    max_partition_fraction,
    to_sorted_rows,
)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = "sig,unknown,person_id,drug_exposure_id"
    csv_text = f'{header}\n"two\nlines, ""quoted""",?,9007199254740993.0,7\n x ,?,2,\n'
    (tmp_path / "drug_exposure.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    drugs_df = InputFolder(spark, tmp_path)[DRUG.name]
    assert drugs_df.dtypes == [(field.name, field.type) for field in DRUG.stored_fields]
    expected = [(2, None, " x ", None), (2**53 + 1, 7, 'two\nlines, "quoted"', None)]
    assert (
        to_sorted_rows(drugs_df.select("person_id", DRUG.key, "sig", "quantity"))
        == expected
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_load_seq_is_ordered_by_file_name_then_line_number(
    spark, tmp_path, settings, multiline
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    table_dir = tmp_path / "with space" / "drug_exposure.csv"
    table_dir.mkdir(parents=True)
    for name, person_ids in (
        ("a 1.csv", range(30)),
        ("b.csv", range(30, 900)),
        ("c.csv", range(900, 1200)),
    ):
        (table_dir / name).write_text("\n".join(["person_id", *map(str, person_ids)]))
    drugs_df = InputFolder(spark, table_dir.parent, multiline)[DRUG.name]
    assert [
        person_id
        for _, person_id in to_sorted_rows(drugs_df.select("load_seq", "person_id"))
    ] == list(range(1200))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, settings, line_end):
    settings({"spark.sql.files.maxPartitionBytes": 2000, **CLUSTER_LIKE_CONF})
    tokens = [
        "\n",
        "\r\n",
        "\r",
        '"',
        ",",
        "\\",
        " ",
        "null",
        "é",
        "7,8",
        "person_id,sig",
    ]
    rng = random.Random(1)
    sigs = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(900)]
    sigs[400] = "longer than several splits\n\n" * 300
    with open(
        tmp_path / "drug_exposure.csv", "w", encoding="utf-8", newline=""
    ) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("person_id", "sig"), *enumerate(sigs)]
        )
    drugs_df = InputFolder(spark, tmp_path)[DRUG.name]
    ordered_rows = [
        row[1:]
        for row in to_sorted_rows(drugs_df.select("load_seq", "person_id", "sig"))
    ]
    assert ordered_rows == [
        (person_id, sig or None) for person_id, sig in enumerate(sigs)
    ]
    assert max_partition_fraction(drugs_df) < 0.5


def test_unescaped_quote_or_mismatched_headers_raise(spark, tmp_path):
    table_dir = tmp_path / "drug_exposure.csv"
    table_dir.mkdir()
    (table_dir / "1.csv").write_text('person_id,sig\n1,fine\n2,5" tall\n3,lost\n')
    with pytest.raises(PySparkException, match="line 3 is no CSV record"):
        InputFolder(spark, tmp_path)[DRUG.name].collect()
    (table_dir / "2.csv").write_text("sig,person_id\n1,2\n")
    with pytest.raises(ValueError, match="headers"):
        InputFolder(spark, tmp_path)[DRUG.name]


def test_invalid_value_in_trusted_csv_raises_only_when_read(spark, tmp_path):
    (tmp_path / "death.csv").write_text(
        "person_id,death_date\n1,yesterday\n2,2020-01-01\n"
    )
    tables = InputFolder(spark, tmp_path)
    assert to_sorted_rows(tables.scan(DEATH.name, ["person_id"], limit=1)) == [(1,)]
    with pytest.raises(PySparkException, match="not a valid date: yesterday"):
        tables[DEATH.name].collect()


def test_trusted_csv_accepts_alternative_number_and_date_formats(spark, tmp_path):
    columns = [
        "person_id",
        "quantity",
        "drug_exposure_start_date",
        "drug_exposure_start_datetime",
    ]
    lines = [
        ",".join(columns),
        "1e3,2.5e-05,2020-01-02 00:00:00,2020-01-02",
        "2,,,2020-01-02T03:04:05.5",
    ]
    (tmp_path / "drug_exposure.csv").write_text("\n".join(lines))
    assert to_sorted_rows(InputFolder(spark, tmp_path).scan(DRUG.name, columns)) == [
        (2, None, None, datetime(2020, 1, 2, 3, 4, 5, 500_000)),
        (1000, Decimal("0.000025"), date(2020, 1, 2), datetime(2020, 1, 2)),
    ]


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="death.parquet"):
        InputFolder(spark, tmp_path)[DEATH.name]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    lines_by_file = {
        "long.txt": [str(i % 7 or "") for i in range(2000)],
        "short.txt": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_load_delivery_casts_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    delivery_dir = tmp_path / "deliveries" / DEATH.name
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "1.csv").write_text(
        'death_date,person_id\n2020-01-02,5.0\n2021-02-30,\n"cut\n'
    )
    (delivery_dir / "2.csv").write_text("person_id,note,death_date\n6,,2020-01-03\n")
    result = load_delivery(
        InputFolder(spark, tmp_path).delivery_lines(DEATH), DEATH, output, "deaths"
    )
    accepted_df = result.accepted.select("file_id", "person_id", "death_date")
    assert to_sorted_rows(accepted_df) == [
        (1, 5, date(2020, 1, 2)),
        (2, 6, date(2020, 1, 3)),
    ]
    assert to_sorted_rows(result.quarantined) == [
        (1, 3, "2021-02-30,", "person_id:required,death_date:type"),
        (1, 4, '"cut', "*:malformed"),
    ]


def test_rerun_overwrites_only_its_own_outputs(spark, output):
    output.write_table(spark.range(5), "numbers")
    output.write_json({"kept": True}, "other")
    rerun_output = OutputFolder(spark, output.root)
    assert rerun_output.write_table(spark.range(2), "numbers").count() == 2
    assert rerun_output.read_json("other") == {"kept": True}


def test_output_folder_rejects_directory_not_written_by_caretrail(spark, tmp_path):
    (tmp_path / "person.csv").write_text("person_id\n")
    with pytest.raises(FileExistsError, match="no caretrail job wrote"):
        OutputFolder(spark, str(tmp_path))


def test_output_folder_rejects_path_traversal(spark, output):
    with pytest.raises(ValueError, match="inside its folder"):
        output.write_table(spark.range(1), "../person")


def test_resume_reuses_only_fully_written_tables(spark, output):
    Path(output.path("numbers.parquet")).mkdir()
    assert (
        output.write_or_resume(lambda: spark.range(3), "numbers", resume=True).count()
        == 3
    )
    assert (
        output.write_or_resume(lambda: spark.range(9), "numbers", resume=True).count()
        == 3
    )


def test_csv_outputs_round_trip(frame, output):
    df = frame(
        "id bigint, text string",
        [(1, ' say "x", y '), (2, "two\nlines\\"), (2**53 + 1, None)],
    )
    assert_same_rows(output.write_csv(df, "texts"), df)


def test_clustered_write_sorts_across_files_and_splits_skewed_key(
    spark, output, as_on_a_cluster
):
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 50, id % 100) AS person_id"
    )
    output.write_clustered(skewed_df, "events", ["person_id"])
    paths = sorted(Path(output.path("events.parquet")).glob("part-*"))
    ids_per_file = [pq.read_table(path)["person_id"].to_pylist() for path in paths]
    person_ids = [person_id for ids in ids_per_file for person_id in ids]
    assert person_ids == [person_id for (person_id,) in to_sorted_rows(skewed_df)]
    assert max(map(len, ids_per_file)) < 3000


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in staged(spark.range(3)).inputFiles())
    assert checkpoint_dataframe(spark.range(0, 9, 1, 3)).rdd.getNumPartitions() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("bucket_by", [None, "key"])
def test_upsert_keeps_latest_row_across_retries_and_snapshots(
    spark, frame, tmp_path, monkeypatch, bucket_by
):
    monkeypatch.setattr(KeyedTable, "compact_every", 3)
    ddl = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), ddl, ["key"], bucket_by=bucket_by)
    assert table.read().isEmpty()
    current_state, expected_states = {}, []
    for version in range(5):
        changes = {version % 2: f"version {version}", 10 + version: None}
        table.upsert(frame(ddl, [(99, "lost attempt")]), version)
        table.upsert(frame(ddl, changes.items()), version)
        expected_states.append(current_state := current_state | changes)
    (tmp_path / "changes-0000000005").mkdir()

    assert table.latest_version() == 4
    assert_same_rows(table.read(), expected_states[-1].items())
    assert_same_rows(table.read(as_of=1), expected_states[1].items())
    assert not any("changes-0000000001" in path for path in table.read().inputFiles())


def test_snapshot_rewrites_only_changed_buckets(spark, tmp_path, monkeypatch, settings):
    monkeypatch.setattr(KeyedTable, "compact_every", 1)
    for version, (num_rows, num_buckets) in enumerate([(100, 4), (1, 64)]):
        settings({BUCKETS_SETTING: num_buckets})
        table = KeyedTable(
            spark, str(tmp_path), "id bigint, version int", ["id"], bucket_by="id"
        )
        table.upsert(
            spark.range(num_rows).selectExpr("id", f"{version} AS version"), version
        )
    assert [
        len(list(snapshot_dir.glob("bucket=*")))
        for snapshot_dir in sorted(tmp_path.glob("snapshot-*"))
    ] == [4, 1]
    assert to_sorted_rows(table.read()) == [(key, int(key == 0)) for key in range(100)]


def test_small_key_lookup_uses_broadcast_join(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1000), 0)
    matched_df = table.matching(spark.range(998, 1002))
    assert to_sorted_rows(matched_df) == [(998,), (999,)]
    assert "BroadcastHashJoin" in get_final_plan(matched_df)
