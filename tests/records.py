"""Builders for test input datasets. All people, records and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caretrail.schema import (
    BIGINT,
    CONDITION,
    DATE,
    DECIMAL,
    DOMAINS,
    DRUG,
    INT,
    LOAD_SEQ,
    MEASUREMENT,
    OBSERVATION_PERIOD,
    STRING,
    TABLES,
    TIMESTAMP,
    VISIT,
    Field,
    Table,
)

ARROW_TYPES = {
    BIGINT: pa.int64(),
    INT: pa.int32(),
    DECIMAL: pa.decimal128(28, 10),
    DATE: pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
    STRING: pa.string(),
}
REQUIRED_COLUMN_DEFAULTS = {
    BIGINT: 0,
    STRING: "x",
    DATE: date(2010, 1, 1),
    TIMESTAMP: datetime(2010, 1, 1),
}

START_DATE = date(2009, 6, 1)
SKEWED_PERSON_ID = 7
UNKNOWN_PERSON_ID = 999
HIGH_RISK_CONCEPT_ID = 501
NEUTRAL_CONCEPT_IDS = (11, 12, 13, 14)
EDGE_CASE_CONCEPT_IDS = (0, -4, 5, 7, 50, 501, 1000, 2**53 + 1, 2**53 + 2)
EDGE_CASE_STRINGS = (
    "",
    " ",
    "null",
    "a",
    "A",
    "é",
    "é",
    "～",
    "😀" * 20,
    "😀" * 51,
    'say "x", y',
    "two\nlines",
)


def build_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table`.

    Omitted required columns get a default value, and `load_seq` defaults to the row index.
    """
    defaults = {
        field.name: REQUIRED_COLUMN_DEFAULTS[field.type]
        for field in table.fields
        if field.required
    }
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.stored_fields]
    )
    filled_rows = [
        {**defaults, LOAD_SEQ: index, **row} for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def write_input_dataset(
    folder: Path,
    side_files: dict | None = None,
    deliveries: dict | None = None,
    **tables: list[dict],
) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty.

    `side_files` maps a file name to its lines, and `deliveries` maps `(file_id, table_name)` to its lines.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            build_arrow_table(table, tables.get(name, [])), folder / f"{name}.parquet"
        )

    def write_lines(
        name: str, key_fields: dict[str, pa.DataType], files: dict[tuple, list[str]]
    ) -> None:
        rows = [
            {**dict(zip(key_fields, file_key)), "line_no": line_no, "line": line}
            for file_key, lines in files.items()
            for line_no, line in enumerate(lines, 1)
            if line is not None
        ]
        schema = pa.schema({**key_fields, "line_no": pa.int64(), "line": pa.string()})
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")

    side_files_by_key = {(name,): lines for name, lines in (side_files or {}).items()}
    write_lines("side_file", {"file_name": pa.string()}, side_files_by_key)
    write_lines(
        "delivery_line",
        {"file_id": pa.int64(), "table_name": pa.string()},
        deliveries or {},
    )
    return str(folder)


def _generate_date(rng: random.Random) -> date:
    """Return a random date, biased toward the boundaries of 180-day windows and horizons."""
    offset = rng.choice((0, 0, 1, 4, 5, 29, 30, 90, 178, 179))
    return START_DATE + timedelta(180 * rng.randrange(5) + offset)


def _value(rng: random.Random, field: Field):
    if not field.required and rng.random() < 0.2:
        return None
    if field.type == DATE:
        return _generate_date(rng)
    if field.type == TIMESTAMP:
        return datetime.combine(
            _generate_date(rng), time(2, 30, 0, rng.choice((0, 999_999)))
        )
    if field.type == DECIMAL:
        return Decimal(
            rng.choice(("0", "-2.5", "0.1", "0.9", "30", "123456789012.0000000001"))
        )
    if field.type == STRING:
        return rng.choice(EDGE_CASE_STRINGS)
    return rng.choice(
        EDGE_CASE_CONCEPT_IDS[:-2]
        if field.type == INT or "status" in field.name
        else EDGE_CASE_CONCEPT_IDS
    )


def _generate_row(rng: random.Random, table: Table, **overrides) -> dict:
    return {field.name: _value(rng, field) for field in table.fields} | overrides


def _shuffle_and_add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign each row a random, possibly negative `load_seq` and append 10% exact duplicates."""
    load_seqs = rng.sample(range(-50, 20_000), len(rows))
    sequenced_rows = [
        row | {LOAD_SEQ: load_seq} for row, load_seq in zip(rows, load_seqs)
    ]
    return sequenced_rows + rng.choices(sequenced_rows, k=len(rows) // 10)


def _generate_concepts(rng: random.Random) -> list[dict]:
    concepts = [
        (8515, 'Ré, "north"', "Race"),
        (8516, "😀", "Race"),
        (8527, "～", "Race"),
        (8557, "Unknown", "Race"),
        (8657, "lower case", "race"),
        (8657, "too late", "Race"),
        (50, "", "Race"),
        (1, "Inpatient Visit", "Visit"),
        (2, "Outpatient Visit", "Visit"),
        (3, "Emergency Room Visit", "Visit"),
        (3, "Inpatient Visit", "Visit"),
        (4, "inpatient visit ", "Visit"),
        (5, "Inpatient Visit", "Other"),
        (501, "x" * 2001, "Drug"),
        (2**53 + 1, "large", "Drug"),
    ]
    columns = ("concept_id", "concept_name", "vocabulary_id")
    return [
        _generate_row(rng, TABLES["concept"], **dict(zip(columns, concept)))
        for concept in concepts
    ]


def _generate_csv_lines(
    rng: random.Random, table: Table, person_ids: list[int]
) -> list[str]:
    edge_case_numbers = [
        "2.5",
        "3.5",
        "-0.5",
        "2.5" + "0" * 60 + "1",
        "0" * 50 + "7",
        "9007199254740993.0",
        "nan",
    ]
    edge_case_numbers += [
        " 7",
        "+7",
        "7.",
        ".5",
        "1e3",
        "٣",
        "7\n",
        "2147483647.5",
        "9223372036854775807.4",
    ]
    edge_case_numbers += [
        "9223372036854775808",
        "-9223372036854775808.5",
        "9" * 18 + ".99999999995",
        "9" * 45,
    ]
    edge_case_dates = [
        "2021-02-30",
        "2020-5-6",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ]
    edge_cases_by_type = {
        DATE: [*edge_case_dates, "2020-01-01 "],
        TIMESTAMP: [
            "2020-01-01",
            "2020-01-01 24:00:00",
            "2020-01-01 23:59:60",
            "2020-03-08 02:30:00",
        ],
        STRING: [*EDGE_CASE_STRINGS, "back\\slash\\", '"', '""', ","],
        DECIMAL: [
            *edge_case_numbers,
            "0.00000000005",
            "0.00000000015",
            "0.000000000050001",
        ],
    }

    def generate_raw_value(field: Field) -> str:
        if rng.random() < 0.04:
            return rng.choice(
                ["", *edge_cases_by_type.get(field.type, edge_case_numbers)]
            )
        if field.name == "person_id":
            return f"{rng.choice(person_ids)}.0"
        if field.name == table.key:
            return f"{rng.randrange(1500, 1700)}.0"
        value = "ok" if field.type == STRING else _value(rng, field)
        return "" if value is None else str(value)[:19]

    fields = rng.sample(table.fields, len(table.fields))
    records = [[field.name for field in fields] + ["extra", table.key]]
    records += [
        [generate_raw_value(field) for field in fields] + ["?", "ignored"]
        for _ in range(250)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    malformed_lines = [
        "",
        lines[1][:40],
        lines[2] + ",",
        'x"' + lines[3],
        lines[4] + '"',
        '"a"b' + lines[5],
    ]
    return lines + malformed_lines + lines[6:9]


def _generate_deliveries(rng: random.Random, person_ids: list[int]) -> dict:
    files = {
        (file_id, table.name): _generate_csv_lines(rng, table, person_ids)
        for file_id, table in enumerate((VISIT, DRUG, VISIT, DRUG), 1)
    }
    return files | {
        (5, VISIT.name): [None, "1,2"],
        (6, DRUG.name): ['person_id,"quantity', "1,2"],
        (7, DRUG.name): ["person_id", "", "8.5", '""'],
        (8, VISIT.name): ["Person_ID, visit_occurrence_id", "1,2"],
        (9, "death"): ["person_id", "1"],
    }


SIDE_FILES = {
    "allow_list.txt": [
        "# drug_concept_5, drug_concept_501 (keep)",
        "condition_concept_0condition_concept_50procedure_concept_1000",
        "observation_concept_007 Condition_concept_5 drug_concept_-4 drug_type_7 condition_concept_",
        f"xobservation_concept_{2**53 + 1} drug_concept_{'9' * 25} drug_concept_5 drug_concept_٣",
    ],
    "selected_list.txt": [
        "olddrug_concept_5drug_concept_7observation_concept_007procedure_concept_31"
    ],
    "column_catalog.csv": [
        "person,location_id,TRUE,TRUE",
        *["person,year_of_birth,FALSE,TRUE"] * 2,
        "person,year_of_birth,FALSE,FALSE",
        "person,Person_id,TRUE,TRUE",
        "person,care_site_id,FALSE,true",
        "person,load_seq,FALSE,TRUE",
        "drug_exposure,load_seq,FALSE,TRUE",
        "drug_exposure,sig,,TRUE",
        "concept,concept_id,TRUE,TRUE",
        "death,person_id,TRUE,TRUE,",
        ",,,TRUE",
        "",
    ],
    "cause_report.tsv": [
        "a\tb\tc\t1\t2\t3",
        '\t"#All ""causes"""\t"A"\t10\t99999999999999999999\t1.50',
        '"n"\t""\tB\t"10"\t007\tUnreliable',
        '\t"\tC\t-3\t\t1.',
        '\ttotal\t""\t5\t5\t5',
        '"---"',
        "\tlast\tD\t11\t1\t2",
    ],
    "vocabulary_main.tsv": [
        "1\theader\td\tv",
        '5\t"quoted"\tDrug\t',
        "5\tagain\tDrug\tV",
        "007\t\tDrug\tV",
        "-4\tnegative\tDrug\tV",
        "50\tshort\tDrug",
        f"{2**63}\ttoo large\tDrug\tV",
    ],
    "vocabulary_extra.csv": [
        "v,1,header",
        'V,"5","a, ""b"""',
        ",501,name",
        'V,1000,""',
        'V,0,a"b',
        "V,0,a,b",
    ],
}


def generate_edge_case_dataset(seed: int = 1) -> dict:
    """Generate small tables with nulls, duplicates, key collisions, boundary dates, unusual text and malformed lines.

    The data is skewed: one person has over a third of the visits, and one visit a third of the conditions.
    """
    rng = random.Random(seed)
    person_ids = [-10, -3, 2**53 + 1, *range(60)]
    visit_person_ids = [*person_ids[:-6], UNKNOWN_PERSON_ID]
    birth_datetimes = [datetime(year, 3, 1) for year in range(1860, 2030, 20)]

    def generate_preceding_visit_id(visit_id: int) -> int | None:
        return rng.choices((visit_id - 1, None, visit_id + 2, visit_id), (96, 2, 1, 1))[
            0
        ]

    persons = [
        _generate_row(
            rng,
            TABLES["person"],
            person_id=person_id,
            gender_concept_id=rng.choice((8532, 8507, 0)),
            ethnicity_concept_id=rng.choice((None, 0, 9, 10, person_id % 50)),
            race_concept_id=rng.choice((None, 50, 1, 8515, 8516, 8527, 8557, 8657)),
            year_of_birth=rng.choice((None, 0, 1, 10_000, 2030, *range(1920, 2000, 7))),
            birth_datetime=rng.choice((None, *birth_datetimes)),
        )
        for person_id in person_ids
    ]
    visits = [
        _generate_row(
            rng,
            VISIT,
            visit_occurrence_id=(
                visit_id if rng.random() < 0.95 else rng.randrange(1600)
            ),
            person_id=(
                SKEWED_PERSON_ID if visit_id >= 350 else rng.choice(visit_person_ids)
            ),
            visit_concept_id=rng.randrange(7),
            preceding_visit_occurrence_id=generate_preceding_visit_id(visit_id),
        )
        for visit_id in (*range(900), *range(1550, 1600))
    ]
    visits += [
        _generate_row(
            rng,
            VISIT,
            visit_occurrence_id=-7,
            person_id=person_ids[-1],
            visit_start_date=None,
        ),
        _generate_row(
            rng,
            VISIT,
            person_id=UNKNOWN_PERSON_ID,
            visit_start_date=START_DATE - timedelta(33),
        ),
    ]

    def generate_event(table: Table, event_id: int, visit: dict) -> dict:
        person_id = rng.choices((visit["person_id"], person_ids[-2]), (19, 1))[0]
        row = _generate_row(rng, table, person_id=person_id)
        row[VISIT.key] = rng.choices((visit[VISIT.key], None), (9, 1))[0]
        row[table.key] = rng.choices((event_id, None, rng.randrange(50)), (18, 1, 1))[0]
        if row[table.date_column] and rng.random() < 0.1:
            row[table.date_column] -= timedelta(1)
        return row

    events = {
        table.name: [
            generate_event(table, event_id, rng.choice(visits[:352]))
            for event_id in range(250)
        ]
        for table in (*[domain.table for domain in DOMAINS], MEASUREMENT)
    }
    events[CONDITION.name] += [
        generate_event(CONDITION, event_id, visits[400])
        for event_id in range(300, 1100)
    ]
    periods = [
        _generate_row(rng, OBSERVATION_PERIOD, person_id=rng.choice(visit_person_ids))
        | {OBSERVATION_PERIOD.key: index % 60}
        for index in range(70)
    ]
    sequenced_tables = {VISIT.name: visits, OBSERVATION_PERIOD.name: periods, **events}
    return {
        "person": persons,
        "concept": _generate_concepts(rng),
        "death": [
            _generate_row(rng, TABLES["death"], person_id=rng.choice(visit_person_ids))
            for _ in range(45)
        ],
        **{
            name: _shuffle_and_add_duplicates(rng, rows)
            for name, rows in sequenced_tables.items()
        },
        "side_files": SIDE_FILES,
        "deliveries": _generate_deliveries(rng, visit_person_ids),
    }


def generate_dataset_with_signal(seed: int = 2) -> dict:
    """Generate 1,200 people over three windows, with mortality driven by age and `HIGH_RISK_CONCEPT_ID`.

    Includes edge cases: duplicates, null birth years, dates and codes, an unknown person, and a race
    and an event type that occur only for one test-set person. A fourth window contains no deaths.
    """
    rng = random.Random(seed)
    persons, visits, conditions, deaths = [], [], [], []
    for person_id in range(1, 1201):
        birth_year = rng.randrange(1920, 1990)
        persons.append(
            {
                "person_id": person_id,
                "year_of_birth": birth_year if person_id % 97 else None,
                "gender_concept_id": rng.choice((8507, 8532)),
                "race_concept_id": (
                    8557 if person_id == 5 else rng.choice((None, 8515, 8527))
                ),
            }
        )
        for window_id in sorted(rng.sample(range(3), rng.randint(1, 2))):
            visit_date = START_DATE + timedelta(180 * window_id + rng.randrange(3))
            is_high_risk = rng.random() < 0.2
            visits.append(
                {
                    "person_id": person_id,
                    "visit_start_date": visit_date,
                    "visit_concept_id": 2,
                }
            )
            for code in (
                HIGH_RISK_CONCEPT_ID if is_high_risk else None,
                rng.choice(NEUTRAL_CONCEPT_IDS),
            ):
                conditions.append(
                    {
                        "person_id": person_id,
                        "condition_start_date": visit_date,
                        "condition_concept_id": code,
                    }
                )
            if rng.random() < 0.02 + 0.6 * is_high_risk + 0.35 * (birth_year < 1940):
                deaths.append(
                    {"person_id": person_id, "death_date": visit_date + timedelta(30)}
                )
                break

    visits += [
        {"person_id": 1, "visit_start_date": None},
        {"person_id": 2, "visit_start_date": START_DATE + timedelta(700)},
        {"person_id": -1, "visit_start_date": START_DATE - timedelta(99)},
    ]
    conditions += [
        row | {"condition_type_concept_id": 77}
        for row in conditions
        if row["person_id"] == 5
    ]
    return {
        "person": persons,
        "concept": _generate_concepts(rng),
        "death": deaths + deaths[:3],
        VISIT.name: _shuffle_and_add_duplicates(
            rng, [row | {VISIT.key: index} for index, row in enumerate(visits)]
        ),
        CONDITION.name: _shuffle_and_add_duplicates(rng, conditions),
        "side_files": {
            "allow_list.txt": [
                f"condition_concept_{code}"
                for code in (HIGH_RISK_CONCEPT_ID, *NEUTRAL_CONCEPT_IDS)
            ]
        },
    }
