"""The denormalized wide table that joins every person to all of their records."""

from pyspark.sql import DataFrame

from caretrail.frames import Tables
from caretrail.operators.cleaning import get_clean_table
from caretrail.operators.record_joins import (
    PERSON_JOIN_KEYS,
    VISIT_JOIN_KEYS,
    JoinSpec,
    RecordJoiner,
)
from caretrail.schema import (
    CONDITION,
    DEATH,
    DRUG,
    LOAD_SEQ,
    MEASUREMENT,
    OBSERVATION,
    OBSERVATION_PERIOD,
    PERSON,
    PROCEDURE,
    VISIT,
    Table,
)

# When column names collide, the table listed first takes precedence.
_TABLE_PRECEDENCE = (
    PERSON,
    VISIT,
    CONDITION,
    OBSERVATION,
    OBSERVATION_PERIOD,
    MEASUREMENT,
    PROCEDURE,
    DRUG,
    DEATH,
)
_EXCLUDED_COLUMNS = (
    LOAD_SEQ,
    "death_datetime",
    "observation_event_id",
    "obs_event_field_concept_id",
    "value_as_datetime",
)


def _get_column_sources() -> dict[str, Table]:
    sources = {}
    for table in _TABLE_PRECEDENCE:
        for column in table.columns:
            if column not in _EXCLUDED_COLUMNS:
                sources.setdefault(column, table)
    return sources


def _build_join_spec(table: Table, keys: tuple[str, ...]) -> JoinSpec:
    columns = (
        column
        for column, source in _get_column_sources().items()
        if source is table and column != table.key
    )
    return JoinSpec(table, keys, tuple(columns))


def denormalize(tables: Tables, drugs_by_visit: bool = False) -> DataFrame:
    """Return every combination of each person's cleaned records.

    Conditions, observations, measurements and procedures are joined by visit. Observation periods, death
    records and, unless `drugs_by_visit` is set, drugs are joined by person and so repeat for every visit.
    The result is a Cartesian product by design; it is for export only and never feeds a feature table.
    """
    visit_spec = _build_join_spec(VISIT, PERSON_JOIN_KEYS)
    person_specs = [
        _build_join_spec(table, PERSON_JOIN_KEYS)
        for table in (DEATH, OBSERVATION_PERIOD)
    ]
    event_specs = [
        _build_join_spec(table, VISIT_JOIN_KEYS)
        for table in (OBSERVATION, MEASUREMENT, PROCEDURE, CONDITION)
    ]
    if drugs_by_visit:
        event_specs.append(_build_join_spec(DRUG, VISIT_JOIN_KEYS))
    else:
        person_specs.append(_build_join_spec(DRUG, PERSON_JOIN_KEYS))

    joiner = RecordJoiner(tables, [*person_specs, visit_spec, *event_specs])
    joined_df = joiner.attach_with_visits(
        get_clean_table(tables, PERSON), person_specs, visit_spec, event_specs
    )
    return joiner.unpacked(joined_df).selectExpr(*_get_column_sources())
