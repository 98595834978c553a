"""Schema definitions for the ten clinical tables and the four event domains."""

from dataclasses import dataclass

INT = "int"
BIGINT = "bigint"
DECIMAL = "decimal(28,10)"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
STRING = "string"

LOAD_SEQ = "load_seq"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. `max_length` counts Unicode code points."""

    name: str
    type: str = BIGINT
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """The schema of a clinical table. The first field is the primary key.

    A `sequenced` table is stored with a trailing `load_seq` column that records ingestion order.
    Cleaning deduplicates rows by key only if `deduplicated` is set.
    """

    name: str
    fields: tuple[Field, ...]
    date_column: str | None = None
    sequenced: bool = True
    deduplicated: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return (
            (*self.fields, Field(LOAD_SEQ, required=True))
            if self.sequenced
            else self.fields
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.stored_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)

    def field(self, name: str) -> Field:
        for field in self.stored_fields:
            if field.name == name:
                return field
        raise KeyError(f"{self.name} has no column {name!r}")


def _string_field(
    name: str, max_length: int | None = 50, required: bool = False
) -> Field:
    return Field(name, STRING, required, max_length)


_PERSON_ID = Field("person_id", required=True)
_ENCOUNTER_FIELDS = (
    Field("provider_id"),
    Field("visit_occurrence_id"),
    Field("visit_detail_id"),
)

CONCEPT = Table(
    "concept",
    (
        Field("concept_id", required=True),
        _string_field("concept_name", 2000, required=True),
        _string_field("domain_id", 20),
        _string_field("vocabulary_id", 20, required=True),
        _string_field("table_name", 20, required=True),
        _string_field("concept_class_id", 20),
        _string_field("standard_concept", 1),
        _string_field("concept_code"),
        Field("valid_start_date", DATE),
        Field("valid_end_date", DATE),
        _string_field("invalid_reason", 1),
    ),
)

PERSON = Table(
    "person",
    (
        _PERSON_ID,
        Field("gender_concept_id", required=True),
        Field("year_of_birth", INT),
        Field("month_of_birth", INT),
        Field("day_of_birth", INT),
        Field("birth_datetime", TIMESTAMP),
        Field("race_concept_id"),
        Field("ethnicity_concept_id"),
        Field("location_id"),
        Field("provider_id"),
        Field("care_site_id"),
        _string_field("person_source_value"),
        _string_field("gender_source_value"),
        Field("gender_source_concept_id"),
        _string_field("race_source_value"),
        Field("race_source_concept_id"),
        _string_field("ethnicity_source_value"),
        Field("ethnicity_source_concept_id"),
    ),
    sequenced=False,
    deduplicated=False,
)

DEATH = Table(
    "death",
    (
        _PERSON_ID,
        Field("death_date", DATE, required=True),
        Field("death_datetime", TIMESTAMP),
        Field("death_type_concept_id"),
        Field("cause_concept_id"),
        Field("cause_source_value", INT),
        Field("cause_source_concept_id"),
    ),
    date_column="death_date",
    sequenced=False,
    deduplicated=False,
)

OBSERVATION_PERIOD = Table(
    "observation_period",
    (
        Field("observation_period_id", required=True),
        _PERSON_ID,
        Field("observation_period_start_date", DATE, required=True),
        Field("observation_period_end_date", DATE),
        Field("period_type_concept_id", required=True),
    ),
    date_column="observation_period_start_date",
)

VISIT = Table(
    "visit_occurrence",
    (
        Field("visit_occurrence_id", required=True),
        _PERSON_ID,
        Field("visit_concept_id", required=True),
        Field("visit_start_date", DATE),
        Field("visit_start_datetime", TIMESTAMP, required=True),
        Field("visit_end_date", DATE),
        Field("visit_end_datetime", TIMESTAMP),
        Field("visit_type_concept_id", required=True),
        Field("provider_id"),
        Field("care_site_id"),
        _string_field("visit_source_value"),
        Field("visit_source_concept_id"),
        Field("admitting_source_concept_id"),
        _string_field("admitting_source_value"),
        _string_field("discharge_to_source_value"),
        Field("discharge_to_concept_id"),
        Field("preceding_visit_occurrence_id"),
    ),
    date_column="visit_start_date",
)

CONDITION = Table(
    "condition_occurrence",
    (
        Field("condition_occurrence_id"),
        _PERSON_ID,
        Field("condition_concept_id"),
        Field("condition_start_date", DATE),
        Field("condition_start_datetime", TIMESTAMP),
        Field("condition_end_date", DATE),
        Field("condition_end_datetime", TIMESTAMP),
        Field("condition_type_concept_id"),
        Field("condition_status_concept_id"),
        _string_field("stop_reason", 20),
        *_ENCOUNTER_FIELDS,
        _string_field("condition_source_value"),
        Field("condition_source_concept_id"),
        _string_field("condition_status_source_value"),
    ),
    date_column="condition_start_date",
)

PROCEDURE = Table(
    "procedure_occurrence",
    (
        Field("procedure_occurrence_id"),
        _PERSON_ID,
        Field("procedure_concept_id"),
        Field("procedure_date", DATE),
        Field("procedure_datetime", TIMESTAMP),
        Field("procedure_type_concept_id"),
        Field("modifier_concept_id"),
        Field("quantity", INT),
        *_ENCOUNTER_FIELDS,
        _string_field("procedure_source_value"),
        Field("procedure_source_concept_id"),
        _string_field("modifier_source_value"),
    ),
    date_column="procedure_date",
)

DRUG = Table(
    "drug_exposure",
    (
        Field("drug_exposure_id"),
        _PERSON_ID,
        Field("drug_concept_id"),
        Field("drug_exposure_start_date", DATE),
        Field("drug_exposure_start_datetime", TIMESTAMP),
        Field("drug_exposure_end_date", DATE),
        Field("drug_exposure_end_datetime", TIMESTAMP),
        Field("verbatim_end_date", DATE),
        Field("drug_type_concept_id"),
        _string_field("stop_reason", 20),
        Field("refills", INT),
        Field("quantity", DECIMAL),
        Field("days_supply", INT),
        _string_field("sig", None),
        Field("route_concept_id"),
        _string_field("lot_number"),
        *_ENCOUNTER_FIELDS,
        _string_field("drug_source_value"),
        Field("drug_source_concept_id"),
        _string_field("route_source_value"),
        _string_field("dose_unit_source_value"),
    ),
    date_column="drug_exposure_start_date",
)

MEASUREMENT = Table(
    "measurement",
    (
        Field("measurement_id"),
        _PERSON_ID,
        Field("measurement_concept_id"),
        Field("measurement_date", DATE),
        Field("measurement_datetime", TIMESTAMP),
        _string_field("measurement_time", 10),
        Field("measurement_type_concept_id"),
        Field("operator_concept_id"),
        Field("value_as_number", DECIMAL),
        Field("value_as_concept_id"),
        Field("unit_concept_id"),
        Field("range_low", DECIMAL),
        Field("range_high", DECIMAL),
        *_ENCOUNTER_FIELDS,
        _string_field("measurement_source_value"),
        Field("measurement_source_concept_id"),
        _string_field("unit_source_value"),
        _string_field("value_source_value"),
    ),
    date_column="measurement_date",
    deduplicated=False,
)

OBSERVATION = Table(
    "observation",
    (
        Field("observation_id"),
        _PERSON_ID,
        Field("observation_concept_id"),
        Field("observation_date", DATE),
        Field("observation_datetime", TIMESTAMP),
        Field("observation_type_concept_id"),
        Field("value_as_number", DECIMAL),
        _string_field("value_as_string", 60),
        Field("value_as_concept_id"),
        Field("qualifier_concept_id"),
        Field("unit_concept_id"),
        *_ENCOUNTER_FIELDS,
        _string_field("observation_source_value"),
        Field("observation_source_concept_id"),
        _string_field("unit_source_value"),
        _string_field("qualifier_source_value"),
        Field("observation_event_id"),
        Field("obs_event_field_concept_id"),
        Field("value_as_datetime", TIMESTAMP),
    ),
    date_column="observation_date",
)

TABLES = {
    table.name: table
    for table in (
        CONCEPT,
        PERSON,
        DEATH,
        OBSERVATION_PERIOD,
        VISIT,
        CONDITION,
        PROCEDURE,
        DRUG,
        MEASUREMENT,
        OBSERVATION,
    )
}


@dataclass(frozen=True)
class Domain:
    """A clinical event domain used to build the feature tables. Every event has a code and a type."""

    name: str
    table: Table
    recency_column: str

    @property
    def code(self) -> str:
        return f"{self.name}_concept_id"

    @property
    def type(self) -> str:
        return f"{self.name}_type_concept_id"

    @property
    def code_list(self) -> str:
        return f"{self.code}_list"

    @property
    def type_list(self) -> str:
        return f"{self.type}_list"


CONDITIONS = Domain("condition", CONDITION, "days_since_latest_condition")
PROCEDURES = Domain("procedure", PROCEDURE, "days_since_latest_procedure")
DRUGS = Domain("drug", DRUG, "days_since_latest_drug_exposure")
OBSERVATIONS = Domain("observation", OBSERVATION, "days_since_latest_observation")

DOMAINS = (CONDITIONS, PROCEDURES, DRUGS, OBSERVATIONS)
