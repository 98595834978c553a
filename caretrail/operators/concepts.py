"""Look up names for concept IDs in the concept dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.numbers import array_literal
from caretrail.operators.cleaning import clean_table
from caretrail.operators.joins import INLINE_MAX_ROWS, collect_if_small, skew_join
from caretrail.schema import CONCEPT

UNKNOWN_RACE = "Unknown"

# Maps each count column in the feature tables and profiles to the visit concept name it counts.
VISIT_TYPE_COUNTS = {
    "inpatient_visit_count": "Inpatient Visit",
    "outpatient_visit_count": "Outpatient Visit",
    "er_visit_count": "Emergency Room Visit",
}


def _deduplicate_concepts(concept: DataFrame) -> DataFrame:
    return clean_table(
        concept, CONCEPT, ["concept_id", "concept_name", "vocabulary_id"]
    )


class ConceptNameLookup:
    """Name lookup for the Race and Visit vocabularies, using a literal map if they are small and a join otherwise.

    A code's name comes from its first row in load order, and only if that row is in the expected vocabulary.
    Rows with unmatched codes are kept with a null name.
    """

    def __init__(self, concept: DataFrame, inline_max_rows: int = INLINE_MAX_ROWS):
        self._entries = _deduplicate_concepts(concept).where(
            "vocabulary_id IN ('Race', 'Visit')"
        )
        self._inlined = collect_if_small(self._entries, inline_max_rows)

    def _attach(
        self, df: DataFrame, vocabulary: str, id_col: str, name_col: str
    ) -> DataFrame:
        if self._inlined is None:
            lookup_df = self._entries.where(F.col("vocabulary_id") == vocabulary)
            return skew_join(
                df,
                lookup_df.selectExpr(
                    f"concept_id AS {id_col}", f"concept_name AS {name_col}"
                ),
                id_col,
            )
        entries = [
            entry
            for entry in self._inlined.to_pylist()
            if entry["vocabulary_id"] == vocabulary
        ]
        name_by_id = F.map_from_arrays(
            array_literal([entry["concept_id"] for entry in entries], "bigint"),
            array_literal([entry["concept_name"] for entry in entries], "string"),
        )
        return df.withColumn(name_col, F.try_element_at(name_by_id, id_col))

    def with_race_name(self, df: DataFrame, default: str | None = None) -> DataFrame:
        enriched_df = self._attach(df, "Race", "race_concept_id", "race_concept_name")
        return (
            enriched_df
            if default is None
            else enriched_df.fillna({"race_concept_name": default})
        )

    def with_visit_name(self, df: DataFrame) -> DataFrame:
        return self._attach(df, "Visit", "visit_concept_id", "visit_concept_name")


def visit_type_count_aggs() -> list[Column]:
    """Return aggregate expressions that count inpatient, outpatient and emergency visits by exact name match."""
    return [
        F.expr(f"count_if(visit_concept_name = '{visit_name}') AS {column}")
        for column, visit_name in VISIT_TYPE_COUNTS.items()
    ]


def with_concept_details(df: DataFrame, concept: DataFrame) -> DataFrame:
    """Add `concept_name` and `vocabulary_id` by joining on `concept_id`. Both are null for unmatched codes."""
    return skew_join(df, _deduplicate_concepts(concept), "concept_id")
