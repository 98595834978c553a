import pytest
from pyspark.sql import functions as F

from tests.llm.texts import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA


@pytest.fixture(autouse=True)
def few_partitions_and_small_batches(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )


@pytest.fixture
def corpus(frame):
    """Return a factory for two-partition DataFrames with extra columns to test for name collisions."""

    def build_corpus(rows, ddl=DOCS_SCHEMA):
        return (
            frame(ddl, rows)
            .coalesce(2)
            .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        )

    return build_corpus
