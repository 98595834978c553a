"""Tests for approximate and randomized jobs, using exact DuckDB results as the reference."""

import numpy as np
import pytest

from caretrail.plans.encoding.jobs import stratified_folds, stratified_holdout
from caretrail.plans.evaluation.jobs import approx_roc_curve
from caretrail.plans.profiles.jobs import approx_measurement_profile
from caretrail.plans.vocabulary.jobs import approx_code_prevalence
from caretrail.schema import DOMAINS
from tests.helpers import to_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_code_prevalence_is_close_to_exact_count(spark, folder):
    query = " UNION ALL ".join(
        f"""SELECT '{domain.name}', {domain.code}, count(*), count(DISTINCT person_id)
            FROM {domain.table.name} WHERE {domain.code} IS NOT NULL GROUP BY 2"""
        for domain in DOMAINS
    )
    approx_rows = to_sorted_rows(approx_code_prevalence(spark, folder))
    exact_rows = to_sorted_rows(run_sql(folder, query))
    for (*actual, approx_count, is_common), (*expected, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert actual == expected
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)
        assert is_common == (approx_count > 100)


def test_approx_measurement_quartiles_are_within_rank_tolerance(spark, folder):
    query = """SELECT measurement_concept_id, list(value_as_number), count(DISTINCT person_id)
               FROM measurement WHERE measurement_concept_id IS NOT NULL AND value_as_number IS NOT NULL
               GROUP BY 1"""
    approx_rows = sorted(approx_measurement_profile(spark, folder).collect())
    for row, (code, raw_values, person_count) in zip(
        approx_rows, to_sorted_rows(run_sql(folder, query)), strict=True
    ):
        values = np.array(raw_values, dtype=float)
        assert (*row[:3], row.maximum) == (
            code,
            len(values),
            values.min(),
            values.max(),
        )
        assert abs(row.approx_people - person_count) <= max(2, 0.05 * person_count)
        for probability, quartile in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert quartile in values
            assert (
                np.mean(values < quartile) - 0.01
                <= probability
                <= np.mean(values <= quartile) + 0.01
            )


def test_folds_are_independent_of_person_id_order(spark, sample_dir):
    folds_pdf = stratified_folds(spark, sample_dir).toPandas().sort_values("person_id")
    assert (
        folds_pdf.fold[: len(folds_pdf) // 2]
        .value_counts(normalize=True)
        .between(0.28, 0.39)
        .all()
    )
