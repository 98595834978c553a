"""Tests for slicing feature vectors to a subset of indicators without re-encoding the rows."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from caretrail.models.training import TrainingSet, fit_feature_layout


@pytest.fixture
def examples(frame):
    """The first row encodes to a dense vector and the others to sparse vectors."""
    rows = [
        (1, 1, 70, list(range(1, 20))),
        (2, 0, None, [3, 3, 20]),
        (3, 0, 0, []),
        (4, 1, 30, [20, 2]),
    ]
    return frame(
        "person_id bigint, label int, old int, drug_concept_id_list array<bigint>", rows
    )


@pytest.mark.parametrize("kept", [[], ["drug_concept_20", "drug_concept_3"]])
def test_narrowed_vectors_match_encoding_with_subset_layout(examples, kept):
    layout = fit_feature_layout(examples)
    subset_layout = replace(layout, indicators=kept)
    narrowed = TrainingSet.of(examples, layout).narrowed_to(subset_layout)
    encoded = TrainingSet.of(examples, subset_layout)
    assert (
        narrowed.layout == subset_layout
        and narrowed.vectors.collect() == encoded.vectors.collect()
    )


def test_codes_held_returns_distinct_known_codes_per_row(examples):
    layout = fit_feature_layout(examples.where("person_id = 1"))
    codes_by_person = dict(
        layout.vectorize(examples)
        .select("person_id", F.sort_array(layout.codes_held()))
        .collect()
    )
    assert codes_by_person == {
        1: sorted(layout.indicators),
        2: ["drug_concept_3"],
        3: [],
        4: ["drug_concept_2"],
    }
