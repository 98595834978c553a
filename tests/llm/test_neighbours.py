import numpy as np
import pytest

from caretrail.llm.neighbours import LSHForestConfig, LSHForest, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "search",
    [LSHForestConfig(), LSHForestConfig(shard_rows=100)],
    ids=["one shard", "many shards"],
)
def test_recall_against_brute_force_on_random_vectors(corpus, search):
    matrix = (
        np.random.default_rng(1).normal(size=(3000, 64)) * np.arange(1, 3001)[:, None]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = corpus(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    actual = sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 25 = 0"), 5, search
        ).collect()
    )

    query_ids = range(0, 3000, 25)
    expected = {
        (query_id, neighbour_id)
        for query_id in query_ids
        for neighbour_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert all(
        abs(row.score - unit_vectors[row.query_id] @ unit_vectors[row.vec_id]) < 1e-12
        for row in actual
    )
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


def test_candidate_search_stops_early_for_query_in_dense_cluster():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    forest = LSHForest(matrix, LSHForestConfig(trees=16))
    candidates = forest.candidates(
        forest.keys_of(matrix[:1])[:, 0], entries=200, distinct=30
    )
    assert len(candidates) < 80 and np.count_nonzero(candidates < 40) >= 30


def test_invalid_vectors_are_ignored_and_ties_break_by_smallest_id(corpus):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        (10, [1.0, 2.0, 3.0]),
        (11, [-1e300, -2e300, -3e300]),
    ]
    rows += [(vec_id, [1.0, 2.0]) for vec_id in range(300, 19, -1)] * 2 + [
        (21, [2.0, 1.0])
    ]
    vectors_df = corpus(rows, VECTORS_SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id <= 20"), 3, LSHForestConfig(shard_rows=100)
    ).collect()
    assert sorted((*row[:3], round(row.score, 12)) for row in actual) == [
        (10, 1, 11, -1),
        (11, 1, 10, -1),
        (20, 1, 21, 1),
        (20, 2, 22, 1),
        (20, 3, 23, 1),
    ]
