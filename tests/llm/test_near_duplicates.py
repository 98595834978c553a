import random
from collections import Counter
from itertools import combinations

import pytest

from caretrail.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    replace_random_words,
    generate_text,
    build_shingles,
    find_connected_components,
    split_words,
)

# Limits small enough to split the test groups into many tiles, cells and batches.
SMALL_TILE_CONFIG = NearDuplicateConfig(tile_rows=6, cell_shingles=700)


def brute_force_clusters(rows):
    shingles = {
        doc_id: build_shingles(split_words(ascii_lower(text))) for doc_id, text in rows
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 175 * len(shingles[a] & shingles[b])
        >= 75 * (len(shingles[a]) + len(shingles[b]))
    ]
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    )


def make_varied_texts():
    base = generate_text(150, "base")
    template = generate_text(120, "template")
    sliding_window_words = generate_text(400, "drift").split()
    unique_words = [f"w{i}" for i in range(104)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *[base] * 60,
        *(replace_random_words(base, i % 7, i) for i in range(70)),
        # Variants with pairwise similarity near the threshold. Their source text is not in the corpus.
        *(
            replace_random_words(generate_text(150, "absent"), 2 + i % 3, i)
            for i in range(60)
        ),
        *(f"{template} {generate_text(14 + i, i)}" for i in range(50)),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 10)
        ),
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[26:]),
        "Two WORDS",
        "two\n\twords ",
        "words two",
        "É a",
        "é a",
        generate_text(120_000, "long"),
        replace_random_words(generate_text(120_000, "long"), 900, 1),
    ]


@pytest.mark.parametrize(
    "resemblance",
    [NearDuplicateConfig(), SMALL_TILE_CONFIG],
    ids=["defaults", "cramped"],
)
def test_near_duplicate_groups_match_brute_force(corpus, resemblance):
    texts = make_varied_texts()
    rows = list(zip(random.Random(3).sample(range(-50, 2000), len(texts)), texts))
    assert sorted(
        find_near_duplicate_groups(corpus(rows), resemblance).collect()
    ) == brute_force_clusters(rows)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(corpus):
    text_a, text_b, text_c = (generate_text(60, seed) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(text_a, 1, 0)),
        (None, text_a),
        (5, text_b),
        (5, text_c),
        (6, text_c),
    ]
    docs_df = corpus([*rows, (7, None), (8, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        None: 1,
        5: 1,
        7: 1,
        8: 1,
    }


def test_default_lsh_config_has_negligible_false_negative_rate_at_threshold():
    config = NearDuplicateConfig()
    assert (1 - 0.75**config.band_rows) ** config.bands < 2e-6
    assert 0.55 < config.min_agreement / config.hashes < 0.65
