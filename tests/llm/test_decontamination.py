import string

import pytest

from caretrail.llm.decontamination import (
    ContainmentConfig,
    find_contained_items,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    replace_random_words,
    generate_text,
    build_shingles,
    split_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalize_words(text):
    return split_words(
        ascii_lower(text).translate(
            str.maketrans(dict.fromkeys(string.punctuation, " "))
        )
    )


def brute_force_matches(docs, items):
    for doc_id, text in docs:
        doc_shingles = {
            width: build_shingles(normalize_words(text), width) for width in range(1, 6)
        }
        for item_id, item in items:
            if item_shingles := build_shingles(normalize_words(item)):
                containment = len(
                    item_shingles & doc_shingles[len(min(item_shingles))]
                ) / len(item_shingles)
                if containment >= 0.75:
                    yield doc_id, item_id, containment


@pytest.mark.parametrize(
    "containment",
    [ContainmentConfig(), ContainmentConfig(block_bytes=15_000)],
    ids=["one block", "blocks"],
)
def test_contained_items_match_brute_force(corpus, containment):
    items = [
        generate_text(size, size)
        for size in (3, 5, 6, 8, 13, 20, 21, 36, 37, 60, 140, 700)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(100_000, 'long')} {items[4]}",
        *(generate_text(200, -seed) for seed in range(1, 20)),
    ]
    for i, item in enumerate(items):
        words = item.split()
        middle, prefix, suffix = (
            len(words) // 2,
            generate_text(37 * i, "before"),
            generate_text(300, "after"),
        )
        variants = [
            item,
            replace_random_words(item, 1, i),
            ",\n".join(words).encode().upper().decode(),
        ]
        variants += [
            " ".join(words[: len(words) * tenths // 10]) for tenths in (7, 8, 9)
        ]
        variants.append(" ".join([*words[: middle + 2], suffix, *words[middle - 2 :]]))
        texts += [f"{prefix} {variant} {suffix}" for variant in variants]
    docs = list(enumerate(texts))
    benchmark = list(enumerate([*items, items[5], *EDGE_CASE_TEXTS]))
    matches_df = find_contained_items(
        corpus(docs + docs[-3:]), corpus(benchmark * 2, ITEMS_SCHEMA), containment
    )
    assert sorted(matches_df.collect()) == sorted(brute_force_matches(docs, benchmark))


def test_rows_with_duplicate_or_null_ids_are_checked_independently(corpus):
    first_item = generate_text(20, 1)
    second_item = generate_text(30, 2)
    benchmark_df = corpus(
        [(9, first_item), (7, second_item), (8, second_item), (None, None)],
        ITEMS_SCHEMA,
    )
    docs_df = corpus(
        [
            (1, f"{first_item} {second_item}"),
            (1, "clean"),
            (None, first_item),
            (None, "clean"),
            (2, None),
        ]
    )
    assert set(build_contamination_report(docs_df, benchmark_df).collect()) == {
        (1, True, 2, 7, 1.0),
        (1, False, 0, None, 0.0),
        (None, True, 1, 9, 1.0),
        (None, False, 0, None, 0.0),
        (2, False, 0, None, 0.0),
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert {row[:2] for row in clean_df.collect()} == {
        (1, "clean"),
        (None, "clean"),
        (2, None),
    }
    assert drop_contaminated(docs_df, corpus([], ITEMS_SCHEMA)).count() == 5
