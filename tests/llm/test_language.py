from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from caretrail.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from caretrail.llm.ragged import RaggedArray
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages.
SYLLABLES = {"ka": "ka ti mo ru se".split(), "lu": "lü ven ost ka ir".split()}
EXAMPLES = [
    (seed, generate_text(80, seed, SYLLABLES[lang]), lang)
    for seed, lang in enumerate(["ka", "lu"] * 6)
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits under PPM method C, with escape counts unaffected by exclusions."""
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                counts_by_context[data[pos - length : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context[data[start:pos]]
                for start in range(max(pos - order, 0), pos + 1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_reference_ppm(corpus, order):
    model = train_language_model(
        corpus([*EXAMPLES, (90, "zzz", None), (91, None, "xx")], LABELLED_SCHEMA), order
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(40, 99, SYLLABLES["ka"]),
        generate_text(40, 99),
    ]
    training_sets = [
        [text for _, text, lang in EXAMPLES if lang == model_lang]
        for model_lang in model.languages
    ]
    expected = [
        [
            reference_ppm_bits(training_texts, text, order)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert model.languages == ("ka", "lu")
    np.testing.assert_allclose(
        model.code_lengths(RaggedArray.of_texts(pa.array(texts))), expected, rtol=1e-9
    )


def test_pruned_tree_respects_max_nodes_and_probabilities_sum_to_one(corpus):
    model = train_language_model(corpus(EXAMPLES, LABELLED_SCHEMA), max_nodes=160)
    assert all(20 < len(tree.grams) <= 80 for tree in model.trees)
    for context in (b"", b"kat", b"q k", "lü".encode()):
        texts = [context, *(context + bytes([byte]) for byte in range(256))]
        bits = model.code_lengths(RaggedArray.of_texts(pa.array(texts)))
        np.testing.assert_allclose(np.exp2(bits[0] - bits[1:]).sum(axis=0), 1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(corpus):
    model = train_language_model(corpus(EXAMPLES, LABELLED_SCHEMA))
    mixed_text = generate_text(200_000, 1, SYLLABLES["ka"]) + generate_text(
        600_000, 1, SYLLABLES["lu"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² !?"),
        (4, mixed_text),
        *[(None, "kati moru")] * 2,
    ]
    predictions = identify_languages(corpus(rows), model).collect()
    actual = Counter(
        (row.doc_id, row.lang_pred, round(row.score)) for row in predictions
    )
    assert actual == {
        (1, "und", 0): 1,
        (2, "und", 0): 1,
        (3, "und", 0): 1,
        (4, "lu", 1): 1,
        (None, "ka", 1): 2,
    }
    filtered_df = filter_by_language(corpus(rows), model, wanted=["ka"])
    assert (
        filtered_df.dtypes == corpus(rows).dtypes
        and [row.text for row in filtered_df.collect()] == ["kati moru"] * 2
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(corpus):
    same_text_df = corpus([(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    assert {
        row[1:3]
        for row in identify_languages(
            same_text_df, train_language_model(same_text_df)
        ).collect()
    } == {("a", 0.5)}
    empty_model = train_language_model(corpus([], LABELLED_SCHEMA))
    assert {
        row[1:3] for row in identify_languages(same_text_df, empty_model).collect()
    } == {("und", 0)}
