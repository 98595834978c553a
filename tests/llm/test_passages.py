import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caretrail.llm import tables
from caretrail.llm.chunking import GEAR_TABLE, Chunker, compute_gear_hashes
from caretrail.llm.passages import deduplicate_passages, remove_repeated_passages
from caretrail.llm.ragged import RaggedArray
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    split_words,
)


def digests(*texts):
    return [
        row.tolist()
        for row in Chunker(50)
        .cut(RaggedArray.of_texts(pa.array(texts, pa.string())))
        .digests
    ]


def brute_force_remaining_words(rows, width=50):
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            pos
            for start, window in enumerate(windows)
            if window in seen
            for pos in range(start, start + width)
        }
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen.update(windows)
    return remaining_words


def test_gear_hashes_match_rolling_hash_recurrence():
    data = np.frombuffer(generate_text(40, 1).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    words = generate_text(2000, 1).split()
    before, after = digests(
        " ".join(words), "\n ".join(["new", *words[:1000], "inserted", *words[1000:]])
    )
    assert len(before) > 150 and len(set(before) - set(after)) <= 6


def test_chunks_are_independent_of_other_texts_in_batch():
    texts = [
        generate_text(80, 1),
        *EDGE_CASE_TEXTS,
        "a b c d e f g h i j k " * 9,
        generate_text(17, 2),
        generate_text(300, 3),
    ]
    assert digests(*texts) == [digests(text)[0] for text in texts]


def test_chunker_rejects_passage_length_too_short_for_a_chunk():
    with pytest.raises(ValueError):
        Chunker(10)


def test_passage_deduplication_matches_brute_force(corpus):
    rng = random.Random(5)
    source_words = generate_text(400, "source").split()
    passage_words = generate_text(60, "whole").split()
    letters = " ".join(rng.choices("abcdefgh", k=50))

    def join_random_excerpts(seed):
        starts = [rng.randrange(340) for _ in range(3)]
        return f" {generate_text(9, seed)}\n".join(
            " ".join(source_words[start : start + rng.randint(20, 75)])
            for start in starts
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        # This passage's chunks first occur in documents that contain only part of the passage.
        *(
            " ".join(part)
            for part in (
                passage_words[:48],
                passage_words[12:],
                passage_words,
                passage_words,
            )
        ),
        *(join_random_excerpts(seed) for seed in range(80)),
        *(
            f"{generate_text(seed, seed)} <{seed} {generate_text(49 + seed % 2, seed % 10 - 20)} {seed}>"
            for seed in range(40)
        ),
        *(f"{generate_text(30, seed + 100)} {letters} é{seed}" for seed in range(3)),
        *("again " * count for count in (30, 49, 70, 400)),
        *(f"{generate_text(7, 'loop')} " * count for count in (5, 30, 31)),
        f"{generate_text(70, 'own')} between {generate_text(70, 'own')}",
        generate_text(30_000, "long"),
        replace_random_words(generate_text(30_000, "long"), 400, 1),
    ]
    rows = list(enumerate(texts))
    expected = brute_force_remaining_words(rows)
    actual = deduplicate_passages(corpus(rows)).collect()
    assert sorted((row.doc_id, split_words(row.text)) for row in actual) == sorted(
        expected.items()
    )
    for row in actual:
        text = texts[row.doc_id]
        assert row.removed_words == len(split_words(text)) - len(expected[row.doc_id])
        assert row.has_repeats == bool(row.removed_spans)
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text


def test_passage_removal_preserves_schema_above_broadcast_limit(corpus, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_MAX_KEYS", 0)
    passage = generate_text(55, 1)
    rows = [
        (None, passage),
        (1, passage),
        (1, f"{passage} too"),
        (2, f" {passage}\n"),
        (4, None),
    ]
    rows += [(3, f"é {passage} end")] * 2
    docs_df = corpus(
        [(*row, -1) for row in rows], "doc_id int, text string, n_chars long"
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:3] for row in deduplicated_df.collect()) == {
        (None, passage, -1): 1,
        (1, passage, -1): 1,
        (1, f"{passage} too", -1): 1,
        (3, "é end", 5): 2,
        (4, None, -1): 1,
    }
