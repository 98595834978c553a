"""Synthetic test data and pure-Python reference implementations for validating the operators."""

import os
import random
import re
from pathlib import Path

DOCS_SCHEMA = "doc_id long, text string"
# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "key",
    "score",
    "kept",
    "cuts",
    "language",
    "found",
    "label",
    "node",
    "ids",
    "shard",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "It's  I'LL we've\n\n\ttabs \n x  ",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301 \u0301x ﬁn",
    "no\u00a0break \u00a0 wide\u3000 space\u2003 \u0085 next \x1c \x00 nul",
    "漢字だけの文章です。 😀👍🏽 ²½",
    "a <|endoftext|>  <|startoftext|>b<|endoftext|> <|ENDOFTEXT|> </w>",
]

_SYLLABLES = "ka lo mi tu ren sha vo li ne pa ost und ex ré ñu".split()


def generate_words(
    num_words: int, seed: object, syllables: list[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: object, syllables: list[str] = _SYLLABLES
) -> str:
    return " ".join(generate_words(num_words, seed, syllables))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholder words."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def build_shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
