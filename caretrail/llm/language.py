"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a context tree that counts the bytes following each byte context. A text's code length
under a tree is the number of bits a static (non-adaptive) PPM coder with escape method C and exclusions
would need to encode it. The prediction is the language with the shortest code length, including its prior.

Each tree node is an n-gram: a context plus the next byte, packed into an integer with a leading sentinel
1 bit. Dropping the low byte gives its context; dropping the high byte gives the next lower-order n-gram.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.batches import broadcast, map_text_slices, apply_text_udf
from caretrail.llm.ragged import RaggedArray, find
from caretrail.llm.tables import ScratchDir, select_id_and_text, make_unique_column_name

UNDETERMINED = "und"
MAX_ORDER = 5
MAX_LANGUAGES = 1_000

# During counting, the language index is packed into the bits above the n-gram.
_GRAM_BITS = 8 * (MAX_ORDER + 1) + 1
# Each distinct n-gram is scored once per slice, so larger slices amortize the cost.
_SLICE_BYTES = 2 << 20


def _get_gram_suffixes(grams: np.ndarray, num_bytes: int | np.ndarray) -> np.ndarray:
    sentinel = 1 << 8 * num_bytes
    return grams & (sentinel - 1) | sentinel


def _extract_longest_grams(texts: RaggedArray, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with up to `order` bytes of context from the same text."""
    data = texts.values.astype(np.int64)
    grams = data | 1 << 8 * (order + 1)
    for distance in range(1, order + 1):
        data <<= 8
        grams[distance:] |= data[:-distance]
    for position in range(order):
        prefix_indices = texts.starts[texts.lengths > position] + position
        grams[prefix_indices] = _get_gram_suffixes(grams[prefix_indices], position + 1)
    return grams


@dataclass(frozen=True)
class ContextTree:
    """The code length of each known n-gram and the escape cost of each known context, in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of_counts(cls, grams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a tree from sorted n-grams and their counts. All lower-order suffixes must be included."""
        contexts, context_idx, distinct_counts = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + distinct_counts

        # After an escape, the bytes seen in a context are excluded from the next lower-order context. They are a
        # subset of its bytes, so the saving is the same for any next byte and is folded into the escape cost.
        orders = np.searchsorted(1 << 8 * np.arange(2, MAX_ORDER + 2), grams, "right")
        suffix_idx = np.searchsorted(
            grams, _get_gram_suffixes(grams, np.maximum(orders, 1))
        )
        excluded_probs = np.where(
            orders > 0, counts[suffix_idx] / totals[context_idx[suffix_idx]], 1 / 256
        )
        remaining_mass = 1 - np.bincount(context_idx, excluded_probs)
        escape_probs = (
            distinct_counts / totals / np.where(remaining_mass > 0, remaining_mass, 1)
        )
        return cls(
            grams,
            np.log2(totals[context_idx] / counts),
            contexts,
            -np.log2(escape_probs),
        )

    def bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        uncoded = np.ones(len(grams), bool)
        for length in range(order + 1, 0, -1):
            rows = np.flatnonzero(uncoded & (grams >= 1 << 8 * length))
            suffixes = _get_gram_suffixes(grams[rows], length)
            indices, known = find(self.grams, suffixes)
            bits[rows[known]] += self.gram_bits[indices[known]]
            uncoded[rows[known]] = False
            indices, escaped = find(self.contexts, suffixes[~known] >> 8)
            bits[rows[~known][escaped]] += self.escape_bits[indices[escaped]]
        return bits + 8 * uncoded


@dataclass(frozen=True)
class LanguageModel:
    """A static context tree per language, with a prior in bits based on its share of the training texts."""

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    prior_bits: np.ndarray

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        grams = pa.array(_extract_longest_grams(texts, self.order)).dictionary_encode()
        unique_grams = grams.dictionary.to_numpy()
        indices = grams.indices.to_numpy().astype(np.intp)
        return np.column_stack(
            [
                texts.sums(tree.bits(unique_grams, self.order)[indices])
                for tree in self.trees
            ]
        )

    def identify(self, column: pa.Array) -> list:
        """Return each text's language, posterior probability and bits per byte. Empty texts are undetermined."""
        texts = RaggedArray.of_texts(column)
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        code_lengths = self.code_lengths(texts)
        is_empty = texts.lengths == 0
        bits = code_lengths + self.prior_bits
        best_idx = bits.argmin(axis=1)
        posterior = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        bits_per_byte = code_lengths[np.arange(len(texts)), best_idx] / np.maximum(
            texts.lengths, 1
        )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(is_empty, 0, best_idx + 1)
        )
        return [
            predictions,
            np.where(is_empty, 0, posterior),
            pa.array(bits_per_byte, mask=is_empty),
        ]


def _count_grams(examples: DataFrame, languages: list[str], order: int) -> DataFrame:
    """Return `(language, gram, count)` for all orders, deriving lower orders from the longest n-grams' counts."""
    language_tags = {name: index << _GRAM_BITS for index, name in enumerate(languages)}

    def count_batch(batch: pa.RecordBatch) -> list:
        texts = RaggedArray.of_texts(batch["text"])
        tags = np.repeat(
            [language_tags[name] for name in batch["lang"].to_pylist()], texts.lengths
        )
        return (
            pa.array(_extract_longest_grams(texts, order) | tags)
            .value_counts()
            .flatten()
        )

    total = F.sum("count").alias("count")
    longest = (
        map_text_slices(examples, count_batch, "tagged long, count long", _SLICE_BYTES)
        .groupBy("tagged")
        .agg(total)
    )
    sentinels = F.array(
        *[F.lit(1 << 8 * length).cast("long") for length in range(1, order + 2)]
    )
    exploded = longest.select(
        F.shiftright("tagged", _GRAM_BITS).alias("language"),
        (F.col("tagged") % (1 << _GRAM_BITS)).alias("gram"),
        F.explode(sentinels).alias("marker"),
        "count",
    )
    return (
        exploded.where("gram >= marker")
        .groupBy("language", F.expr("gram % marker + marker AS gram"))
        .agg(total)
    )


def _prune_rare_grams(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most `limit` n-grams per language, using the lowest power-of-two count threshold that fits."""
    binned = counts.withColumn("magnitude", F.length(F.bin("count")))
    bin_sizes = binned.groupBy("language", "magnitude").agg(F.count("*").alias("grams"))
    running_total = F.expr(
        "sum(grams) OVER (PARTITION BY language ORDER BY magnitude DESC)"
    )
    retained_bins = bin_sizes.withColumn("grams", running_total).where(
        F.col("grams") <= limit
    )
    # Safe to broadcast: there are at most 64 magnitudes per language.
    return binned.join(
        F.broadcast(retained_bins), ["language", "magnitude"], "left_semi"
    ).drop("magnitude")


def train_language_model(
    labelled_docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Train a PPM model with contexts of up to `order` bytes on rows with a `lang` and a non-empty `text`.

    `max_nodes` is split evenly across the trees and bounds the model size, at 32 bytes per node. A tree over
    budget is pruned of its rarest n-grams, so only frequent long contexts remain. Duplicate rows are
    counted each time. If there are no usable rows, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    examples = labelled_docs.selectExpr("string(lang)", "string(text)").where(
        "lang IS NOT NULL AND text != ''"
    )
    lang_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel(order, (), (), np.zeros(0))

    with ScratchDir(labelled_docs.sparkSession) as scratch:
        counts = scratch.table(_count_grams(examples, list(lang_counts), order))
        nodes = (
            _prune_rare_grams(counts, max_nodes // len(lang_counts))
            .toArrow()
            .sort_by("gram")
        )
    lang_ids, grams, counts = (
        nodes[name].to_numpy() for name in ("language", "gram", "count")
    )
    trees = [
        ContextTree.of_counts(grams[lang_ids == i], counts[lang_ids == i])
        for i in range(len(lang_counts))
    ]
    doc_counts = np.array(list(lang_counts.values()))
    return LanguageModel(
        order, tuple(lang_counts), tuple(trees), np.log2(doc_counts.sum() / doc_counts)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)
    text = F.col("text").cast("string")
    return apply_text_udf(
        lambda batch: broadcast_model.value.identify(batch["text"]),
        "lang_pred string, score double, bits_per_byte double",
        _SLICE_BYTES,
        text=F.when(text.rlike(r"\p{L}"), text),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its probability `score`, and `bits_per_byte` for each input row.

    Predictions use only the text, without truncation. Null texts and texts with no letters get `und` with
    score 0, as do all texts if the model has no languages. Ties go to the language that sorts first. Ids are
    passed through unchanged, including nulls and duplicates. An empty corpus returns no rows.
    """
    return (
        select_id_and_text(docs)
        .withColumn("found", _predict_language(docs, model))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted` (default: any) with a score of at least `min_score`."""
    pred_col = make_unique_column_name(docs, "language")
    allowed_languages = sorted(
        set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    is_match = F.col(pred_col)["lang_pred"].isin(allowed_languages) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, _predict_language(docs, model))
        .where(is_match)
        .drop(pred_col)
    )
