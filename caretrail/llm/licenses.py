"""Licence recognition by sentence rules (German, Manabe and Inoue, 2010), in built-in expressions only.

A text is cut into sentences, those with legal words are normalized and replaced by the ids of the known
sentences in them, and the sequence of ids is matched against ordered rules. Nothing is shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.license_rules import (
    LICENSE_CATEGORIES,
    LEGAL_KEYWORDS,
    RESERVED,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from caretrail.llm.tables import select_id_and_text

UNKNOWN = "unknown"

# Notices are often wrapped, so one line break ends no sentence. Nor does the stop in "v. 2.0".
_SENTENCE_END = r"[.!?](?<! v\.)\s|\n[ \t\r]*\n"


def _contains_any(lowered: Column, words: Sequence[str]) -> Column:
    return reduce(or_, map(lowered.contains, words))


def _normalize_sentence(sentence: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.replace(sentence, F.lit("licence"), F.lit("license")),
            r"[^\p{L}0-9]+",
            " ",
        )
    )


def _match_sentence_ids(sentence: Column, known: Mapping[str, str]) -> Column:
    """The ids of the known sentences within one, in their order there, or else `unknown`."""
    places = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("id"),
        )
        for name, pattern in known.items()
    ]
    found = F.sort_array(F.filter(F.array(*places), lambda one: one["place"] > 0))["id"]
    return F.regexp_replace(F.array_join(found, " "), "^$", UNKNOWN)


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    legal_words: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """One row per input row: `doc_id`, its `licenses`, their strictest `category`, and its `sentence_ids`.

    The ids are read from left to right. At each place the first rule that fits takes its sentences, so
    `licenses` is in the order of the text, without repeats. A legal sentence that is not known is
    `unknown` and breaks a sequence, so an added clause does not pass for the standard licence. Reserved
    rights are the category only of a text that grants none.

    A text without a notice, null and empty ones included, has empty lists and the category `none`. Ids are
    only handed on, null or repeated as they may be, and an empty corpus gives no rows.
    """
    lowered = select_id_and_text(docs).select("doc_id", F.lower("text").alias("text"))
    with_notice = F.when(
        _contains_any(F.col("text"), legal_words), F.col("text")
    ).otherwise("")
    legal = F.filter(
        F.split(with_notice, _SENTENCE_END),
        lambda sentence: _contains_any(sentence, legal_words),
    )
    ids = F.transform(
        F.transform(legal, _normalize_sentence),
        lambda sentence: _match_sentence_ids(sentence, sentences),
    )
    sequences = lowered.select("doc_id", F.array_join(ids, " ").alias("ids"))

    any_rule = rf"\b({'|'.join(rule.sentences for rule in rules)})\b"
    matched = sequences.withColumn(
        "matches", F.regexp_extract_all("ids", F.lit(any_rule))
    )
    license_of = _literal_map(
        {rule.sentences: rule.license for rule in reversed(rules)}
    )
    category_of = _literal_map(
        {rule.sentences: rule.category for rule in reversed(rules)}
    )
    by_strictness = F.lit(
        [*LICENSE_CATEGORIES, RESERVED, *(rule.category for rule in rules)]
    )
    categories = F.array_intersect(
        by_strictness, F.transform("matches", lambda match: category_of[match])
    )
    return matched.select(
        "doc_id",
        F.array_distinct(F.transform("matches", lambda match: license_of[match])).alias(
            "licenses"
        ),
        F.coalesce(F.get(categories, 0), F.lit("none")).alias("category"),
        F.regexp_extract_all("ids", F.lit(r"(\S+)")).alias("sentence_ids"),
    )
