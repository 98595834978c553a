"""Indicator names such as `drug_concept_501`, and the text forms of code sets and durations."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.schema import DOMAINS

# Maps each list column of a feature table to the indicator name prefix for its elements.
LIST_PREFIXES = {
    column: f"{domain.name}_{kind}_"
    for domain in DOMAINS
    for column, kind in ((domain.code_list, "concept"), (domain.type_list, "type"))
}
CODE_PREFIXES = tuple(LIST_PREFIXES[domain.code_list] for domain in DOMAINS)

_DOMAIN = "(?:" + "|".join(domain.name for domain in DOMAINS) + ")"
CODE_TOKEN = rf"{_DOMAIN}_concept_[0-9]++"
_INDICATOR_PATTERN = rf"\A{_DOMAIN}_(?:concept|type)_(-?[0-9]++)\z"


def indicator_name(
    domain: Column | str, kind: Column | str, concept_id: Column | str
) -> Column:
    """Build the indicator name `<domain>_<kind>_<id>`, where `kind` is `concept` or `type`."""
    return F.concat_ws("_", domain, kind, concept_id)


def indicator_id(feature: Column | str) -> Column:
    """Extract the concept id from an indicator name. Return null for any other feature name."""
    digits = F.regexp_extract(feature, _INDICATOR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def row_indicators(list_columns: Iterable[str] = LIST_PREFIXES) -> Column:
    """Return an array of indicator names for all elements of a feature row's list columns."""
    name_exprs = [
        f"transform({column}, id -> concat('{LIST_PREFIXES[column]}', id))"
        for column in list_columns
    ]
    return F.expr(
        f"concat({', '.join(name_exprs)})"
        if name_exprs
        else "CAST(array() AS array<string>)"
    )


def extract_code_tokens(line: Column | str) -> Column:
    """Extract all code indicator names from free text, even if there is no delimiter between them."""
    return F.regexp_extract_all(line, F.lit(CODE_TOKEN), 0)


def format_codes(codes: Column) -> Column:
    """Format an array of codes as a comma-separated string, e.g. `[1, 20]` as `1, 20`."""
    return F.array_join(codes.cast("array<string>"), ", ")


def parse_codes(text: Column | str) -> Column:
    """Parse a comma-separated string into integers, skipping blank entries. Null input gives an empty array."""
    tokens = F.transform(
        F.split(F.coalesce(text, F.lit("")), ","), lambda token: F.trim(token)
    )
    return F.array_remove(tokens, "").cast("array<bigint>")


def format_days(days: Column) -> Column:
    """Format a day count as a string, e.g. `-3` as `-3 days`."""
    return F.concat(days.cast("string"), F.lit(" days"))


def parse_days(text: Column | str) -> Column:
    """The signed day count of a text such as `-3 days` or `12 days 00:00:00`."""
    return F.regexp_extract(text, r"\A\s*(-?[0-9]++) days?\b", 1).try_cast("bigint")
