"""Strict parsing and formatting of CSV records and field values.

Spark's CSV parser tolerates malformed quoting, and its casts trim and coerce values. Deliveries must be
validated exactly as received, so lines are matched against strict regexes first. All patterns use
possessive quantifiers, so they run in linear time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.frames import quoted
from caretrail.schema import BIGINT, DATE, DECIMAL, INT, STRING, TIMESTAMP

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?+\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATETIME_PATTERNS = {
    DATE: rf"\A{_DATE_PATTERN}\z",
    TIMESTAMP: rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z",
}
_SCALES = {INT: 0, BIGINT: 0, DECIMAL: 10}


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into fields, keeping their quotes. Return null if the line is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def strip_quotes(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if the field has them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, F.substring(field, 2, F.length(field) - 2)).otherwise(
        field
    )


def unquote_csv_field(field_sql: str) -> Column:
    """Unquote a `split_record` field given as a SQL expression. Empty fields, quoted or not, become null."""
    return F.expr(f"""CASE WHEN {field_sql} IN ('', '""') THEN NULL
                 WHEN startswith({field_sql}, '"')
                   THEN replace(substring({field_sql}, 2, length({field_sql}) - 2), '""', '"')
                 ELSE {field_sql} END""")


def quote_csv_field(text: Column) -> Column:
    """Format a string as an RFC 4180 field. Null becomes an empty field and an empty string becomes `""`."""
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return (
        F.when(text.isNull(), "")
        .when(text.rlike(r'[",\r\n]|\A\z'), quoted_text)
        .otherwise(text)
    )


def parse_value(column: str, data_type: str) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values.

    Numbers must be plain ASCII decimals. They are rounded half to even to the type's scale without a
    floating-point conversion, so `123.0` is a valid integer and ids above 2^53 keep full precision. Dates
    must be `yyyy-MM-dd` and timestamps `yyyy-MM-dd HH:mm:ss`. Whitespace is not trimmed.
    """
    column_sql = quoted(column)
    if data_type == STRING:
        return F.expr(column_sql)
    if pattern := _DATETIME_PATTERNS.get(data_type):
        return F.expr(
            f"IF({column_sql} RLIKE r'{pattern}', try_cast({column_sql} AS {data_type}), NULL)"
        )
    scale = _SCALES[data_type]
    # Collapse the digits after the rounding digit into a sticky digit: only whether any is non-zero matters.
    truncated_sql = rf"regexp_replace({column_sql}, r'(?<=\.[0-9]{{{scale + 1}}})0*+[1-9][0-9]*+', '1')"
    return F.expr(f"""CASE WHEN {column_sql} RLIKE r'{_INTEGER_PATTERN}'
                   THEN try_cast(substring_index({column_sql}, '.', 1) AS {data_type})
                 WHEN {column_sql} RLIKE r'{_NUMBER_PATTERN}'
                   THEN try_cast(bround(try_cast({truncated_sql} AS decimal(38, {scale + 2})), {scale})
                                 AS {data_type}) END""")


def parse_or_fail(column: str, data_type: str) -> Column:
    """Parse a trusted string column as `data_type`. An invalid value fails the job and is shown in the error.

    In addition to the formats `parse_value` accepts, this handles formats exported by other tools:
    date-only timestamps, fractional seconds and scientific notation.
    """
    text = F.col(quoted(column))
    if data_type == STRING:
        return text
    fallback = (
        F.bround(text.try_cast("decimal(38,18)"), _SCALES[data_type])
        if data_type in _SCALES
        else text
    )
    error = F.raise_error(F.concat(F.lit(f"{column}: not a valid {data_type}: "), text))
    value = F.coalesce(
        parse_value(column, data_type), fallback.try_cast(data_type), error
    )
    return F.when(text.isNotNull(), value)


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for any other string or on overflow."""
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast(BIGINT))
