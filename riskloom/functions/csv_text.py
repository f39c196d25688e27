"""Column expressions for parsing CSV lines into fields and values.

Data suppliers receive field-level error reports. Spark's CSV reader does not provide that detail, and it
accepts unclosed quotes and non-finite numbers, so lines are parsed with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXTS = ("", "NA")

# Characters allowed in decimal numbers and NA. Restricted to these, Spark's cast only accepts decimal numbers.
_NUMERIC_TEXT_PATTERN = r"[0-9.+\-eENA]*+"
_NUMERIC_FIELD_PATTERN = f'(?:"{_NUMERIC_TEXT_PATTERN}"|{_NUMERIC_TEXT_PATTERN})'
_NUMERIC_LINE_PATTERN = (
    rf"^{_NUMERIC_FIELD_PATTERN}(?:,{_NUMERIC_FIELD_PATTERN})*+\r?\z"
)
_DELIMITED_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++)*+),'
_WHITESPACE = " \t\n\v\f\r"


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def split_csv_fields(line: Column) -> Column:
    """Split a line into trimmed, unquoted fields, or return null if it has an unclosed quote.

    Commas inside double quotes are not treated as delimiters.
    """
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_DELIMITED_FIELD_PATTERN)
    )
    return F.when(quote_count % 2 == 0, F.transform(fields, _unquote))


def split_numeric_fields(line: Column) -> Column:
    """Split like ``split_csv_fields``, nulling fields with characters not allowed in a number or missing-value marker.

    Nearly all lines contain only allowed characters, optionally quoted, so a plain split serves as a fast path.
    """
    fast_path = F.split(F.replace(F.replace(line, F.lit('"')), F.lit("\r")), ",")
    fallback = F.transform(
        split_csv_fields(line),
        lambda text: F.when(text.rlike(rf"^{_NUMERIC_TEXT_PATTERN}\z"), text),
    )
    return F.when(line.rlike(_NUMERIC_LINE_PATTERN), fast_path).otherwise(fallback)


def is_missing_text(text: Column) -> Column:
    """Return whether a field from ``split_numeric_fields`` is a missing-value marker. Never null."""
    return text.isNotNull() & text.isin(*MISSING_TEXTS)


def parse_number(text: Column, data_type: str) -> Column:
    """Cast a field from ``split_numeric_fields`` to ``int``, ``bigint`` or ``double``, or return null if invalid.

    Integer overflow yields null, while a double may be infinite or NaN.
    """
    # Failed casts are slow, so check for the common causes first.
    is_present = ~text.isin(*MISSING_TEXTS)
    return F.when(
        is_present if data_type == "double" else is_present & ~text.contains("."),
        text.try_cast(data_type),
    )


def is_index_name(name: Column) -> Column:
    """Return whether a header name denotes a row index column added by an export tool."""
    return (name == "") | F.lower(name).startswith("unnamed")


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(
        F.btrim(field, F.lit(_WHITESPACE)), r'(?s)^"(.*)"\z', "$1"
    )
    return F.replace(F.btrim(unquoted, F.lit(_WHITESPACE)), F.lit('""'), F.lit('"'))
