"""Strict parsing of text that should contain exactly one JSON object."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, from_json, lit, regexp_replace, when

from stayline.functions import Expression, as_column

_UP_TO_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomized so that stored text cannot collide with or forge this field name.
_SENTINEL = f"mark_{secrets.token_hex(12)}"


def parse_document(text: Expression, schema: str) -> Column:
    """Parse text against a schema, treating an unquoted NaN as null. Pass the result to ``valid_document_or_null``.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array and followed by a
    sentinel. The sentinel is the second element only if the text was exactly one value.
    """
    text = as_column(text)
    text = when(
        text.contains("NaN"), regexp_replace(text, _UP_TO_BARE_NAN, "$1null")
    ).otherwise(text)
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def valid_document_or_null(parsed_col: str) -> Column:
    """Return the document in ``parsed_col``, or null unless the text was exactly one valid JSON object."""
    values = f"{parsed_col}.{_SENTINEL}"
    is_valid = expr(f"{parsed_col}.corrupt IS NULL AND get({values}, 1).{_SENTINEL}")
    return when(is_valid, expr(f"{values}[0]").dropFields(_SENTINEL))


def is_empty_document(text: Expression) -> Column:
    """Check whether the text is an empty string or an empty JSON object."""
    return as_column(text).rlike(r"\A(?:[ \t\r\n]*+\{[ \t\r\n]*+\}[ \t\r\n]*+)?\z")
