"""Column expressions for normalizing SQL statements and parsing JSON."""

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    translate,
    trim,
)

# A literal with an escaped quote ('') matches as two adjacent quoted strings. Possessive
# quantifiers stop the JVM regex engine from recursing and overflowing the stack on long inputs.
_SQL_LITERAL = r"(?:'[^']*+')++|[0-9]++"

_JSON_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def normalise_statement(column: str) -> Column:
    """Replace SQL literals with '?', lowercase ASCII letters and collapse whitespace."""
    masked = regexp_replace(column, _SQL_LITERAL, "?")
    collapsed = trim(regexp_replace(masked, r"[ \t\r\n]{2,}|[\t\r\n]", " "))
    return translate(collapsed, ascii_uppercase, ascii_lowercase)


def parse_json_object(column: str, fields: str) -> Column:
    """Parse JSON into `struct<fields>`, returning null unless the input is one valid object.

    `from_json` ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array, followed by a random sentinel. The sentinel is parsed as the second element
    only if the input is exactly one well-formed value.
    """
    envelope = concat(
        lit(f'{{"{_JSON_SENTINEL}":['),
        col(column),
        lit(f',{{"{_JSON_SENTINEL}":true}}]}}'),
    )
    schema = f"{_JSON_SENTINEL} array<struct<{fields}, {_JSON_SENTINEL} boolean>>, fault string"
    valid = F.filter(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: parsed.fault.isNull()
        & get(parsed[_JSON_SENTINEL], 1)[_JSON_SENTINEL],
    )
    return get(get(valid, 0)[_JSON_SENTINEL], 0)
