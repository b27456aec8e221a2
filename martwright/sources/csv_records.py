"""Parse and validate records in the CSV dialect agreed with the order system.

A file starts with a header record, which determines its line ending. Fields may be double-quoted,
with embedded quotes escaped by doubling. Whitespace is preserved, and an empty field is null.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark CSV writer options for this dialect.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
RECORD_FIELDS = (
    "record_no bigint, record_text string, reason string, error_message string"
)
# Columns that `validate_records` adds to the typed fields. All are null for a valid record.
ERROR_COLUMNS = ("record_no", "record_text", "reason", "error_message")

# Quoting can only open at the start of a field. A doubled quote matches as two adjacent segments.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?!")[^,]*+'
_COMPLETE_RECORD_PATTERN = re.compile(
    f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+".encode()
)


def split_records(path: str, stream: BinaryIO) -> Iterator[tuple]:
    """Yield every record after the header, including empty ones, as a `RECORD_FIELDS` row.

    A corrupt gzip file yields a final extra row with the reason 'unreadable_file'.
    """
    record_no, lines, line_ending = 0, [], b"\n"
    try:
        for line in gzip.open(stream) if path.endswith(".gz") else stream:
            lines.append(line)
            if len(lines) > 1 or b'"' in line:
                if not _COMPLETE_RECORD_PATTERN.fullmatch(
                    b'"' + line if len(lines) > 1 else line
                ):
                    continue
            if record_no:
                yield _decode_record(
                    record_no,
                    b"".join(lines).removesuffix(line_ending).removesuffix(b"\n"),
                )
            elif line.endswith(b"\r\n"):
                line_ending = b"\r\n"
            record_no, lines = record_no + 1, []
        parse_error = ("bad_value", "a quote is never closed") if lines else None
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        parse_error = (
            "unreadable_file",
            f"the file cannot be read to its end: {error}",
        )
    if parse_error:
        yield record_no, b"".join(lines).decode(errors="replace"), *parse_error


def split_fields(record_col: str) -> Column:
    """Split a record into an array of unquoted strings. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = regexp_extract_all(
        concat(record_col, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_quotes = col(record_col).contains('"')
    fields = when(has_quotes, transform(raw_fields, unquote)).otherwise(
        split(record_col, ",")
    )
    return transform(fields, lambda field: when(field != "", field))


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast each record's fields to `schema` by position, and add the `ERROR_COLUMNS`.

    A record is invalid if it has the wrong 'field_count' or a 'bad_value' that its type cannot
    represent exactly. `error_message` reports the first such value. Other columns pass through.
    """
    value_exprs, cast_errors = [], []
    for position, field in enumerate(schema):
        raw_value = f"get(_fields, {position})"
        type_name = field.dataType.simpleString()
        if isinstance(field.dataType, StringType):
            value_exprs.append(f"{raw_value} AS {field.name}")
            continue
        well_formed = rf"{raw_value} RLIKE r'^{_pattern_for_type(field.dataType)}\z'"
        value_exprs.append(
            f"if({well_formed}, try_cast({raw_value} AS {type_name}), null) AS {field.name}"
        )
        message_expr = (
            rf"'{field.name}: \'' || {raw_value} || '\' is not a valid {type_name}'"
        )
        cast_errors.append(expr(f"if({field.name} IS NULL, {message_expr}, null)"))

    def build_error(reason: Column | str, message: Column) -> Column:
        error_struct = struct(
            lit(reason).alias("reason"), message.alias("error_message")
        )
        return when(message.isNotNull(), error_struct)

    field_count = size("_fields")
    field_count_message = format_string(
        f"expected {len(schema)} fields, found %d", field_count
    )
    first_error = coalesce(
        build_error(col("reason"), col("error_message")),
        build_error(
            "field_count", when(field_count != len(schema), field_count_message)
        ),
        build_error("bad_value", coalesce(*cast_errors, lit(None).cast("string"))),
    )
    typed_records = records.withColumn(
        "_fields", split_fields("record_text")
    ).selectExpr("*", *value_exprs)
    return typed_records.withColumn("_fault", first_error).select(
        *schema.names,
        *records.drop(*ERROR_COLUMNS).columns,
        *(
            when(isnotnull("_fault"), col(name)).alias(name)
            for name in ERROR_COLUMNS[:2]
        ),
        "_fault.*",
    )


def _decode_record(record_no: int, record: bytes) -> tuple:
    try:
        return record_no, record.decode(), None, None
    except UnicodeDecodeError:
        return (
            record_no,
            record.decode(errors="replace"),
            "bad_value",
            "the text is not valid UTF-8",
        )


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, DecimalType):
        return rf"[+-]?[0-9]*+(?:\.[0-9]{{0,{data_type.scale}}}+0*+)?"
    return r"[+-]?[0-9]++"
