"""Strict validation of single-line RFC 4180 records.

Spark's CSV reader is lenient by design: it repairs stray quotes, accepts ``+1`` and ``1e3`` as
numbers and binds columns by position. A load that must reject malformed files needs to detect
these cases, so these expressions work on the raw line.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Up to 18 digits always fit in 64 bits, so only longer numbers need an overflow check.
_SHORT_DIGITS = "[0-9]{1,18}+"


class FieldKind(IntEnum):
    """The inferred type of a field. A column that accepts one kind also accepts all lower ones."""

    EMPTY = 0
    INTEGER = 1
    DECIMAL = 2
    OVERSIZED_NUMBER = 3
    TEXT = 4


WIDEST_KIND_BY_TYPE = {
    LongType(): FieldKind.INTEGER,
    DoubleType(): FieldKind.DECIMAL,
    StringType(): FieldKind.TEXT,
}
_PLAIN_FIELD_PATTERNS = {
    FieldKind.INTEGER: rf'(?:{_SHORT_DIGITS}|"{_SHORT_DIGITS}"|""|)',
    FieldKind.DECIMAL: rf'(?:{_SHORT_DIGITS}(?:\.[0-9]++)?|"{_SHORT_DIGITS}(?:\.[0-9]++)?"|""|)',
    FieldKind.TEXT: _FIELD_PATTERN,
}


def split_raw_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has a stray or unclosed quote."""
    return F.when(
        line.rlike(_RECORD_PATTERN), F.transform(split_raw_fields(line), _unquote)
    )


def mask_digits(line: Column) -> Column:
    """Replace each run of at most 18 digits with 0, which preserves the line's field kinds.

    A numeric file has few distinct masked lines regardless of its size. Counting them reduces it
    to a few rows before any shuffle, and only those are then parsed field by field.
    """
    return F.regexp_replace(line, f"(?<![0-9]){_SHORT_DIGITS}(?![0-9])", "0")


def infer_field_kinds(line: Column) -> Column:
    """Return the :class:`FieldKind` of each field, or null if the line's quoting is invalid."""
    return F.transform(split_record(line), _infer_field_kind)


def plain_record_pattern(widest_kinds: Column) -> Column:
    """Build a regex that matches nearly all valid records for these columns and no invalid ones."""
    patterns = F.lit([_PLAIN_FIELD_PATTERNS.get(kind, "") for kind in FieldKind])
    fields = F.array_join(F.transform(widest_kinds, lambda kind: patterns[kind]), ",")
    return F.concat(F.lit(r"\A"), fields, F.lit(r"\z"))


def find_first_invalid_field(field_kinds: Column, widest_kinds: Column) -> Column:
    """Return the 1-based position of the first field invalid for its column, or 0 if none is."""
    return F.array_position(
        F.zip_with(field_kinds, widest_kinds, lambda kind, widest: kind > widest), True
    )


def get_record_error(field_kinds: Column, widest_kinds: Column) -> Column:
    """Return the error code for a record with these field kinds, or null if it is valid."""
    return (
        F.when(field_kinds.isNull(), "bad_quoting")
        .when(F.size(field_kinds) != F.size(widest_kinds), "field_count")
        .when(find_first_invalid_field(field_kinds, widest_kinds) > 0, "bad_number")
    )


def cast_field(raw_field: Column, data_type: DataType) -> Column:
    """Unquote and cast a validated field. Empty strings stay empty; empty numbers become null."""
    if data_type == StringType():
        return _unquote(raw_field)
    return F.when(~raw_field.isin("", '""'), _unquote(raw_field).cast(data_type))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _infer_field_kind(field: Column) -> Column:
    integer_part = F.substring_index(field, ".", 1).try_cast("bigint")
    return (
        F.when(field == "", FieldKind.EMPTY.value)
        .when(~field.rlike(_NUMBER_PATTERN), FieldKind.TEXT.value)
        .when(integer_part.isNull(), FieldKind.OVERSIZED_NUMBER.value)
        .when(field.contains("."), FieldKind.DECIMAL.value)
        .otherwise(FieldKind.INTEGER.value)
    )
