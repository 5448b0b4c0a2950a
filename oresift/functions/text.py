"""Text expressions: comma-separated fields, quoted CSV fields and string hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. The quantifiers are possessive
# so that very long fields neither backtrack nor overflow the stack in Java's regex engine.
_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_commas(text: Column) -> Column:
    """Remove all commas, such as thousands separators, regardless of position."""
    return F.replace(text, F.lit(","), F.lit(""))


def leading_fields(line: Column, count: int) -> list[Column]:
    """Return the first ``count`` raw comma-separated fields of an unquoted line. Missing fields are null."""
    fields = F.split(line, ",", count + 1)
    return [F.get(fields, position) for position in range(count)]


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in an unquoted line."""
    return F.octet_length(line) - F.octet_length(strip_commas(line)) + 1


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Returns null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, raw_fields
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`csv_fields`. Returns null if the field is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def string_hash(text: Column) -> Column:
    """Compute Java's ``String.hashCode``: ``31 * hash + unit`` over the UTF-16 code units, wrapping at 32 bits."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(text, "UTF-16BE")), F.lit("...."), 0
    )
    unsigned = F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, unit: (acc * 31 + F.conv(unit, 16, 10).cast("bigint")) % 2**32,
    )
    return ((unsigned + 2**31) % 2**32 - 2**31).cast("int")
