"""Split and coerce the text fields of self-describing CSV lines.

Fields are split at commas outside double quotes; a quoted part may hold commas
and doubled quotes, and the quotes are removed. Types follow the C loader the
files were written for: strings are trimmed and cut to 255 bytes, integers take
the leading signed digits (0 when there are none) and become null on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its comma: runs of plain characters or quoted parts. Possessive repeats
# keep no way back, so the length of a field does not use up the stack.
FIELD_PATTERN = r',((?:[^,"]++|"(?:[^"]++|"")*+(?:"|$))*+)'
QUOTED_PART = r'"((?:[^"]++|"")*+)(?:"|$)'
# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
MAX_VARCHAR_BYTES = 255
TYPES = ("varchar", "int", "long")


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw, lambda f: F.regexp_replace(F.regexp_replace(f, QUOTED_PART, "$1"), '""', '"')
    )


def strip_ascii_space(value: Column) -> Column:
    return F.regexp_replace(value, f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def cut_bytes(value: Column, limit: int = MAX_VARCHAR_BYTES) -> Column:
    """Cut a string to at most ``limit`` UTF-8 bytes without splitting a character.

    The byte prefix is decoded with invalid tails replaced; its character count is
    at most three more than the answer, so the longest fitting prefix is found
    among four candidates.
    """
    prefix = F.make_valid_utf8(F.substring(F.encode(value, "UTF-8"), 1, limit).cast("string"))
    chars = F.char_length(prefix)
    choice = F.lit(0)
    for back in (3, 2, 1, 0):
        cand = chars - back
        choice = F.when((cand > 0) & (F.octet_length(F.substring(value, 1, cand)) <= limit), cand).otherwise(choice)
    return F.when(F.octet_length(value) <= limit, value).otherwise(F.substring(value, 1, choice))


def to_varchar(field: Column) -> Column:
    return cut_bytes(strip_ascii_space(field))


def _leading_integer(field: Column, kind: str) -> Column:
    digits = F.regexp_extract(strip_ascii_space(field), r"^[+-]?[0-9]+", 0)
    return F.when(digits == "", F.lit(0).cast(kind)).otherwise(digits.try_cast(kind))


def to_int(field: Column) -> Column:
    return _leading_integer(field, "int")


def to_long(field: Column) -> Column:
    return _leading_integer(field, "bigint")


def coerce(field: Column, kind: str) -> Column:
    """Typed value of a text field for a declared type name."""
    kind = kind.lower()
    if kind == "varchar":
        return to_varchar(field)
    if kind == "int":
        return to_int(field)
    if kind == "long":
        return to_long(field)
    raise ValueError(f"unknown type {kind!r}")


def csv_quote(value: Column) -> Column:
    """A value as one CSV field: quoted, with doubled quotes, when it holds a comma,
    a quote or a line break; empty when null."""
    text = value.cast("string")
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))
