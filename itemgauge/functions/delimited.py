"""Column expressions for splitting CSV and TSV lines and parsing their field values."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers found in files written by other tools.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Inferred types from narrowest to widest, indexed by ``type_rank``.
TYPE_NAMES = ("unknown", "bigint", "double", "string")

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_TRAILING_ZEROS = r"(?<!0)0++\z"
_MAX_LONG_DIGITS = 19

# Possessive quantifiers match iteratively, so long fields cannot overflow the regex engine's stack.
_OPEN_QUOTE = '"(?:[^"]++|"")*+'
_QUOTED = f'{_OPEN_QUOTE}"'


def split_fields(line: Column, tab_separated: Column) -> Column:
    """Split a line into fields and unquote them.

    A field may be double-quoted, with inner quotes escaped by doubling. A field with malformed
    quoting is read verbatim up to the next separator.
    """
    return F.when(tab_separated, split_on(line, "\t")).otherwise(split_on(line, ","))


def split_on(line: Column, separator: str) -> Column:
    """Split a line like ``split_fields``, using the given separator character."""
    escaped_sep = re.escape(separator)
    field_pattern = f"({_QUOTED}|[^{escaped_sep}]*+){escaped_sep}"
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )

    def unquote(text: Column) -> Column:
        inner = F.replace(
            F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(text.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(text)

    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, escaped_sep)
    )


def ends_inside_quotes(line: Column, separator: str, starts_inside: bool) -> Column:
    """Check whether ``line`` ends inside a quoted field. A mid-field quote does not open one."""
    escaped_sep = re.escape(separator)
    closed_field_pattern = f'(?:{_QUOTED}|(?!"))[^{escaped_sep}]*+{escaped_sep}'
    normalized_line = F.concat(F.lit('"'), line) if starts_inside else line
    is_open = normalized_line.rlike(rf"\A(?:{closed_field_pattern})*+{_OPEN_QUOTE}\z")
    return F.when(line.contains('"'), is_open).otherwise(starts_inside)


def is_well_quoted(record: Column, separator: str) -> Column:
    """Check that quoted fields end at their closing quote and only they contain line breaks."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?:{_QUOTED}|(?!")[^{escaped_sep}\r\n]*+)'
    is_plain = ~record.contains('"') & ~record.contains("\r")
    return is_plain | record.rlike(
        rf"\A(?:{field_pattern}{escaped_sep})*+{field_pattern}\z"
    )


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace ``text`` with null if it exactly matches one of ``tokens``."""
    return F.when(~text.isin(*tokens), text) if tokens else text


def parse_long(text: Column) -> Column:
    """Parse ``text`` (``7``, ``7.0``, ``1.7E+12``) as a 64-bit integer, or return null if invalid.

    The digits are shifted with string operations, because casting through double or decimal would
    round long inputs and accept non-integer values.
    """
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER, i) for i in (1, 2, 3, 4)
    )
    digits = F.regexp_replace(F.concat(integer, fraction), _TRAILING_ZEROS, "")
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    num_zeros = power + F.length(integer) - F.length(digits)
    shifted = F.concat(sign, digits, F.repeat(F.lit("0"), num_zeros.cast("int")))
    integer_text = (
        F.when(text.rlike(_INTEGER), text)
        .when(~text.rlike(_NUMBER), None)
        .when(digits == "", "0")
        .when(num_zeros.between(0, _MAX_LONG_DIGITS), shifted)
    )
    return integer_text.try_cast("long")


def type_rank(value: Column) -> Column:
    """Return the ``TYPE_NAMES`` index of the narrowest type that fits the string ``value``."""
    return (
        F.when(value.isNull(), 0)
        .when(value.rlike(_INTEGER) & value.try_cast("long").isNotNull(), 1)
        .when(value.rlike(_NUMBER), 2)
        .otherwise(3)
    )
