"""CSV fields from text lines, with built-in expressions only.

A line splits on commas outside double quotes. A field wrapped in quotes
loses them and each doubled quote inside becomes one. An empty field, quoted
or not, is null. A line with an odd number of quotes has an unterminated
quoted field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of quotes up to the end of the line is
# outside any quoted field. Possessive repeats keep the search from recursing,
# so a line may hold any number of quotes.
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# Decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; also NaN and (signed) Infinity.
DECIMAL_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
# Whole number: optional sign and digits only.
WHOLE_TEXT = r"^[+-]?[0-9]+\z"


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in a line."""
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def has_unterminated_quote(line: Column) -> Column:
    """True when a quoted field is left open (an odd number of quotes)."""
    return (quote_count(line) % 2) == 1


def split_fields(line: Column) -> Column:
    """Raw field texts of a line; the quote-aware split runs only on lines with quotes."""
    return F.when(line.contains('"'), F.split(line, COMMA_OUTSIDE_QUOTES, -1)).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Field value: enclosing quotes removed, doubled quotes undone, empty as null."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_fields(line: Column) -> Column:
    """Array of field values (nulls for empty fields)."""
    return F.transform(split_fields(line), unquote)


def is_decimal_text(field: Column) -> Column:
    """True when a field is a decimal number, NaN or Infinity."""
    return field.rlike(DECIMAL_TEXT)


def is_whole_text(field: Column) -> Column:
    """True when a field is an optionally signed run of digits."""
    return field.rlike(WHOLE_TEXT)
