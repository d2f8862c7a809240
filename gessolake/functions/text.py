"""String predicates, normalisation for matching, and string aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    trim,
    when,
)

# Optional sign and dollar symbol, digits with optional commas and fraction, optional exponent.
NUMBER_PATTERN = (
    r"\A *[+-]?\$?(?:[0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)


def has_digit(text: Column) -> Column:
    """Return whether the text contains an ASCII digit; null for null input."""
    return text.rlike("[0-9]")


def is_numeric(text: Column) -> Column:
    """Return whether the whole text is a number like ``1,200``, ``$5`` or ``1e5``; false for null.

    Uses a regex because a cast would accept ``Nan`` and ``1d`` and reject ``$5``.
    """
    return coalesce(text.rlike(NUMBER_PATTERN), lit(False))


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def fold_case_and_spaces(text: Column) -> Column:
    """Lowercase the text, collapse runs of spaces, tabs and line breaks to one space, and trim."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def compose_accents(text: Column) -> Column:
    """Normalise the text to Unicode NFC using the ICU library that ships with Spark."""
    is_ascii = octet_length(text) == length(text)
    normalised = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(~is_ascii, normalised).otherwise(text)


def concat_sorted_distinct(text: Column | str, separator: str = ", ") -> Column:
    """Concatenate a group's distinct non-null strings in ascending order; null if it has none."""
    values = collect_set(text)
    return when(size(values) > 0, array_join(sort_array(values), separator))
