"""Strict parsing of a single CSV line.

``from_csv`` tolerates stray quotes, pads short lines and trims numbers, so malformed lines would
load as plausible rows. These expressions accept only well-formed fields and plain decimal numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StringType

# A quoted field with inner quotes doubled, or an unquoted field with no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is invalid."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(LINE_PATTERN), fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones. Empty fields, quoted or not, become null."""
    inner = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
        .otherwise(field)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``; null if a number isn't in plain notation or doesn't fit."""
    if isinstance(data_type, StringType):
        return text
    fraction = (
        rf"(?:\.[0-9]{{1,{data_type.scale}}})?"
        if isinstance(data_type, DecimalType)
        else ""
    )
    return when(text.rlike(rf"\A-?[0-9]++{fraction}\z"), text.try_cast(data_type))
