"""Small helpers for expressions over columns whose names or types aren't known in advance."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it matches no existing name, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def is_sortable(data_type: DataType) -> bool:
    """Return whether Spark can sort values of this type. Maps and variants are not sortable."""
    if isinstance(data_type, ArrayType):
        return is_sortable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_sortable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def sort_key(field: StructField) -> Column:
    """Return the field's column, cast to string if its type is not sortable."""
    column = named(field.name)
    return column if is_sortable(field.dataType) else column.cast("string")


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("long"), position)
