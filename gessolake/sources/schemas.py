"""Schemas, primary keys and foreign keys of the catalogue tables.

The source does not enforce these constraints. Any column may be null, any row may be duplicated
and any foreign key may reference a missing row.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gessolake.functions.columns import named

ID = LongType()
COUNT = LongType()
TEXT = StringType()
PRICE = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CATALOGUE_SCHEMAS = {
    "artist": columns(artist_id=ID, full_name=TEXT),
    "museum": columns(museum_id=ID, name=TEXT, city=TEXT, state=TEXT, country=TEXT),
    "museum_hours": columns(museum_id=ID, day=TEXT, open=TEXT, close=TEXT),
    "canvas_size": columns(size_id=ID, label=TEXT),
    "artwork": columns(work_id=ID, name=TEXT, artist_id=ID, style=TEXT, museum_id=ID),
    "product_size": columns(
        work_id=ID, size_id=ID, sale_price=PRICE, regular_price=PRICE
    ),
    "work_subject": columns(work_id=ID, subject=TEXT),
    "image_link": columns(work_id=ID, url=TEXT),
}

FEED_SCHEMAS = {
    "import_line": columns(
        line_id=ID,
        table_name=TEXT,
        file_name=TEXT,
        line_no=IntegerType(),
        line_text=TEXT,
    ),
    "offer_change": columns(
        change_id=ID,
        work_id=ID,
        size_id=ID,
        change_type=TEXT,
        sale_price=PRICE,
        regular_price=PRICE,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
}

KEYS = {
    "artist": ["artist_id"],
    "museum": ["museum_id"],
    "museum_hours": ["museum_id", "day"],
    "canvas_size": ["size_id"],
    "artwork": ["work_id"],
    "product_size": ["work_id", "size_id"],
    "work_subject": ["work_id", "subject"],
    "image_link": ["work_id"],
}
OFFER_KEY = KEYS["product_size"]
OFFER_COLUMNS = CATALOGUE_SCHEMAS["product_size"].names


class ForeignKey(NamedTuple):
    """A reference from ``column`` in ``child`` to the column of the same name in ``parent``."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = [
    ForeignKey("artwork", "artist_id", "artist"),
    ForeignKey("artwork", "museum_id", "museum"),
    ForeignKey("museum_hours", "museum_id", "museum"),
    ForeignKey("product_size", "work_id", "artwork"),
    ForeignKey("product_size", "size_id", "canvas_size"),
    ForeignKey("work_subject", "work_id", "artwork"),
    ForeignKey("image_link", "work_id", "artwork"),
]


def get_schema(table: str) -> StructType:
    """Return the declared schema of a catalogue table or feed."""
    schemas = CATALOGUE_SCHEMAS | FEED_SCHEMAS
    if table not in schemas:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(schemas)}")
    return schemas[table]


def require_columns(table: str, actual_columns: list[str]) -> None:
    """Raise ValueError if any declared column of ``table`` is missing from ``actual_columns``."""
    missing = [name for name in get_schema(table).names if name not in actual_columns]
    if missing:
        raise ValueError(
            f"table {table!r} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Cast and reorder columns to match the declared schema, keeping extra columns at the end."""
    declared = get_schema(table)
    if df.schema == declared:
        return df
    require_columns(table, df.columns)
    return df.select(
        *[col(field.name).cast(field.dataType) for field in declared],
        *[named(name) for name in df.columns if name not in declared.names],
    )
