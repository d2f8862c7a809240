"""Price history derived from the offer change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gessolake.functions.offers import is_upsert
from gessolake.operators.skew import repartition_unless_skewed
from gessolake.operators.windows import with_neighbours
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.changes import CHANGE_ORDER, usable_changes
from gessolake.sources.schemas import OFFER_KEY


def offer_price_history(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the price, previous price and validity interval for each valid upsert.

    An interval ends at the offer's next upsert or delete, ordered by event time rather than
    arrival time. ``valid_to`` is null for the current price.
    """
    valid_changes = usable_changes(Catalogue.open(spark, dataset).raw("offer_change"))
    changes = repartition_unless_skewed(valid_changes, OFFER_KEY).distinct()
    changes = changes.withColumn("price_set", when(is_upsert(), col("sale_price")))
    windowed_changes = with_neighbours(
        changes,
        OFFER_KEY,
        CHANGE_ORDER,
        ["changed_at", "price_set"],
        profile=valid_changes,
    )
    return windowed_changes.filter(is_upsert()).select(
        "change_id",
        *OFFER_KEY,
        "sale_price",
        col("previous.price_set").alias("previous_sale_price"),
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
    )
