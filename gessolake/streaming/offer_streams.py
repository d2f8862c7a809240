"""Streaming jobs for offer deliveries and the price change feed."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.types import StructType

from gessolake.functions.offers import is_deep_discount, is_marked_up, is_upsert
from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.changes import (
    EDIT_COLUMNS,
    is_valid_change,
    latest_changes,
    invalid_changes,
    usable_changes,
)
from gessolake.sources.deliveries import (
    validate_lines,
    line_outcomes,
    loaded_rows,
    rejected_lines,
)
from gessolake.sources.schemas import FEED_SCHEMAS, ID, OFFER_COLUMNS, TEXT, columns
from gessolake.sources.sinks import Versions
from gessolake.streaming.fetching import HashedRows, fetch_matching_rows
from gessolake.streaming.keyed_table import KeyedTable
from gessolake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    run_foreach_batch,
    read_stream,
    save_batch,
)
from gessolake.workspace import cached, new_scratch_path

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
DAY_AND_SIZE = ["change_date", "size_id"]


def stream_load_offers(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid offer lines to ``offers`` and rejected lines to ``quarantine``.

    Returns each line's status with the values loaded from it.
    """
    catalogue = Catalogue.open(spark, dataset)
    folder = catalogue.output_folder(target, "offer-lines")
    validated = validate_lines(
        read_stream(catalogue, "import_line", pace), ["product_size"]
    )

    def extract_offers(lines: DataFrame) -> DataFrame:
        return loaded_rows(lines, "product_size", "line_id")

    offers = Versions(spark, f"{folder}/offers", extract_offers(validated).schema)
    quarantine = Versions(
        spark, f"{folder}/quarantine", rejected_lines(validated).schema
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            save_batch(offers, extract_offers(batch), batch_id)
            save_batch(quarantine, rejected_lines(batch), batch_id)

    run_foreach_batch(validated, load_batch, folder, pace)
    return line_outcomes("product_size", offers.read_all(), quarantine.read_all())


def stream_latest_offers(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain current offers using only the change feed, and quarantine invalid changes.

    Deletes are kept as tombstones so that an older, late-arriving upsert can't restore an offer.
    """
    catalogue = Catalogue.open(spark, dataset)
    folder = catalogue.output_folder(target, "latest-offers")
    changes = _latest_changes_table(spark, folder)
    quarantine = Versions(spark, f"{folder}/quarantine")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        save_batch(quarantine, invalid_changes(batch), batch_id)
        changes.apply(usable_changes(batch), batch_id)

    run_foreach_batch(
        read_stream(catalogue, "offer_change", pace), merge_batch, folder, pace
    )
    return current_offers(spark, folder)


def current_offers(spark: SparkSession, target: str) -> DataFrame:
    """Read the offers that ``stream_latest_offers`` maintains in ``target``, even while it runs."""
    offers = _latest_changes_table(spark, target).read().filter(is_upsert())
    return offers.select(*OFFER_COLUMNS, "change_id", "changed_at")


def _latest_changes_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = StructType([FEED_SCHEMAS["offer_change"][name] for name in EDIT_COLUMNS])
    return KeyedTable(Versions(spark, f"{folder}/edits", schema), latest_changes)


def stream_discount_alerts(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    ratio: float = 0.5,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``alerts`` each change that prices an offer below ``ratio`` of its regular price.

    Changes are deduplicated and enriched with the artwork's title and museum. The artwork table is
    cleaned once per run, and each batch looks up only the artworks it references.
    """
    catalogue = Catalogue.open(spark, dataset)
    folder = catalogue.output_folder(target, "alerts")
    discounts = (
        read_stream(catalogue, "offer_change", pace)
        .filter(is_valid_change() & is_upsert() & is_deep_discount(ratio))
        .select("change_id", *OFFER_COLUMNS, "changed_at")
    )
    details_schema = columns(painting_name=TEXT, museum_id=ID)
    alerts = Versions(
        spark, f"{folder}/alerts", StructType([*discounts.schema, *details_schema])
    )

    @cache
    def get_works_lookup() -> HashedRows:
        works = catalogue.clean("artwork").select("work_id", "name", "museum_id")
        works = works.toDF("work_id", *details_schema.names)
        row_count = catalogue.raw("artwork").count()
        return HashedRows.save(works, new_scratch_path(spark, "works"), row_count)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            works = fetch_matching_rows(
                [get_works_lookup()], batch, get_works_lookup().schema
            )
            save_batch(alerts, lookup_join(batch, works, "work_id", "left"), batch_id)

    run_foreach_batch(deduplicate_stream(discounts), write_alerts, folder, pace)
    return alerts.read_all()


def stream_daily_price_activity(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``daily`` counts of changes, deletes, mark-ups and deep discounts per canvas size.

    Changes are deduplicated and counted by event date. A change received over 24 hours late still
    updates that date, and is also counted in ``n_late``.
    """
    catalogue = Catalogue.open(spark, dataset)
    folder = catalogue.output_folder(target, "price-activity")
    metrics = {
        "n_changes": lit(True),
        "n_deletes": ~is_upsert(),
        "n_marked_up": is_upsert() & is_marked_up(),
        "n_deep_discount": is_upsert() & is_deep_discount(),
        "n_late": col("received_at") > col("changed_at") + expr(LATENESS_THRESHOLD),
    }
    changes = (
        read_stream(catalogue, "offer_change", pace)
        .filter(is_valid_change())
        .withColumns({"change_date": to_date("changed_at"), **metrics})
        .select("change_id", *DAY_AND_SIZE, *metrics)
    )

    def flags_to_counts(df: DataFrame) -> DataFrame:
        indicators = [
            col(name).eqNullSafe(True).cast("long").alias(name) for name in metrics
        ]
        return df.select(*DAY_AND_SIZE, *indicators)

    daily_totals = Versions(spark, f"{folder}/daily", flags_to_counts(changes).schema)

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        counts = flags_to_counts(batch).unionByName(
            daily_totals.read_latest(before=batch_id)
        )
        totals = counts.groupBy(*DAY_AND_SIZE).agg(
            *[F.sum(name).alias(name) for name in metrics]
        )
        save_batch(daily_totals, totals, batch_id)

    run_foreach_batch(deduplicate_stream(changes), update_totals, folder, pace)
    return daily_totals.read_latest()
