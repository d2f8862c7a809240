"""The whole catalogue study: questions on stored tables, cleaning, questions on clean tables."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gessolake.jobs.reports import count_report
from gessolake.plans import (
    artists,
    canvases,
    discounts,
    hours,
    integrity,
    museums,
    places,
    prices,
    styles,
    subjects,
    works,
)
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.paths import read_metadata, write_metadata
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.sources.sinks import Versions

SOURCE_MANIFEST = "_SOURCE.json"

RAW_QUERIES = [
    works.undisplayed_works,
    museums.empty_museums,
    integrity.unreferenced_null_aware,
    discounts.marked_up_count,
    discounts.deep_discounts,
    canvases.priciest_canvas,
    canvases.priciest_canvas_offers,
    places.non_numeric_cities,
    places.cities_with_digits,
]

CLEANING_STEPS = {
    "dedupe_work": "artwork",
    "dedupe_product_size": "product_size",
    "dedupe_subject": "work_subject",
    "dedupe_image_link": "image_link",
    "repair_hours": "museum_hours",
}

CLEAN_QUERIES = [
    subjects.top_subjects,
    subjects.frequent_subjects,
    hours.open_both_days,
    hours.open_both_days_exact,
    hours.open_daily_counts,
    museums.top_museums,
    museums.top_museums_dense,
    artists.top_artists,
    canvases.rarest_canvas_sizes,
    hours.longest_opening,
    styles.top_style_pair,
    styles.top_style_museum,
    artists.multi_country_artists,
    artists.multi_country_names,
    places.country_with_most_cities,
    places.top_country_and_city,
    prices.price_extremes_flagged,
    prices.price_extremes_ranked,
    places.nth_country,
    styles.style_popularity,
]


def run_catalogue_study(
    spark: SparkSession, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Save every answer of the study under ``target``, and list them with stage and row count.

    The clean tables are answers too. They are saved once, and the later questions read them.
    Running again with the same ``target`` keeps the finished answers and adds the missing ones.
    A target that holds answers about another dataset, or another snapshot of it, is refused.
    """
    stored = Catalogue.open(spark, dataset).check()
    folder = stored.output_folder(target, "study")
    _require_same_source(stored, folder)

    def answer(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        saved = Versions(spark, f"{folder}/{name}")
        return saved.read_latest() if saved.latest() else saved.add(compute())

    def answer_all(steps: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        results = run_concurrently(
            spark, [partial(answer, *step) for step in steps.items()]
        )
        return dict(zip(steps, results, strict=True))

    cleaning = {
        name: partial(stored.clean, table) for name, table in CLEANING_STEPS.items()
    }
    on_raw = {ask.__name__: partial(ask, spark, stored) for ask in RAW_QUERIES}
    answers = answer_all(cleaning | on_raw)

    frames = {table: stored.raw(table) for table in CATALOGUE_SCHEMAS}
    frames |= {table: answers[name] for name, table in CLEANING_STEPS.items()}
    clean = Catalogue.from_frames(spark, frames, is_clean=True)
    answers |= answer_all(
        {ask.__name__: partial(ask, spark, clean) for ask in CLEAN_QUERIES}
    )

    name = col("answer")
    stage = when(name.isin(*on_raw), "raw").when(name.isin(*cleaning), "cleaning")
    counted = {answered: {"n_rows": rows} for answered, rows in answers.items()}
    return count_report(counted, key="answer").select(
        name, stage.otherwise("clean").alias("stage"), "n_rows"
    )


def _require_same_source(stored: Catalogue, folder: str) -> None:
    """Note a digest of each table's file names on the first run, and hold later runs to it.

    Tables that don't come from files are told apart by their plans.
    """
    source = {}
    for table in CATALOGUE_SCHEMAS:
        rows = stored.raw(table)
        identity = "\n".join(sorted(rows.inputFiles())) or str(rows.semanticHash())
        source[table] = hashlib.sha256(identity.encode()).hexdigest()
    noted = read_metadata(stored.spark, f"{folder}/{SOURCE_MANIFEST}")
    if noted is None:
        write_metadata(stored.spark, f"{folder}/{SOURCE_MANIFEST}", source)
    elif noted != source:
        raise ValueError(f"target {folder} holds a study of another source")


def read_query_result(spark: SparkSession, target: str, answer: str) -> DataFrame:
    """One saved answer of the study that was run into ``target``."""
    return Versions(spark, f"{target}/{answer}").read_latest()
