"""Streaming jobs for artwork records, subject tags and image links."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gessolake.operators.duplicates import dedupe
from gessolake.operators.ranking import top_with_ties
from gessolake.operators.relations import union_by_name
from gessolake.operators.skew import balanced_join
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, COUNT, ID, TEXT, columns
from gessolake.sources.sinks import Versions
from gessolake.streaming.keyed_table import KeyedTable
from gessolake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    run_foreach_batch,
    read_stream,
    save_batch,
)
from gessolake.workspace import cached

MUSEUM_COUNTS_SCHEMA = columns(museum_id=ID, no_of_paintings=COUNT)
LEADERBOARD_SCHEMA = columns(museum_id=ID, no_of_paintings=COUNT, rnk=COUNT)
MATCHES_SCHEMA = columns(work_id=ID, name=TEXT, url=TEXT)


def stream_dedupe_subjects(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate subject tags across all batches and append them to ``tags``."""
    catalogue = Catalogue.open(spark, dataset)
    folder = catalogue.output_folder(target, "tags")
    tags = Versions(spark, f"{folder}/tags", CATALOGUE_SCHEMAS["work_subject"])
    new_tags = deduplicate_stream(read_stream(catalogue, "work_subject", pace))
    run_foreach_batch(new_tags, partial(save_batch, tags), folder, pace)
    return tags.read_all()


def stream_museum_leaderboard(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    k: int = 5,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a ``leaderboard`` of museums with the ``k`` highest deduplicated artwork counts.

    A later duplicate can replace the retained record and change the artwork's museum. Each batch
    therefore decrements the counts of its artworks' previous museums and increments those of their
    current ones. Artworks outside the batch are not recounted.
    """
    catalogue = Catalogue.open(spark, dataset)
    folder = catalogue.output_folder(target, "leaderboard")
    dedupe_works = partial(dedupe, keys=["work_id"])
    works = KeyedTable(
        Versions(spark, f"{folder}/works", CATALOGUE_SCHEMAS["artwork"]), dedupe_works
    )
    museum_counts = Versions(spark, f"{folder}/sizes", MUSEUM_COUNTS_SCHEMA)
    leaderboard = Versions(spark, f"{folder}/leaderboard", LEADERBOARD_SCHEMA)

    def compute_counts(
        incoming: DataFrame, existing: DataFrame, batch_id: int
    ) -> DataFrame:
        updated = dedupe_works(existing.unionByName(incoming))
        counts_and_deltas = [
            museum_counts.read_latest(before=batch_id),
            existing.select("museum_id", lit(-1).alias("no_of_paintings")),
            updated.select("museum_id", lit(1).alias("no_of_paintings")),
        ]
        return (
            union_by_name(counts_and_deltas)
            .groupBy("museum_id")
            .agg(F.sum("no_of_paintings").alias("no_of_paintings"))
            .filter(col("museum_id").isNotNull() & (col("no_of_paintings") > 0))
        )

    def update_leaderboard(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(dedupe_works(batch)) as incoming,
            cached(works.before(incoming, batch_id)) as existing,
        ):
            works.apply(incoming, batch_id)
            save_batch(
                museum_counts, compute_counts(incoming, existing, batch_id), batch_id
            )
        counts = museum_counts.read_latest(before=batch_id + 1)
        save_batch(
            leaderboard, top_with_ties(counts, "no_of_paintings", k, "dense"), batch_id
        )

    run_foreach_batch(
        read_stream(catalogue, "artwork", pace), update_leaderboard, folder, pace
    )
    return leaderboard.read_latest()


def stream_match_images(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join artwork titles to image URLs, appending each pair to ``matches`` once both arrive.

    Either side may arrive arbitrarily late, and Spark's stream-stream join would keep all rows for
    a hot key in one task indefinitely. Instead, the distinct rows of both streams are stored in
    ``seen``. Each batch looks up its own keys there and uses a skew-aware join.
    """
    catalogue = Catalogue.open(spark, dataset)
    folder = catalogue.output_folder(target, "matches")
    is_image = col("url").isNotNull()
    works = read_stream(catalogue, "artwork", pace).select("work_id", "name")
    links = read_stream(catalogue, "image_link", pace).filter(is_image)
    combined_stream = union_by_name([works, links]).dropna(subset=["work_id"])
    join_state = KeyedTable(
        Versions(spark, f"{folder}/seen", MATCHES_SCHEMA), lambda df: df.distinct()
    )
    matches = Versions(spark, f"{folder}/matches", MATCHES_SCHEMA)

    def select_titles(df: DataFrame) -> DataFrame:
        return df.filter(~is_image).drop("url")

    def select_images(df: DataFrame) -> DataFrame:
        return df.filter(is_image).drop("name")

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(batch),
            cached(join_state.before(batch, batch_id)) as existing,
            cached(batch.distinct().subtract(existing)) as new,
        ):
            join_state.apply(new, batch_id)
            with_new_image = balanced_join(
                select_titles(existing.union(new)), select_images(new), "work_id"
            )
            with_old_image = balanced_join(
                select_images(existing), select_titles(new), "work_id"
            )
            save_batch(matches, with_new_image.unionByName(with_old_image), batch_id)

    run_foreach_batch(combined_stream, join_batch, folder, pace)
    return matches.read_all()
