"""Queries on the subject tags of paintings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    size,
    when,
)

from gessolake.functions.text import concat_sorted_distinct
from gessolake.operators.baskets import count_cooccurrences
from gessolake.operators.ranking import top_and_bottom_k, top_with_ties
from gessolake.operators.relations import flag_matches, semi_join
from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise


def subject_tags(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return all raw subject tags, for browsing or export."""
    return Catalogue.open(spark, dataset).raw("work_subject")


def top_subjects(spark: SparkSession, dataset: Dataset, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` subjects by number of catalogued works, including ties."""
    catalogue = Catalogue.open(spark, dataset)
    tags = catalogue.clean("work_subject").select("work_id", "subject")
    works = catalogue.raw("artwork")
    if "work_subject" in catalogue.clean_tables:
        tags = flag_matches(tags, works, "work_id", "is_catalogued").filter(
            "is_catalogued"
        )
    else:
        # Deduplication already partitions the tags by work id, so the join reuses that shuffle.
        tags = semi_join(tags, works, "work_id", profile=catalogue.raw("work_subject"))
    counts = tags.groupBy("subject").agg(count("*").alias("no_of_paintings"))
    return top_with_ties(counts, "no_of_paintings", k)


def frequent_subjects(
    spark: SparkSession, dataset: Dataset, *, above: int = 1000
) -> DataFrame:
    """Return subjects with more than ``above`` clean tags, including tags on uncatalogued works."""
    return _tag_counts(spark, dataset).filter(col("cnt") > above)


def subjects_by_use(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return all subjects ordered by descending tag count."""
    return _tag_counts(spark, dataset).orderBy(desc("cnt"), "subject")


def subject_popularity(
    spark: SparkSession, dataset: Dataset, *, k: int = 10
) -> DataFrame:
    """Label the ``k`` most and the ``k`` least used subjects; the latter are often misspellings."""
    extremes = top_and_bottom_k(_tag_counts(spark, dataset).dropna(), "cnt", k)
    remarks = when(col("in_head"), "Most Popular").otherwise("Least Popular")
    return extremes.select("subject", "cnt", remarks.alias("remarks"))


def work_subject_lists(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each tagged work's distinct subjects as a sorted, delimited string, with a count."""
    tags = (
        Catalogue.open(spark, dataset)
        .raw("work_subject")
        .filter(col("work_id").isNotNull())
    )
    return tags.groupBy("work_id").agg(
        concat_sorted_distinct("subject").alias("subjects"),
        size(collect_set("subject")).cast("long").alias("n_subjects"),
    )


def subject_pairs(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return co-occurring subject pairs with their lift (observed over expected count)."""
    tags = (
        Catalogue.open(spark, dataset)
        .raw("work_subject")
        .select("work_id", "subject")
        .dropna()
    )
    cooccurrences = materialise(count_cooccurrences(tags, "work_id", "subject"))
    totals = cooccurrences.filter(col("a") == col("b")).select("a", "n")
    pairs = cooccurrences.filter(col("a") < col("b"))
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, totals.toDF(side, f"n_{side}"), side, profile=cooccurrences
        )
    n_tagged_works = tags.agg(count_distinct("work_id")).scalar()
    expected_count = col("n_a") / n_tagged_works * col("n_b")
    pairs_with_lift = pairs.select("a", "b", "n", col("n") / expected_count)
    return pairs_with_lift.toDF("subject_a", "subject_b", "n_works", "lift")


def _tag_counts(spark: SparkSession, dataset: Dataset) -> DataFrame:
    tags = Catalogue.open(spark, dataset).clean("work_subject")
    return tags.groupBy("subject").agg(count("*").alias("cnt"))
