"""Suggest subjects for untagged paintings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    struct,
)

from gessolake.learning.splits import is_train, split
from gessolake.operators.relations import distinct_ids
from gessolake.operators.skew import lookup_join
from gessolake.operators.windows import number_rows
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise

# Weight, in pseudo-counts, of the global subject prior used to smooth each style's tag counts.
SMOOTHING = 50.0


def suggest_work_subjects(
    spark: SparkSession, dataset: Dataset, *, k: int = 3
) -> DataFrame:
    """For each untagged work, suggest the ``k`` most frequent subjects for its style.

    A missing style defaults to the artist's most common style. Tagged works in the ``test`` split
    also get suggestions, and their tags are held out from training.
    """
    catalogue = Catalogue.open(spark, dataset)
    raw_tags = catalogue.raw("work_subject").select("work_id", "subject").dropna()
    tagged_ids = distinct_ids(raw_tags, "work_id").withColumn("is_tagged", lit(True))
    works = materialise(
        catalogue.clean("artwork")
        .filter(col("work_id").isNotNull())
        .join(tagged_ids, "work_id", "left")
        .withColumn("split", split(col("is_tagged"), "untagged"))
        .select("work_id", "artist_id", "style", "split")
    )
    imputed = lookup_join(
        works, _most_common_styles(works), "artist_id", "left"
    ).select("work_id", "split", coalesce("style", "usual_style").alias("style"))
    tags = catalogue.clean("work_subject").select("work_id", "subject").dropna()
    examples = lookup_join(
        tags,
        imputed.filter(is_train()),
        "work_id",
        profile=catalogue.raw("work_subject"),
    )
    counts = materialise(examples.groupBy("style", "subject").count())
    top_subjects = _top_subjects_by_style(counts, works.select("style").distinct(), k)
    return lookup_join(
        imputed.filter(~is_train()),
        top_subjects,
        "style",
        profile=works,
        nulls_match=True,
    ).select("work_id", col("suggestion_no").cast("int"), "split", "subject")


def _most_common_styles(works: DataFrame) -> DataFrame:
    counts = works.groupBy("artist_id", "style").count().dropna()
    top_style = F.min(struct(-col("count"), "style"))["style"]
    return materialise(counts.groupBy("artist_id").agg(top_style.alias("usual_style")))


def _top_subjects_by_style(counts: DataFrame, styles: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` subjects per style by smoothed count.

    A subject never seen with a style can only qualify if it is in the global top ``k``.
    """
    prior = col("count") / counts.agg(F.sum("count")).scalar()
    totals = counts.groupBy("subject").agg(F.sum("count").alias("count"))
    global_top = (
        totals.orderBy(desc("count"), "subject").limit(k).agg(collect_list("subject"))
    )
    fallbacks = styles.withColumn("commonest", global_top.scalar()).select(
        "style", explode("commonest").alias("subject"), lit(0).alias("count")
    )
    candidates = (
        counts.union(fallbacks)
        .groupBy("style", "subject")
        .agg(F.sum("count").alias("count"))
    )
    priors = totals.select("subject", prior.alias("share"))
    with_priors = lookup_join(candidates, priors, "subject", profile=counts)
    score = col("count") + SMOOTHING * col("share")
    order_by = [score.desc(), "subject"]
    ranked = number_rows(
        with_priors, ["style"], order_by, "suggestion_no", profile=counts
    )
    top_k = ranked.filter(col("suggestion_no") <= k)
    return materialise(top_k.select("style", "suggestion_no", "subject"))
