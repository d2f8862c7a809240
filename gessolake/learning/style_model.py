"""Impute missing painting styles with a naive Bayes classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from gessolake.learning.naive_bayes import classify
from gessolake.learning.splits import is_train, split
from gessolake.operators.relations import union_by_name
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise

# Smoothing strength per feature, in works. A few works are enough to establish an artist's style.
# The museum is largely redundant with its artists, so only large museums add information.
SMOOTHING = {"artist_id": 2.0, "subject": 50.0, "museum_id": 500.0}


def predict_work_style(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Predict every clean work's style from its artist, museum and subjects.

    Labels in the ``test`` split are held out from training so they can be used to measure accuracy.
    """
    catalogue = Catalogue.open(spark, dataset)
    works = materialise(
        catalogue.clean("artwork")
        .filter(col("work_id").isNotNull())
        .select("work_id", "artist_id", "museum_id", "style")
        .withColumn("split", split(col("style").isNotNull()))
    )
    sources = {
        "artist_id": works,
        "museum_id": works,
        "subject": catalogue.clean("work_subject"),
    }
    features = union_by_name(
        source_df.dropna(subset=["work_id", feature_col]).select(
            col("work_id").alias("id"),
            xxhash64(lit(feature_col), feature_col).alias("feature"),
            lit(SMOOTHING[feature_col]).alias("smoothing"),
        )
        for feature_col, source_df in sources.items()
    )
    label = when(is_train(), col("style")).alias("label")
    examples = works.select(col("work_id").alias("id"), "split", "style", label)
    return classify(examples, materialise(features)).select(
        col("id").alias("work_id"),
        "split",
        "style",
        col("prediction").alias("predicted_style"),
    )
