"""Distributed Naive Bayes for features with too many values for one process, such as artist ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    desc,
    element_at,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    sort_array,
    struct,
    when,
)

from gessolake.functions.columns import coalesce_zero
from gessolake.operators.skew import (
    repartition_by_keys,
    lookup_join,
    aggregate_per_key,
    estimate_partition_count,
)
from gessolake.operators.windows import number_rows
from gessolake.workspace import materialise

# Labels are scored in blocks of at most this many columns per row, regardless of the label count.
LABELS_PER_BLOCK = 32


def classify(examples: DataFrame, features: DataFrame) -> DataFrame:
    """Train on the labelled rows of ``examples (id, label)`` and add ``prediction`` to every row.

    ``features`` has columns ``(id, feature, smoothing)``. Both inputs should be materialised. Each
    feature's label counts are smoothed with ``smoothing`` pseudo-counts, distributed according to
    the class priors. Examples with no known feature get the most frequent label.
    """
    labelled = examples.select("id", "label").dropna()
    labels = _index_labels(labelled)
    n_labels, majority_class = labels.agg(
        count("*"), min_by("candidate", "label_no")
    ).first()
    if not n_labels:
        return examples.withColumn("prediction", col("label"))
    slots = range(min(n_labels, LABELS_PER_BLOCK))
    num_partitions = estimate_partition_count(features, ["id"])

    # Equals log(P(label | feature) / P(label)), up to a term that is constant across labels.
    weight = log1p(col("count") / (col("smoothing") * col("share"))).cast("float")
    labelled_features = lookup_join(features, labelled, "id", tasks=num_partitions)
    counts = labelled_features.groupBy("feature", "smoothing", "label").count()
    weights = materialise(
        repartition_by_keys(
            lookup_join(counts, labels, "label", profile=labelled),
            ["feature", "block"],
            num_partitions,
        )
        .groupBy("feature", "block")
        .agg(
            *[
                F.max(when(col("slot") == slot, weight)).alias(f"w{slot}")
                for slot in slots
            ]
        )
    )
    weight_sums = [coalesce_zero(F.sum(f"w{slot}")).alias(f"w{slot}") for slot in slots]
    log_likelihoods = aggregate_per_key(
        lookup_join(features, weights, "feature", tasks=num_partitions),
        ["id"],
        lambda df: df.groupBy("id", "block").agg(*weight_sums),
        profile=features,
    )
    blocks = labels.groupBy("block").agg(
        sort_array(collect_list(struct("slot", "candidate")))["candidate"].alias(
            "candidates"
        )
    )
    candidates = col("candidates")
    scores = array(
        *[get(candidates, slot)["score"] + col(f"w{slot}") for slot in slots]
    )
    top_candidate = element_at(
        candidates, array_position("scores", col("score")).cast("int")
    )
    best_labels = (
        lookup_join(log_likelihoods, blocks, "block")
        .select("id", candidates, scores.alias("scores"))
        .withColumn("score", array_max("scores"))
        .select(
            "id", struct("score", top_candidate["label"].alias("label")).alias("best")
        )
    )
    if n_labels > LABELS_PER_BLOCK:
        best_labels = best_labels.groupBy("id").agg(F.max("best").alias("best"))
    fallback = struct(
        *[lit(value).alias(name) for name, value in majority_class.asDict().items()]
    )
    predicted = examples.join(best_labels, "id", "left")
    return predicted.withColumn("prediction", greatest("best", fallback)["label"]).drop(
        "best"
    )


def _index_labels(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("label").count()
    numbered = number_rows(counts, [], [desc("count"), "label"], "label_no")
    prior = col("count") / numbered.agg(F.sum("count")).scalar()
    label_index = col("label_no") - 1
    return materialise(
        numbered.select(
            "label",
            "label_no",
            prior.alias("share"),
            floor(label_index / LABELS_PER_BLOCK).alias("block"),
            (label_index % LABELS_PER_BLOCK).alias("slot"),
            struct(log(prior).alias("score"), "label").alias("candidate"),
        )
    )
