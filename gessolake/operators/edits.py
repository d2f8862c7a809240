"""Fuzzy matching of texts at edit distance 1, without pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from gessolake.operators.skew import lookup_join
from gessolake.workspace import partitions_for, materialise_if_large


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between texts that differ by one insertion, deletion or substitution.

    ``texts`` has rows ``(node, text)`` with distinct texts. Each text is split at every position,
    with and without deleting the character there. Two texts are at edit distance 1 if and only if
    they share a (prefix, suffix) signature, so no verification step is needed. The number of texts
    per signature is bounded by the alphabet size, and each is linked only to the minimum node id.
    Signatures are shuffled as 128-bit hashes instead of strings.
    """
    position = col("at")
    prefix = left("text", position)
    suffix = substr("text", position + col("lost") + 1)
    signatures = (
        _candidate_edit_positions(materialise_if_large(texts))
        .select("node", "text", "lost", explode(sequence("first", "last")).alias("at"))
        .select(
            col("node").alias("a"),
            xxhash64(lit(1), prefix, suffix).alias("high"),
            xxhash64(lit(2), prefix, suffix).alias("low"),
        )
    )
    edges = signatures.select(
        "a", F.min("a").over(Window.partitionBy("high", "low")).alias("b")
    )
    return edges.filter(col("a") != col("b"))


def _candidate_edit_positions(texts: DataFrame) -> DataFrame:
    """Return candidate split ranges. A half qualifies only if another text shares the other half."""
    remaining_len = length("text") - col("lost")
    midpoint = shiftright(remaining_len, 1)
    in_first_half = col("in_front")
    unchanged_half = when(
        in_first_half, right("text", remaining_len - midpoint)
    ).otherwise(left("text", midpoint))
    halves = (
        texts.withColumn("lost", explode(lit([0, 1])))
        .withColumn("in_front", explode(lit([True, False])))
        .filter(remaining_len >= 0)
        .withColumns(
            {
                "anchor": xxhash64(remaining_len, in_first_half, unchanged_half),
                "first": when(in_first_half, 0).otherwise(midpoint),
                "last": when(in_first_half, midpoint).otherwise(remaining_len),
            }
        )
    )
    shared_anchors = (
        halves.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    candidates = lookup_join(halves, shared_anchors, "anchor", "left_semi")
    return candidates.repartition(partitions_for(texts), "text")
