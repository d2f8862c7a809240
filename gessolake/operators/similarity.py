"""Set similarity joins that avoid an all-pairs comparison.

Each set is represented as ``(owner, item)`` rows and is never collected into a single row.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from gessolake.functions.columns import coalesce_zero, single_bit_mask
from gessolake.operators.skew import lookup_join
from gessolake.operators.windows import running_totals
from gessolake.workspace import materialise, materialise_if_large

SIGNATURE_WORDS = 4

# Above this required overlap, a pair needs one extra prefix match per four additional items.
SINGLE_MATCH_OVERLAP = 16


def similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, *, min_weight: int = 0
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` must be materialised, deduplicated and non-null. If it has a ``weight`` column, the
    shared items' weights must also sum to at least ``min_weight``. The result has the owners
    ``a < b``, ``n_shared`` and ``similarity``, computed exactly for every candidate pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if "weight" not in members.columns:
        members = members.withColumn("weight", lit(0))
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    candidates = _candidate_pairs(
        _order_by_frequency(members, min_size), exact_threshold, min_weight
    )
    overlap = col("n_shared")
    return (
        lookup_join(
            _suffix_columns(members, "a"), candidates, "owner_a", spread_by=["item"]
        )
        .join(_suffix_columns(members, "b"), ["owner_b", "item"], "left_semi")
        .groupBy("owner_a", "owner_b", "sizes", "needed")
        .agg(F.count("*").alias("n_shared"), F.sum("weight_a").alias("weight"))
        .filter((overlap >= col("needed")) & (col("weight") >= min_weight))
        .select(
            least("owner_a", "owner_b").alias("a"),
            greatest("owner_a", "owner_b").alias("b"),
            overlap,
            (overlap / (col("sizes") - overlap)).alias("similarity"),
        )
    )


def _candidate_pairs(
    ordered_items: DataFrame, threshold: Fraction, min_weight: int
) -> DataFrame:
    """Return pairs that may reach the ``needed`` overlap, with no false negatives.

    Uses prefix filtering: with each set sorted rarest item first, a qualifying pair must match on
    an item with enough items after it in both sets (Xiao et al., 2008). Very frequent items sort
    last, so they generate no candidates on their own. False positives are pruned by bitmap
    signatures for small sets (Sandes et al., 2017), and for large sets by requiring several
    matches in a slightly longer prefix (Wang, Li and Feng, 2012).
    """
    size = col("size")
    remaining = col("left")
    overlap_ratio = threshold / (1 + threshold)
    # Only the first match needs the full weight remaining; extra matches have many items remaining.
    passes_weight_filter = (col("weight_left") >= min_weight) | (
        remaining > SINGLE_MATCH_OVERLAP
    )
    prefixes = materialise(
        ordered_items.filter(
            passes_weight_filter
            & _is_in_prefix(remaining, _ceil_fraction(threshold, size))
        )
    )
    smaller_set_prefixes = _suffix_columns(
        prefixes.filter(
            _is_in_prefix(remaining, _ceil_fraction(overlap_ratio, size * 2))
        ),
        "a",
    )

    combined_size = col("size_a") + col("size_b")
    min_overlap = col("needed")
    hamming_distance = sum(
        bit_count(col(f"bits{word}_a").bitwiseXOR(col(f"bits{word}_b")))
        for word in range(SIGNATURE_WORDS)
    )
    return materialise(
        lookup_join(
            smaller_set_prefixes,
            _suffix_columns(prefixes, "b"),
            "item",
            spread_by=["owner_a"],
        )
        .filter(struct("size_a", "owner_a") < struct("size_b", "owner_b"))
        .withColumns(
            {
                "sizes": combined_size,
                "needed": _ceil_fraction(overlap_ratio, combined_size),
            }
        )
        .filter(
            _is_in_prefix(least("left_a", "left_b"), min_overlap)
            & (combined_size - hamming_distance >= min_overlap * 2)
        )
        .groupBy("owner_a", "owner_b", "sizes", "needed")
        .count()
        .filter(col("count") > _extra_prefix_matches(min_overlap))
    )


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute ``ceil(fraction * count)`` using integer arithmetic."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))


def _extra_prefix_matches(min_overlap: Column) -> Column:
    return shiftright(greatest(min_overlap - SINGLE_MATCH_OVERLAP, lit(0)), 2)


def _is_in_prefix(remaining: Column, min_overlap: Column) -> Column:
    return remaining >= min_overlap - _extra_prefix_matches(min_overlap)


def _order_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Return shared items with their set's ``size``, signature and remaining count (``left``)."""
    bit = pmod(F.hash("item"), lit(64 * SIGNATURE_WORDS))
    signature = [
        bit_xor(
            coalesce_zero(when(floor(bit / 64) == word, single_bit_mask(bit)))
        ).alias(f"bits{word}")
        for word in range(SIGNATURE_WORDS)
    ]
    set_stats = members.groupBy("owner").agg(F.count("*").alias("size"), *signature)
    item_frequencies = members.groupBy("item").agg(F.count("*").alias("owners"))
    ordered_items = running_totals(
        materialise_if_large(
            lookup_join(members, item_frequencies.filter(col("owners") > 1), "item")
        ),
        ["owner"],
        [desc("owners"), desc("item")],
        running={"left": lit(1), "weight_left": col("weight")},
        overall={},
    ).drop("owners", "weight")
    return lookup_join(
        ordered_items,
        set_stats.filter(col("size") >= min_size),
        "owner",
        profile=members,
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *[name if name == "item" else f"{name}_{suffix}" for name in df.columns]
    )
