"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks, and ``pfair`` assigns each block a slot,
earliest deadline first. In every prefix of the mix, each source is less than one block away from
its target share.

Only keys are numbered, in a single range-partitioned sort, so no source has to fit in one task.
Sources are kept in a DataFrame, so there may be any number of them. Full rows are shuffled once to
join them to their slots, and once more if ordered output is required.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from gessolake.functions.columns import named, coalesce_zero
from gessolake.llm.corpus import constant_table, document_key, pack_row, unpack_row
from gessolake.llm.pfair import build_pfair_schedule
from gessolake.operators.skew import lookup_join
from gessolake.operators.windows import number_rows
from gessolake.workspace import materialise

# Decimal precision of weights relative to their sum, limited by what a double can represent.
WEIGHT_DIGITS = 15

# A mapping from source to weight, or a DataFrame with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame
SCHEDULE_COLUMNS = [
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
]


def schedule(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    slots: int | None = None,
    block_size: int = 1,
    seed: int = 0,
    order: Column | None = None,
) -> DataFrame:
    """Add scheduling columns that give each row's position in the mix.

    Every row gets its source's normalised ``weight``, its ``block``, and a ``selected`` flag that
    is true within the first ``slots``. Selected rows also get their block's ``release``,
    ``deadline`` and ``slot`` and their own ``position``; these are null for other rows. Documents
    are shuffled within their source by a hash of ``order``, which defaults to id and text.

    ``weights`` are relative, and exact to ``WEIGHT_DIGITS`` digits. By default the mix ends when
    the first source is exhausted, so that every prefix matches the target weights. Past that point
    an exhausted source's slots stay empty. Without ``weights``, each source contributes the number
    of blocks given by ``tempered_quota``.

    Null is treated as a regular source. Sources without a positive weight are not selected, and
    weights for unknown sources are ignored. Duplicate rows each get a position, null ids and texts
    of any length are supported, and deadline ties are broken by source name. Empty input gives
    empty output. Input columns with the same names as the added columns are overwritten.
    """
    return unpack_row(
        _build_schedule(docs, weights, slots, block_size, seed, order), SCHEDULE_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    slots: int | None = None,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``schedule`` in mix order, with only their original columns."""
    scheduled = _build_schedule(docs, weights, slots, block_size, seed, None)
    return unpack_row(scheduled.filter("selected").orderBy("position"), [])


def tempered_quota(blocks: Column, mean: float, power: float = 0.5) -> Column:
    """Return the number of blocks to take from a source, downsampling large sources.

    A source up to the ``mean`` size is used in full. One that is ``r`` times the mean contributes
    ``r ** power`` times the mean. Nothing is upsampled, and a tiny source does not shrink the mix.
    """
    return least(blocks, ceil(mean * (blocks / mean) ** power))


def _build_schedule(
    docs: DataFrame,
    weights: Weights | None,
    slots: int | None,
    block_size: int,
    seed: int,
    order: Column | None,
) -> DataFrame:
    if block_size < 1 or (slots or 0) < 0:
        raise ValueError(
            "blocks need a positive size, and the number of slots can't be negative"
        )
    # Materialise the rows so that their generated ids are stable across task retries.
    rows = materialise(
        docs.select(
            pack_row(docs),
            monotonically_increasing_id().alias("row_id"),
            named("source").cast("string").alias("source"),
            xxhash64(lit(seed), document_key() if order is None else order).alias(
                "lot"
            ),
        )
    )
    numbered = number_rows(rows.drop("row"), [], ["source", "lot"])
    # Identify each source by its first row number, which preserves the ordering by name.
    n_blocks = call_function("div", count("*") + block_size - 1, lit(block_size))
    source_sizes = numbered.groupBy("source").agg(
        F.min("row_no").alias("source_no"), n_blocks.alias("blocks")
    )
    sources = materialise(_with_integer_weights(materialise(source_sizes), weights))
    total = sources.agg(F.sum("part")).first()[0] or 1
    block_slots = _allocate_slots(
        sources, total, total if slots is None and weights is None else slots
    )

    index = col("row_no") - col("source_no")
    slot = col("slot")
    position = slot * block_size + index % block_size
    shares = sources.select(
        "source", "source_no", (col("part") / total).alias("weight")
    )
    row_positions = (
        lookup_join(numbered, shares, "source", nulls_match=True, profile=rows)
        .withColumn("block", call_function("div", index, lit(block_size)))
        .join(block_slots.hint("merge"), ["source_no", "block"], "left")
        .withColumns({"position": position, "selected": slot.isNotNull()})
    )
    return rows.select("row_id", "row").join(row_positions, "row_id")


def _with_integer_weights(
    source_sizes: DataFrame, weights: Weights | None
) -> DataFrame:
    """Add each source's weight as an integer ``part``, keeping positive weights positive."""
    if weights is None:
        n_blocks, n_sources = source_sizes.agg(F.sum("blocks"), count("*")).first()
        mean = n_blocks / n_sources if n_sources else 1
        return source_sizes.withColumn("part", tempered_quota(col("blocks"), mean))
    if not isinstance(weights, DataFrame):
        records = [
            {"source": name, "weight": float(weight)}
            for name, weight in weights.items()
        ]
        weights = constant_table(
            source_sizes.sparkSession, records, "source: string, weight: double"
        )
    weight = col("weight")
    if not weights.filter((weight < 0) | (weight >= math.inf)).isEmpty():
        raise ValueError("weights must be finite and not negative")
    source_weights = weights.groupBy("source").agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    weighted = lookup_join(
        source_sizes, materialise(source_weights), "source", "left", nulls_match=True
    )
    magnitude = 10.0 ** math.ceil(
        math.log10(weighted.agg(F.sum(weight)).first()[0] or 1)
    )
    int_weight = greatest(
        F.round(weight / magnitude * 10**WEIGHT_DIGITS).cast("long"), lit(1)
    )
    return weighted.withColumn(
        "part", coalesce_zero(when(weight > 0, int_weight))
    ).drop("weight")


def _allocate_slots(
    sources: DataFrame, total_weight: int, slots: int | None
) -> DataFrame:
    """Schedule the first ``slots`` slots or, if None, all slots until a source is exhausted."""
    exhaustion_bound = (col("blocks") + 1) / col("part") * total_weight + 1
    earliest, latest = (
        sources.filter("part > 0")
        .agg(F.min(exhaustion_bound), F.max(exhaustion_bound))
        .first()
    )
    if slots is not None:
        return build_pfair_schedule(
            sources, total_weight, min(slots, math.ceil(latest or 0))
        )
    block_slots = build_pfair_schedule(sources, total_weight, math.ceil(earliest or 0))
    exhausted = block_slots.join(
        sources.selectExpr("source_no", "blocks AS block"), ["source_no", "block"]
    )
    return block_slots.filter(
        col("slot") < (exhausted.agg(F.min("slot")).first()[0] or 0)
    )
