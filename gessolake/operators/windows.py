"""Ordered window functions for groups that may be far too large for one task.

A standard window sorts each group in a single task, so it is used only for non-hot keys. The rows
of hot keys, or all rows if there is no key, are range-partitioned into consecutive blocks. Each
block is processed independently, and a summary with one row per key and block carries state across
block boundaries. Each key's rows are contiguous, so the summary has at most as many rows as blocks
plus hot keys, regardless of data size, and is safe to broadcast.

``profile`` has the same meaning as in ``skew.lookup_join``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from gessolake.operators.skew import hot_key_condition
from gessolake.workspace import checkpoint, partitions_for, materialise_if_large

# Spark numbers output files with five digits. Beyond that, file name order would not be row order.
MAX_BLOCKS = 100_000

Order = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

_BLOCK_KEYS = ["_group", "_block"]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str = "row_no",
    *,
    total: str | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Number each key's rows from 1 by ``order_by``; ``total`` names a per-key row count column.

    Tied rows get consecutive numbers. Without keys, the result is also sorted.
    """

    def apply_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        new_columns = {output_col: row_number().over(window).cast("long")}
        if total:
            new_columns[total] = count("*").over(_unbounded_frame(window))
        return rows.withColumns(new_columns)

    def apply_blockwise(rows: DataFrame) -> DataFrame:
        blocks = _sort_into_blocks(rows, keys, order_by)
        block_sizes = blocks.groupBy(*_BLOCK_KEYS).agg(
            count("*").alias("_rows"), F.min("_place").alias("_first")
        )
        offset = F.sum("_rows").over(_cumulative_frame(_across_blocks())) - col("_rows")
        summary = block_sizes.select(
            *_BLOCK_KEYS,
            (offset + 1 - col("_first")).alias(output_col),
            *(
                [F.sum("_rows").over(_unbounded_frame(_across_blocks())).alias(total)]
                if total
                else []
            ),
        )
        return _join_block_summary(blocks, summary).withColumn(
            output_col, col(output_col) + col("_place")
        )

    return _apply_by_skew(df, keys, apply_window, apply_blockwise, profile)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    running: Mapping[str, Column],
    overall: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add per-key cumulative sums (current row included) and aggregates over all of a key's rows.

    ``running`` maps new column names to non-null amounts. ``overall`` maps new column names to
    ``F.sum``, ``F.min`` or ``F.max`` and its argument. ``order_by`` must be unique within a key.
    """

    def apply_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {
                name: F.sum(amount).over(_cumulative_frame(window))
                for name, amount in running.items()
            }
            | {
                name: agg_fn(value).over(_unbounded_frame(window))
                for name, (agg_fn, value) in overall.items()
            }
        )

    def apply_blockwise(rows: DataFrame) -> DataFrame:
        blocks = _sort_into_blocks(rows, keys, order_by)
        summary_window = _across_blocks()
        subtotals = blocks.groupBy(*_BLOCK_KEYS).agg(
            *[F.sum(amount).alias(name) for name, amount in running.items()],
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in overall.items()],
        )
        offsets = [
            (F.sum(name).over(_cumulative_frame(summary_window)) - col(name)).alias(
                name
            )
            for name in running
        ]
        summary = subtotals.select(
            *_BLOCK_KEYS,
            *offsets,
            *[
                agg_fn(name).over(_unbounded_frame(summary_window)).alias(name)
                for name, (agg_fn, _) in overall.items()
            ],
        )
        block_window = _cumulative_frame(_within_block())
        return _join_block_summary(blocks, summary).withColumns(
            {
                name: col(name) + F.sum(amount).over(block_window)
                for name, amount in running.items()
            }
        )

    return _apply_by_skew(df, keys, apply_window, apply_blockwise, None)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Sequence[str],
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add the per-key lag and lead of ``columns`` as nullable structs ``previous`` and ``next``."""
    values = struct(*columns)

    def apply_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {"previous": lag(values).over(window), "next": lead(values).over(window)}
        )

    def apply_blockwise(rows: DataFrame) -> DataFrame:
        blocks = _sort_into_blocks(rows, keys, order_by)
        boundary_values = blocks.groupBy(*_BLOCK_KEYS).agg(
            min_by(values, "_place").alias("_first"),
            max_by(values, "_place").alias("_last"),
        )
        summary = boundary_values.select(
            *_BLOCK_KEYS,
            lag("_last").over(_across_blocks()).alias("previous"),
            lead("_first").over(_across_blocks()).alias("next"),
        )
        return _join_block_summary(blocks, summary).withColumns(
            {
                "previous": coalesce(lag(values).over(_within_block()), "previous"),
                "next": coalesce(lead(values).over(_within_block()), "next"),
            }
        )

    return _apply_by_skew(df, keys, apply_window, apply_blockwise, profile)


def _apply_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    apply_window: Transform,
    apply_blockwise: Transform,
    profile: DataFrame | None,
) -> DataFrame:
    """Process hot keys with ``apply_blockwise`` and all other keys with ``apply_window``."""
    if not keys:
        return apply_blockwise(df).drop(*_BLOCK_KEYS, "_place")
    is_hot = hot_key_condition(df if profile is None else profile, keys)
    if is_hot is None:
        return apply_window(df)
    if profile is not None:
        df = materialise_if_large(df)
    hot_df = apply_blockwise(df.filter(is_hot)).drop(*_BLOCK_KEYS, "_place")
    return apply_window(df.filter(~is_hot)).unionByName(hot_df)


def _sort_into_blocks(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition into sorted blocks and assign consecutive row ids within each block.

    The input partition id breaks ties, so even identical rows spread over many blocks. Range
    boundaries are sampled, so the checkpoint ensures all downstream reads see the same ones.
    """
    num_blocks = min(partitions_for(df), MAX_BLOCKS)
    return checkpoint(
        df.withColumn("_block", spark_partition_id())
        .repartitionByRange(num_blocks, *keys, *order_by, "_block")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_block": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )


def _join_block_summary(blocks: DataFrame, summary: DataFrame) -> DataFrame:
    return blocks.join(broadcast(summary), _BLOCK_KEYS)


def _across_blocks():
    return Window.partitionBy("_group").orderBy("_block")


def _within_block():
    return Window.partitionBy(*_BLOCK_KEYS).orderBy("_place")


def _cumulative_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
