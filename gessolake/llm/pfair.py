"""Proportionate-fair (Pfair) scheduling (Baruah et al., 1996), computed in parallel in the JVM.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before
slot ``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline. No
deadline is missed and no slot is idle, so after any ``t`` slots each source is less than one
block away from ``w * t``.

The same schedule is computed without iterating over slots, using a binary tree over time (Dekel and
Sahni, 1983). Each tree level takes one ranking by deadline within every node:

1. The up-sweep finds which blocks released in a node would be ``served`` in it if there were no
   backlog. The overflow from its left half competes with the blocks served by its right half.
2. The down-sweep distributes the blocks a node actually serves. Backlogged blocks compete for its
   left half with those that half would serve on its own, and the rest go to the right half.

The low levels run within frames, with one shuffle per sweep. Only blocks whose window crosses a
frame boundary enter the high levels, where one placeholder row per frame represents the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from gessolake.operators.windows import running_totals
from gessolake.session import shuffle_partitions
from gessolake.workspace import materialise

# A frame has 2**FRAME_BITS slots. This affects performance only, never the resulting schedule.
FRAME_BITS = 10

# The high levels are processed as a single frame if they have at most this many rows.
MAX_FRAME_ROWS = 1 << 14

BLOCK_COLUMNS = ["source_no", "block", "release", "deadline"]

# Placeholder rows have a null deadline, so they sort first.
PRIORITY_ORDER = ["deadline", "source_no", "release"]


def build_pfair_schedule(
    sources: DataFrame, total: int, slots: int, *, frame_bits: int = FRAME_BITS
) -> DataFrame:
    """Return the first ``slots`` slots with ``source_no``, ``block``, ``release`` and ``deadline``.

    ``sources`` can be any size and has one row per source, with weight ``part / total``. Deadline
    ties are broken by lowest ``source_no``. Sources without a positive ``part`` get no slots.
    """
    levels = range(max(slots - 1, 0).bit_length())
    low_levels = levels[:frame_bits]
    high_levels = levels[frame_bits:]
    tasks = min((slots >> frame_bits) + 2, shuffle_partitions(sources.sparkSession))

    def partition_by_frame(blocks: DataFrame, time_col: str, bits: int) -> DataFrame:
        return blocks.withColumn("frame", shiftright(time_col, bits)).repartition(
            tasks, "frame"
        )

    blocks = _generate_released_blocks(
        sources, total, slots, 1 << frame_bits, tasks
    ).withColumn("load", _long(1))
    blocks = _rank_by_priority(
        partition_by_frame(blocks, "release", len(low_levels)),
        "release",
        "true",
        in_frame=True,
    )
    blocks = blocks.selectExpr("* EXCEPT (place)", "bigint(place = 1) AS served")
    for level in low_levels:
        blocks = _sweep_up(blocks, level, in_frame=True)
    blocks = materialise(blocks)

    frame_start = shiftleft("frame", len(low_levels))
    is_contained = col("deadline") <= frame_start + (1 << len(low_levels))
    placeholders = (
        blocks.filter(is_contained).groupBy("frame").agg(count("*").alias("load"))
    )
    placeholders = placeholders.withColumns(
        {"release": frame_start, "served": _long(1 << len(low_levels))}
    )
    crossing = blocks.filter(~is_contained).unionByName(
        placeholders, allowMissingColumns=True
    )
    fits_one_frame = (
        blocks.filter(~is_contained).count() + (1 << len(high_levels)) <= MAX_FRAME_ROWS
    )
    crossing = (
        partition_by_frame(crossing, "release", len(levels))
        if fits_one_frame
        else crossing
    )
    for level in high_levels:
        crossing = _sweep_up(crossing, level, in_frame=fits_one_frame)
    crossing = crossing.filter(_is_served(len(levels))).withColumn("slot", _long(0))
    for level in reversed(high_levels):
        crossing = _sweep_down(crossing, level, in_frame=fits_one_frame)

    contained = blocks.filter(is_contained).withColumn("slot", frame_start)
    blocks = partition_by_frame(
        contained.unionByName(crossing.dropna(subset="deadline")),
        "slot",
        len(low_levels),
    )
    for level in reversed(low_levels):
        blocks = _sweep_down(blocks, level, in_frame=True)
    return materialise(
        blocks.filter(col("slot") < slots).select(*BLOCK_COLUMNS, "slot")
    )


def _generate_released_blocks(
    sources: DataFrame, total: int, slots: int, chunk_size: int, tasks: int
) -> DataFrame:
    """Generate all blocks released before ``slots``, chunking large sources across tasks."""
    part, block = col("part"), col("block")
    last_block = (
        _multiply_divide(lit(slots), part, max(total, 1), total - 1) - 1
    ).alias("last")
    return (
        sources.filter(part > 0)
        .select("source_no", "part", last_block)
        .filter(col("last") >= 0)
        .withColumn("first", explode(sequence(_long(0), "last", _long(chunk_size))))
        .repartition(tasks, "source_no", "first")
        .withColumn("last", least("last", col("first") + chunk_size - 1))
        .withColumn("block", explode(sequence("first", "last")))
        .withColumn("release", _multiply_divide(block, total, part))
        .withColumn("deadline", _multiply_divide(block + 1, total, part, part - 1))
        .select(*BLOCK_COLUMNS)
    )


def _sweep_up(blocks: DataFrame, level: int, *, in_frame: bool) -> DataFrame:
    """Set each block's ``served`` bit for the parent node, given the bit for ``level``."""
    is_candidate = f"getbit(served, {level}) = getbit(release, {level})"
    served_in_parent = f"if({is_candidate}, place <= {1 << level}, {_is_served(level)})"
    return _rank_by_priority(
        blocks, f"release >> {level + 1}", is_candidate, in_frame=in_frame
    ).selectExpr(
        "* EXCEPT (served, place)",
        f"served + if({served_in_parent}, {2 << level}, 0) AS served",
    )


def _sweep_down(blocks: DataFrame, level: int, *, in_frame: bool) -> DataFrame:
    """Assign each block to a child node on ``level`` and set ``slot`` to that node's start."""
    capacity = 1 << level
    is_candidate = (
        f"(release < slot OR release < slot + {capacity} AND {_is_served(level)})"
    )
    return _rank_by_priority(
        blocks, "slot", is_candidate, in_frame=in_frame
    ).selectExpr(
        "* EXCEPT (slot, place)",
        f"slot + if({is_candidate} AND place <= {capacity}, 0, {capacity}) AS slot",
    )


def _rank_by_priority(
    blocks: DataFrame, node: str, is_candidate: str, *, in_frame: bool
) -> DataFrame:
    """Add ``place``, the running total of candidate rows' ``load`` per node in priority order."""
    load_expr = f"if({is_candidate}, load, 0)"
    if in_frame:
        order = ", ".join(PRIORITY_ORDER)
        window = f"PARTITION BY frame, {node} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
        return blocks.selectExpr("*", f"sum({load_expr}) OVER ({window}) AS place")
    nodes = materialise(blocks.withColumn("node", expr(node)))
    return running_totals(
        nodes, ["node"], PRIORITY_ORDER, {"place": expr(load_expr)}, {}
    ).drop("node")


def _is_served(level: int) -> str:
    return f"getbit(served, {level}) = 1"


def _long(value: int) -> Column:
    return lit(value).cast("long")


def _multiply_divide(
    value: Column, factor: Column | int, divisor: Column | int, offset: Column | int = 0
) -> Column:
    """Compute ``(value * factor + offset) // divisor`` exactly, even for products over 64 bits."""
    return call_function(
        "div", value.cast("decimal(19)") * factor + offset, lit(divisor)
    )
