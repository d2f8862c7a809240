"""Audit document filter overlap across all orderings by counting paths in the subset lattice.

What a filter removes depends only on the set of filters that ran before it. Those sets are the
states of a lattice, an edge applies one more filter, and an ordering is a path from the empty state
to the full one. Documents are therefore counted once, grouped by the filters they fail, and each
edge sums those counts. An ordering's per-step results are looked up from its edges. A filter's
Shapley total weights each of its edges by the number of orderings that use it: the paths into its
source state times the paths out of its target state.

The documents need only one scan and one small aggregation. The size of everything else depends only
on the number of filters and parts.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from gessolake.functions.columns import coalesce_zero, unique_column_name
from gessolake.llm.corpus import typed_literal, constant_table
from gessolake.operators.skew import lookup_join
from gessolake.workspace import materialise

COUNT_COLUMNS = ["kept", "removed", "redundant", "unique_fails"]


def audit_orders(
    docs: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return the ``audit_edges`` counts for each ``part``, ``filter_order`` and ``step``.

    ``orders`` are sequences of distinct filter names, by default all permutations. With many
    filters, pass only a few; ``shapley`` still covers all orderings. ``filter_order`` joins the
    names with ``separator``, and ``filter`` is the filter applied at that step.
    """
    steps = []
    for order in permutations(filters) if orders is None else orders:
        if len(set(order) & set(filters)) != len(order):
            raise ValueError(f"{order} repeats a filter or names an unknown one")
        state = 0
        for step, name in enumerate(order, 1):
            label = separator.join(order)
            steps.append(
                {"filter_order": label, "step": step, "state": state, "filter": name}
            )
            state |= 1 << list(filters).index(name)
    schema = "filter_order: string, step: int, state: int, filter: string"
    # Broadcast the steps table: it has one row per step of each ordering, regardless of corpus size.
    steps_df = broadcast(constant_table(docs.sparkSession, steps, schema))
    edges = audit_edges(docs, filters, part=part, losses=losses)
    return edges.join(steps_df, ["state", "filter"]).select(
        "part",
        "filter_order",
        "step",
        *COUNT_COLUMNS,
        *(losses or {}),
        "shapley",
        "filter",
    )


def audit_edges(
    docs: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the effect of each ``filter`` per ``part`` after the filters in the ``state`` bitmask.

    ``filters`` maps names to the conditions under which a document fails. The counts are ``kept``
    (remaining after this step), ``removed`` (dropped at this step), ``redundant`` (failing this
    filter but already removed) and ``unique_fails`` (failing only this filter). Each entry in
    ``losses`` counts the documents removed at this step that match its condition. ``n_orders`` is
    the number of orderings that use the edge, and ``shapley`` is the filter's total removals over
    all orderings: its Shapley value times the number of orderings.

    A null condition is treated as false, and a null part as an empty string. Duplicate rows are
    counted individually, and unreferenced columns are ignored. Every part gets a row for every
    edge, including zero counts. Empty input returns no rows.
    """
    if not filters:
        raise ValueError("an audit needs at least one filter")
    losses = losses or {}
    fail_mask = sum(
        when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())
    )
    part = lit("") if part is None else coalesce(part.cast("string"), lit(""))
    flags = array(lit(True), *losses.values())
    count_exprs = [count_if(col("marks")[i]) for i in range(1 + len(losses))]
    mask_counts = (
        docs.select(part.alias("part"), fail_mask.alias("failed"), flags.alias("marks"))
        .groupBy("part", "failed")
        .agg(array(*count_exprs).alias("tallies"))
    )

    def sum_where(condition: Column, count_index: int = 0) -> Column:
        return coalesce_zero(F.sum(when(condition, col("tallies")[count_index])))

    passed_prior = col("failed").bitwiseAND(col("state")) == 0
    fails = col("failed").bitwiseAND(col("bit")) != 0
    edge_type = "struct<state: int, filter: string, bit: int, n_orders: bigint>"
    edges = (
        mask_counts.select(
            "*",
            inline(typed_literal(lattice_edges(list(filters)), f"array<{edge_type}>")),
        )
        .groupBy("part", "state", "filter", "n_orders")
        .agg(
            sum_where(passed_prior & ~fails).alias("kept"),
            sum_where(passed_prior & fails).alias("removed"),
            sum_where(~passed_prior & fails).alias("redundant"),
            sum_where(col("failed") == col("bit")).alias("unique_fails"),
            *[
                sum_where(passed_prior & fails, i).alias(name)
                for i, name in enumerate(losses, 1)
            ],
        )
    )
    weighted_sum = F.sum(col("n_orders") * col("removed"))
    return edges.withColumn(
        "shapley", weighted_sum.over(Window.partitionBy("part", "filter"))
    )


def lattice_edges(names: Sequence[str]) -> list[dict]:
    """Return an edge per ``state`` and unapplied ``filter``, with its ``bit`` and ``n_orders``."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    full_mask = (1 << len(names)) - 1
    edges = [
        (state, name)
        for state in range(full_mask)
        for name in names
        if not state & bits[name]
    ]
    paths_to = [1] + [0] * full_mask
    paths_from = [0] * full_mask + [1]
    for state, name in edges:
        paths_to[state | bits[name]] += paths_to[state]
    for state, name in reversed(edges):
        paths_from[state] += paths_from[state | bits[name]]
    return [
        {
            "state": state,
            "filter": name,
            "bit": bits[name],
            "n_orders": paths_to[state] * paths_from[state | bits[name]],
        }
        for state, name in edges
    ]


def with_duplicate_flag(docs: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true if a row with a smaller ``doc_id`` has the same ``key_col``.

    This lets deduplication be audited as a filter. ``docs`` is scanned more than once, so pass
    materialised rows with a digest as the key. Rows with a null id or null key are never flagged.
    """
    min_id_col = unique_column_name("_first", docs.columns)
    groups = (
        docs.groupBy(key_col)
        .agg(F.min("doc_id"), count("*"))
        .toDF(key_col, min_id_col, "_n")
    )
    originals = materialise(groups.filter(col("_n") > 1).drop("_n"))
    is_duplicate = (col("doc_id") > col(min_id_col)).eqNullSafe(True)
    return (
        lookup_join(docs, originals, key_col, "left")
        .withColumn(flag_col, is_duplicate)
        .drop(min_id_col)
    )
