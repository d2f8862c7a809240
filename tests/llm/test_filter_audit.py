import random
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql.functions import col, lit

from gessolake.definitions import get_sql_definition
from gessolake.llm.filter_audit import (
    audit_edges,
    audit_orders,
    lattice_edges,
    with_duplicate_flag,
)
from gessolake.llm.queries import filter_interactions
from tests.llm.samples import DOCUMENT_SCHEMA, generate_text, save
from tests.plan_rules import assert_scalable
from tests.support import assert_same_table, to_multiset, frame, rows, run_sql


def test_edge_order_count_is_product_of_prefix_and_suffix_permutations():
    edges = lattice_edges("abcdef")
    assert len(edges) == 6 * 2**5
    for edge in edges:
        num_applied = edge["state"].bit_count()
        assert edge["n_orders"] == factorial(num_applied) * factorial(5 - num_applied)


def test_audit_matches_sequential_filtering_for_every_order(spark):
    rng = random.Random(1)
    names = ["state", "bit", "failed", "kept"]
    flags = [True, False, False, None]
    records = [
        (rng.choice(["x", "", None]), *rng.choices(flags, k=5)) for _ in range(200)
    ]
    schema = ", ".join(
        ["part string", *[f"{name} boolean" for name in [*names, "marks"]]]
    )
    expected, totals = [], {}
    for group in ("x", ""):
        docs = [
            dict(zip([*names, "marks"], r[1:]))
            for r in records
            if (r[0] or "") == group
        ]
        for order in permutations(names):
            passed = docs
            for step, name in enumerate(order, 1):
                dropped, passed = [d for d in passed if d[name]], [
                    d for d in passed if not d[name]
                ]
                failures = [
                    [other for other in names if d[other]] for d in docs if d[name]
                ]
                counts = (
                    len(passed),
                    len(dropped),
                    len(failures) - len(dropped),
                    failures.count([name]),
                )
                marked_dropped = sum(bool(d["marks"]) for d in dropped)
                expected.append(
                    (group, ">".join(order), step, *counts, marked_dropped, name)
                )
                totals[group, name] = totals.get((group, name), 0) + len(dropped)
    result_df = audit_orders(
        frame(spark, schema, records),
        {name: col(name) for name in names},
        part=col("part"),
        losses={"lost": col("marks")},
        separator=">",
    )
    assert rows(result_df) == to_multiset(
        (*row[:-1], totals[row[0], row[-1]], row[-1]) for row in expected
    )


def test_shapley_values_cover_all_orders_without_enumerating_them(spark):
    filters = {f"f{n}": col("id") % n == 0 for n in range(2, 12)}
    steps = audit_orders(spark.range(1000), filters, orders=[list(filters)]).collect()
    failures_by_row = [
        [n for n in range(2, 12) if row_id % n == 0] for row_id in range(1000)
    ]
    assert {row.filter: row.shapley for row in steps} == {
        f"f{n}": sum(
            factorial(10) // len(failed) for failed in failures_by_row if n in failed
        )
        for n in range(2, 12)
    }


def test_rejects_unknown_and_missing_filters(spark):
    with pytest.raises(ValueError, match="unknown"):
        audit_orders(spark.range(1), {"a": lit(True)}, orders=["ab"])
    with pytest.raises(ValueError, match="at least one"):
        audit_edges(spark.range(1), {})


def test_flags_only_ids_above_group_minimum_as_duplicates(any_scale):
    records = [
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (None, "a"),
        (1, "b"),
        (4, None),
        (5, None),
    ]
    docs = frame(any_scale, "doc_id long, _first string", records)
    assert rows(with_duplicate_flag(docs, "_first", "copy")) == to_multiset(
        (*r, r[0] == 3) for r in records
    )


def test_filter_interactions_matches_sql_definition(spark, tiny_dataset):
    expected = run_sql(tiny_dataset, get_sql_definition(filter_interactions))
    assert_same_table(
        assert_scalable(filter_interactions(spark, tiny_dataset)).toArrow(), expected
    )


@pytest.mark.parametrize("count", [0, 12])
def test_filter_interactions_handles_edge_cases_and_thresholds(
    large_scale, tmp_path, count
):
    def make_text(num_distinct, num_words):
        return "\x0b".join(f"w{n % num_distinct}" for n in range(num_words))

    doc_texts = [
        None,
        "",
        make_text(99, 99),
        make_text(80, 100),
        make_text(79, 100),
        "A😀😀😀😀😀😀😀😀😀",
    ]
    doc_texts += ["Aéééééééé", "a|b", "a|b", "a b", generate_text(1, 100_000), "a|b"]
    docs = [
        (min(n, 10), text, ["en", None, ""][n % 3], None)
        for n, text in enumerate(doc_texts)
    ]
    labels = [
        (0, 1, 1),
        (0, 1, 0),
        (3, None, 1),
        (8, 1, None),
        (None, 1, 1),
        (99, 1, 1),
    ]
    save(tmp_path, "documents", DOCUMENT_SCHEMA, docs[:count])
    dataset = save(
        tmp_path, "labels", "doc_id long, quality int, toxic int", labels[:count]
    )
    expected = run_sql(dataset, get_sql_definition(filter_interactions))
    assert_same_table(filter_interactions(large_scale, dataset).toArrow(), expected)
    assert len(expected) == (1200 if count else 0)
