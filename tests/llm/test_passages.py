import random

import pytest
from pyspark.sql.functions import lit

from gessolake.definitions import get_sql_definition
from gessolake.llm.passages import remove_repeated_passages
from gessolake.llm.queries import repeated_passages
from tests.llm.samples import generate_text, texts, words
from tests.plan_rules import plan_text
from tests.support import assert_same_table, to_multiset, rows, run_sql


def brute_force(records, window):
    seen = set()
    for doc_id, text in sorted(records):
        tokens, removed = text.split(), set()
        for start in range(len(tokens) - window + 1):
            passage = tuple(tokens[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        deduplicated = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        yield doc_id, len(tokens), len(removed), list(zip(starts, ends)), deduplicated


@pytest.mark.parametrize("window", [1, 2, 7, 20])
def test_removed_spans_match_brute_force(spark, window):
    rng = random.Random(window)
    pool = words(0, 400)
    records = []
    for doc_id in rng.sample(range(-500, 500), 150):
        tokens = []
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(pool))
            tokens += words(rng.random(), rng.randint(0, 15))
            tokens += pool[start : start + window + rng.randint(-2, 12)] * rng.choice(
                [1, 1, 2]
            )
        records.append((doc_id, rng.choice([" ", "\n\t "]).join(tokens)))
    actual = remove_repeated_passages(texts(spark, records), window, chunk_bytes=2_000)
    assert sorted(map(tuple, actual.collect())) == list(brute_force(records, window))


def test_detects_single_window_duplicate_at_every_offset(spark):
    records = []
    for offset in range(12):
        for length in (19, 20):
            passage = [f"w{offset}.{length}.{n}" for n in range(length)]
            for prefix_len in (offset, 3):
                padding = [f"own{len(records)}"]
                records.append(
                    (len(records), " ".join(padding * prefix_len + passage + padding))
                )
    actual = remove_repeated_passages(texts(spark, records)).orderBy("doc_id").collect()
    assert [row.n_removed for row in actual] == [0, 0, 0, 20] * 12


def test_handles_edge_case_rows(any_scale):
    shared = generate_text(1, 30)
    long_text = generate_text(2, 200_000)
    records = [
        (None, shared),
        (1, None),
        (2, " \x0b"),
        (3, "a b\x1cc"),
        (4, f"{long_text} {shared}"),
    ]
    records += [(5, "la " * 50)] + [(6, generate_text(3, 20))] * 40
    docs = texts(any_scale, records).withColumns({"chunk": lit("x"), "lot": lit("y")})
    expected = [
        (None, 30, 0, shared),
        (1, 0, 0, ""),
        (2, 0, 0, ""),
        (3, 1, 0, "a b\x1cc"),
    ]
    expected += [
        (4, 200_030, 30, long_text),
        (5, 50, 49, "la"),
        (6, 20, 0, generate_text(3, 20)),
    ]
    assert rows(remove_repeated_passages(docs).drop("removed")) == to_multiset(
        expected + [(6, 20, 20, "")] * 39
    )
    assert remove_repeated_passages(texts(any_scale, [])).collect() == []


def test_report_matches_sql_definition_and_shuffles_texts_once(spark, tiny_dataset):
    report = repeated_passages(spark, tiny_dataset)
    assert_same_table(
        report.toArrow(), run_sql(tiny_dataset, get_sql_definition(repeated_passages))
    )
    assert plan_text(report).partition("Initial Plan")[0].count("FileScan") == 1
