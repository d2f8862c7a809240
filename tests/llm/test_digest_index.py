import re

import pytest
from pyspark.sql.functions import lit

from gessolake.definitions import get_sql_definition
from gessolake.llm.digest_index import DigestIndex, drop_exact_copies, text_digest
from gessolake.llm.queries import exact_copies
from tests.llm.samples import save, sha256, texts
from tests.plan_rules import plan_text, assert_scalable
from tests.support import assert_same_table, to_multiset, frame, rows, run_sql


def admission_results(index, docs):
    return rows(index.admit(docs).drop("digest"))


def test_exact_copies_matches_sql_definition(spark, sample_dataset):
    expected = run_sql(sample_dataset, get_sql_definition(exact_copies))
    assert_same_table(
        assert_scalable(exact_copies(spark, sample_dataset)).toArrow(), expected
    )


def test_handles_edge_case_rows(any_scale, tmp_path):
    long_text = "Ab" * 1_000_000
    records = [
        (1, "École AB"),
        (2, "École ab"),
        (3, "école ab"),
        (4, None),
        (5, ""),
        (None, ""),
    ]
    records += [
        (6, "x"),
        (6, "x"),
        (6, "y"),
        (None, "z"),
        (7, long_text),
        (8, long_text + "!"),
    ]
    dataset = save(tmp_path, "documents", "doc_id long, text string", records)
    expected = [
        (1, 2, 2, False, "École ab"),
        (2, 2, 2, True, "École ab"),
        (3, 3, 1, True, "école ab"),
        (4, 5, 3, False, ""),
        (5, 5, 3, True, ""),
        (None, 5, 3, False, ""),
        (6, 6, 2, True, "x"),
        (6, 6, 1, True, "y"),
        (None, None, 1, True, "z"),
        (7, 7, 1, True, long_text.lower()),
        (8, 8, 1, True, long_text.lower() + "!"),
    ]
    assert rows(exact_copies(any_scale, dataset)) == to_multiset(
        (*r[:4], sha256(r[4])) for r in expected
    )


def test_deduplicates_batches_against_persisted_index_idempotently(spark, target):
    index = DigestIndex(spark, target, buckets=3)
    assert admission_results(index, texts(spark, [(1, "a"), (2, "b")])) == to_multiset(
        [(1, 1, 1, True), (2, 2, 1, True)]
    )
    index.close()

    reopened = DigestIndex(spark, target, buckets=99)
    batch_df = texts(spark, [(7, "A"), (8, "c"), (9, "c")])
    expected = to_multiset([(7, 1, 1, False), (8, 9, 2, False), (9, 9, 2, True)])
    assert (
        admission_results(reopened, batch_df)
        == expected
        == admission_results(reopened, batch_df)
    )
    assert admission_results(reopened, texts(spark, [])) == to_multiset([])
    assert reopened.buckets == 3 and reopened.entries().count() == 3


def test_anti_join_does_not_shuffle_bucketed_index(spark, target):
    index = DigestIndex(spark, target, buckets=3)
    index.admit(texts(spark, [(1, "a")]))
    batch_df = texts(spark, [(2, "b")]).groupBy(text_digest().alias("digest")).count()
    plan = plan_text(index.unknown(batch_df))
    assert re.search("SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert "Exchange" not in "".join(
        line for line in plan.splitlines() if " : " not in line
    )


def test_deduplication_keeps_one_full_row_per_text(any_scale):
    schema = "doc_id long, text string, _key int, digest int"
    records = [
        (1, "a", 1, 1),
        (2, "A", 2, 2),
        (2, "A", 3, 3),
        (None, "b", 4, None),
        (3, None, 5, 5),
    ]
    docs = frame(any_scale, schema, records).withColumn("odd.name", lit(0))
    deduplicated_df = drop_exact_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == to_multiset((*records[i], 0) for i in (1, 3, 4))


def test_copy_to_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), 2)
    copy_path = tmp_path / "larger"
    for start_id in (0, 100):
        index.admit(
            texts(spark, [(n, f"text {n}") for n in range(start_id, start_id + 100)])
        )
    for _ in range(2):
        index.copy_to(str(copy_path), 5)
    assert len(list(copy_path.glob("buckets-5/*_*.parquet"))) == 5
    with pytest.raises(ValueError, match="own folder"):
        index.copy_to(str(tmp_path / "index"))

    copied_index = DigestIndex(spark, str(copy_path))
    assert sorted(copied_index.entries().collect()) == sorted(index.entries().collect())
    result_df = copied_index.admit(texts(spark, [(500, "TEXT 7"), (501, "new")]))
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {500: 7, 501: 501}
