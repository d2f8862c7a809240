from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gessolake.workspace import materialise
from tests.llm.samples import DOCUMENT_SCHEMA, apply_random_edits, generate_text, save
from tests.support import frame

pytestmark = pytest.mark.usefixtures("python_tasks")

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 150), "en", "web" if n < 27 else f"books{n % 2}")
    for n in range(36)
]


def test_each_stage_consumes_previous_stage_output(spark):
    dirty_records = [
        (100, "#### 1234", "en", "web"),
        (101, CLEAN_DOCUMENTS[0][1].upper(), "en", "web"),
        (102, apply_random_edits(CLEAN_DOCUMENTS[1][1], 1, 1), None, "web"),
    ]
    docs, ids_by_stage = (
        frame(spark, DOCUMENT_SCHEMA, CLEAN_DOCUMENTS + dirty_records),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialise(stage(spark, docs, "unused"))
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    clean_ids = set(range(1, 36))
    assert ids_by_stage[:3] == [
        clean_ids | {0, 101, 102},
        clean_ids | {101, 102},
        clean_ids | {101},
    ]
    assert ids_by_stage[4] == ids_by_stage[3] < ids_by_stage[2]
    tokenised = docs.collect()
    assert Counter(row.source for row in tokenised) == {
        "web": 18,
        "books0": 4,
        "books1": 5,
    }
    for row in tokenised:
        assert row.decoded.strip() == CLEAN_DOCUMENTS[row.doc_id % 101][1]
        assert row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize(
    ("stage", "staying"), list(zip(dict(corpus_pipeline.STAGES), [3, 3, 3, 5, 5]))
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, stage, staying):
    records = [
        (None,) * 4,
        (1, "", "en", None),
        (2, generate_text(1, 100_000), "en", "a"),
    ]
    extra_cols = {
        name: lit(name)
        for name in ("row", "key", "_key", "_salt", "count", "slot", "a.b")
    }
    docs = frame(
        spark, DOCUMENT_SCHEMA, records + [(3, generate_text(2, 9), "en", "a")] * 2
    ).withColumns(extra_cols)
    actual = dict(corpus_pipeline.STAGES)[stage](spark, docs, "unused").collect()
    assert len(actual) == staying and all(
        row[name] == name for row in actual for name in extra_cols
    )


@pytest.mark.parametrize("records", [[], CLEAN_DOCUMENTS[30:]])
def test_pipeline_runs_end_to_end(spark, tmp_path, records):
    result = corpus_pipeline.run(
        spark, save(tmp_path, "documents", DOCUMENT_SCHEMA, records)
    )
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "decoded",
    ]
    assert result.count() == len(records)
