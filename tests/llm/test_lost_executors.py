"""Test that multi-shuffle operators return the same rows when stages are recomputed."""

import pytest

from gessolake.llm import queries
from tests.support import run_with_shuffle_loss

JVM_JOBS = [
    queries.exact_copies,
    queries.shuffled_shards,
    queries.source_mix,
    queries.filter_interactions,
]
PYTHON_JOBS = [
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.corpus_languages,
    queries.near_copies,
    queries.whitened_embeddings,
    queries.shingle_components,
]


@pytest.mark.parametrize("job", JVM_JOBS + PYTHON_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(
    request, large_scale, tiny_dataset, job
):
    if job in PYTHON_JOBS:
        request.getfixturevalue("python_tasks")

    def run_job():
        return sorted(map(repr, job(large_scale, tiny_dataset).collect()))

    assert run_job() == run_with_shuffle_loss(large_scale, run_job)
