"""Check that salted joins, block windows and streams return the same rows after stage retries."""

import pytest

from gessolake.jobs.publishing import publish_offer_catalogue, sorted_price_list
from gessolake.plans.integrity import number_repeated_offers
from gessolake.streaming.offer_streams import stream_daily_price_activity
from tests.support import expected_rows_from_sql, rows, run_with_shuffle_loss


@pytest.mark.parametrize(
    "job",
    [
        publish_offer_catalogue,
        sorted_price_list,
        number_repeated_offers,
        stream_daily_price_activity,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(large_scale, odd_dataset, job):
    actual = run_with_shuffle_loss(
        large_scale, lambda: rows(job(large_scale, odd_dataset))
    )
    assert actual == expected_rows_from_sql(job, odd_dataset)
