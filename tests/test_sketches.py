"""Check that approximate aggregates are within tolerance of the exact values."""

import math

import pytest

from feedmart.analytics.queries import (
    approx_confidence_quantiles,
    approx_distinct_senders,
)
from tests.support import connect_duckdb, collect_tuples


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_approx_distinct_senders_within_tolerance(spark, folder):
    exact_rows = connect_duckdb(folder).sql("""
        SELECT channel, date_trunc('month', date)::DATE AS month_start, count(*), count(DISTINCT from_id)
        FROM raw_messages WHERE from_id IS NOT NULL AND channel IS NOT NULL AND date IS NOT NULL
        GROUP BY CUBE (channel, month_start)
    """).fetchall()
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(approx_distinct_senders(spark, folder))
    }
    assert estimates.keys() == {row[:3] for row in exact_rows}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(0.05 * row[3], 2) for row in exact_rows
    )


def test_approx_confidence_quantiles_within_tolerance(spark, folder):
    groups = connect_duckdb(folder).sql("""
        SELECT (object_class, date_trunc('month', detected_at)::DATE), list(confidence ORDER BY confidence)
        FROM raw_detections WHERE confidence BETWEEN 0 AND 1 GROUP BY 1
    """).fetchall()
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_confidence_quantiles(spark, folder))
    }
    assert len(estimates) == len(groups)
    for group_key, sorted_confidences in groups:
        count, *quantiles = estimates[group_key]
        assert count == len(sorted_confidences)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert estimate in sorted_confidences[max(min_rank - 1, 0) : max_rank]
