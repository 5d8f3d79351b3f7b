"""Check that every stream recovers from a crash after a micro-batch is written but before it is committed."""

import threading
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from feedmart.plain_sql import load_plain_sql
from feedmart.ready_made import discover_queries
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_records,
    running_ahead,
    collect_tuples,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


def inject_single_crash(state):
    """Return a patch that crashes a stream once after its second batch and then restarts it.

    The crash is recorded in the thread-local `state.crashes`.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_start = DataStreamWriter.start

    def foreach_batch_with_crash(writer, process_batch):
        crashes = state.crashes

        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not crashes:
                crashes.append(batch_id)
                raise OSError("stopped for the test")

        return original_foreach_batch(writer, process_then_crash)

    def start_with_restart(writer):
        query = original_start(writer)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error)
            return original_start(writer)
        return query

    return patch.multiple(
        DataStreamWriter,
        foreachBatch=foreach_batch_with_crash,
        start=start_with_restart,
    )


def image_labels(input_dir):
    images = [
        row
        for row in read_records(input_dir, "media_files")
        if brute_force.is_image(row["path"])
    ]
    return [
        (row["path"], *label)
        for row in images
        for label in brute_force.labels(row["content"])
    ]


@pytest.fixture(scope="module")
def interrupted_runs(spark, request, odd_dir):
    state = threading.local()

    def check_recovery(name):
        state.crashes = []
        result_df = STREAMING_QUERIES[name](spark, odd_dir, parts=3)
        assert state.crashes
        if name == "stream_image_detection":
            assert_same_rows(collect_tuples(result_df), image_labels(odd_dir))
        else:
            assert_matches_sql(result_df, odd_dir, load_plain_sql(name))

    with inject_single_crash(state), running_ahead(
        spark, request, check_recovery
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_batch_replay_causes_no_data_loss_or_duplicates(interrupted_runs, name):
    interrupted_runs[name].result()
