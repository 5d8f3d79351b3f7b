"""Helpers for building small tables and comparing results."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrameWriter

from feedmart import schemas
from feedmart.frames import create_df_from_records
from feedmart.storage import scratch_scope


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark):
    """Force the large-data code paths: disable partition coalescing and size-based broadcasts, and shard keywords."""
    changes = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with (
        settings(spark, changes),
        patch("feedmart.operators.joins.MAX_BROADCAST_BYTES", -1),
        patch("feedmart.operators.matching.NEEDLES_PER_SHARD", 8),
    ):
        yield


def limit_python_batch_bytes(spark, batch_bytes):
    """Patch `mapInArrow` to fail on batches larger than `batch_bytes`. Entering the patch returns its mock."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > batch_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, function, schema):
        return map_in_arrow(
            df, lambda batches: function(map(check_batch_size, batches)), schema
        )

    return patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=map_with_size_check
    )


@contextmanager
def table_scans(spark):
    """Yield a list that records, for each Parquet scan in the block's actions, all columns of the scanned table."""
    df_class, scans = type(spark.range(0)), []

    def spy_on(cls, method_name):
        action = getattr(cls, method_name)

        def record_scans(self, *args, **kwargs):
            plan = (
                (self if cls is df_class else self._df)
                ._jdf.queryExecution()
                .optimizedPlan()
                .toString()
            )
            scans.extend(
                re.findall(r"(\w+)#", line)
                for line in re.findall(r"Relation \[(.*)\] parquet", plan)
            )
            return action(self, *args, **kwargs)

        return patch.object(cls, method_name, record_scans)

    with spy_on(df_class, "collect"), spy_on(df_class, "checkpoint"), spy_on(
        DataFrameWriter, "parquet"
    ):
        yield scans


def count_scans_with_columns(scans, *columns):
    """Count the scans recorded by `table_scans` whose table has all the given columns."""
    return sum(set(columns) <= set(scan) for scan in scans)


@contextmanager
def running_ahead(spark, request, check):
    """Submit `check(name)` for every selected test that uses the requesting fixture and yield the futures by name.

    A query on small tables leaves most cores idle, so several run concurrently.
    """

    def run_check(name):
        with scratch_scope(spark):
            check(name)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_check, name) for name in names}
        pool.shutdown(cancel_futures=True)


def at(text):
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def message(id, **fields):
    defaults = {
        "date": at("2025-01-01T10:00"),
        "message": "text",
        "chat_id": 100,
        "media": False,
        "channel": "alpha",
        "loaded_at": at("2025-01-02T02:30"),
    }
    return {"id": id, **defaults, **fields}


def detection(
    message_id, object_class="cup", confidence=0.5, detected_at=at("2025-01-02T03:00")
):
    return {
        "message_id": message_id,
        "object_class": object_class,
        "confidence": confidence,
        "detected_at": detected_at,
    }


def make_feed_record(id, **fields):
    defaults = {
        "channel": "alpha",
        "date": at("2025-01-01T10:00"),
        "message": "text",
        "chat": {"id": 100},
        "scraped_at": at("2025-01-02T02:00"),
    }
    return {"id": id, **defaults, **fields}


def table(spark, name, records):
    """Create a DataFrame from records using the named input table's schema; missing fields are null."""
    return create_df_from_records(spark, records, schemas.INPUT_SCHEMAS[name])


def read_records(data_dir, name):
    """Read a small input table into a list of dicts, for computing expected results by brute force."""
    return parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_files_recursively(directory):
    """Return the contents of every file under a local directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def collect_tuples(frame, *columns):
    """Collect a DataFrame as tuples, preserving row order, with timestamps in UTC."""
    return _arrow_to_tuples((frame.select(*columns) if columns else frame).toArrow())


def sorted_tuples(frame, *columns):
    """Collect a DataFrame as tuples in ascending order, nulls last."""
    return sorted(collect_tuples(frame, *columns), key=_sort_key)


def values(frame, column):
    """Collect one column's values in ascending order, nulls last."""
    return [value for (value,) in sorted_tuples(frame, column)]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def assert_matches_sql(frame, data_dir, sql):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert frame.columns == expected.column_names
    assert_same_rows(collect_tuples(frame), _arrow_to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal ignoring order, with a relative tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _arrow_to_tuples(arrow_table):
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sort_key(row):
    def value_key(value):
        if value is None:
            return 2, 0
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.7g}"))
        return 0, value

    return [value_key(value) for value in row]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
