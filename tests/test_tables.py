"""Tests for table storage and scratch space management."""

import shutil
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import raise_error

from feedmart import storage
from feedmart.frames import create_df_from_records
from feedmart.sources.store import Release, Store
from tests.support import sorted_tuples, table_scans, values

SCHEMA = "name string, amount int"


def amounts(spark, *rows):
    return create_df_from_records(
        spark, ({"name": name, "amount": amount} for name, amount in rows), SCHEMA
    )


def test_missing_table_is_empty_and_create_is_idempotent(spark, store):
    table = store.table("amounts", SCHEMA)
    assert table.read().dtypes == [("name", "string"), ("amount", "int")]
    table.create()
    assert spark.read.parquet(table.path).isEmpty()
    table.append(amounts(spark, ("a", 1)))
    table.create()
    assert sorted_tuples(table.read()) == [("a", 1)]


def test_append_absent_inserts_only_new_keys(spark, store, any_size):
    table = store.table("amounts", SCHEMA, history=amounts(spark, ("a", 1)))
    appended = table.append_absent(amounts(spark, ("a", 2), ("b", 2)), ["name"])
    assert table.append_absent(amounts(spark, ("b", 3)), ["name"]).row_count == 0
    assert (sorted_tuples(appended.rows), appended.row_count) == ([("b", 2)], 1)
    assert sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_appended_rows_are_read_only_from_new_files(spark, tmp_path, any_size):
    table = Store(spark, str(tmp_path / "a store")).table("amounts", SCHEMA)
    table.append(amounts(spark, ("a", 1), ("a", 1)))
    existing_files = set(table.read().inputFiles())
    batches = [[("a", 2), (None, 2), ("", None)], [(None, 3)], [], [("b", 4)]]
    appended_dfs = [
        table.append_absent(amounts(spark, *rows), ["name"]).rows for rows in batches
    ]
    assert list(map(sorted_tuples, appended_dfs)) == [
        [("", None), (None, 2)],
        [],
        [],
        [("b", 4)],
    ]
    assert all(existing_files.isdisjoint(df.inputFiles()) for df in appended_dfs)


def test_replayed_batch_overwrites_previous_attempt(spark, store):
    table = store.table("amounts", SCHEMA)
    for batch_id, amount in [(0, 1), (1, 2), (1, 3)]:
        table.append_batch(amounts(spark, ("a", amount)), batch_id)
    assert sorted_tuples(table.read()) == [("a", 1), ("a", 3)]


def test_merge_upserts_and_deletes_by_key_across_compactions(spark, store):
    table = store.versioned_table(
        "amounts", SCHEMA, ["name"], history=amounts(spark, ("kept", 0), (None, 0))
    )
    expected = {"kept": 0, None: 0}
    with patch("feedmart.sources.tables.MERGES_PER_REWRITE", 2):
        for amount, (name, deleted) in enumerate(
            [("a", "x"), (None, "a"), ("a", None), ("b", "x"), (None, "b")], 1
        ):
            table.merge(
                amounts(spark, (name, amount)), deleted=amounts(spark, (deleted, 0))
            )
            expected[name] = amount
            expected.pop(deleted, None)
            assert dict(sorted_tuples(table.read())) == expected
            assert table.read().count() == len(expected)
    assert table.version() == 4
    superseded = list(map(Path, table.superseded_paths()))
    assert sorted(path.is_dir() for path in superseded) == [False] * 3 + [True] * 3
    for path in superseded:
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert (table.version(), dict(sorted_tuples(table.read()))) == (4, expected)


def test_reading_merged_table_is_lazy(spark, store):
    table = store.versioned_table("amounts", SCHEMA, ["name"])
    table.merge(amounts(spark, ("a", 1), ("a", 1), ("b", 1), (None, 1)))
    table.merge(amounts(spark, (None, 2)), deleted=amounts(spark, ("b", 0)))
    with table_scans(spark) as scans:
        df = table.read()
    assert scans == []
    assert sorted_tuples(df) == [("a", 1), (None, 2)]


@pytest.mark.parametrize("first_write", ["merge", "replace"])
def test_with_counterparts_returns_current_rows_for_matching_keys(
    spark, store, first_write
):
    table = store.versioned_table("amounts", SCHEMA, ["name"])
    lookup_df = amounts(spark, ("a", 0), ("a", 0), ("b", 0), (None, 0), ("unknown", 0))
    assert sorted_tuples(table.with_counterparts(lookup_df)[1]) == []
    getattr(table, first_write)(amounts(spark, ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.merge(amounts(spark, (None, 2)), deleted=amounts(spark, ("b", 0)))
    assert sorted_tuples(table.with_counterparts(lookup_df)[1]) == [("a", 1), (None, 2)]


def test_release_publishes_atomically_and_failed_write_has_no_effect(spark, store):
    def read_published_amounts():
        return [
            values(df, "amount") for df in store.published_together("a", "b").values()
        ]

    with pytest.raises(LookupError):
        store.published("a")
    previous_dfs = [store.publish(name, amounts(spark, ("x", 1))) for name in "ab"]
    with pytest.raises(Exception, match="broken for the test"):
        store.publish(
            "a",
            previous_dfs[0].withColumn(
                "name", raise_error("broken for the test").cast("string")
            ),
        )
    release = Release(store)
    for name in "ab":
        release.write(name, amounts(spark, ("x", 2)))
        assert read_published_amounts() == [[1], [1]]
    release.publish()
    assert read_published_amounts() == [[2], [2]]
    assert values(previous_dfs[0], "amount") == [1]


def test_merge_failing_before_commit_leaves_table_unchanged(spark, store):
    table = store.versioned_table("amounts", SCHEMA, ["name"])
    table.replace(amounts(spark, ("a", 1)), version=10)
    with patch.object(storage, "make_marker", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.merge(amounts(spark, ("a", 2)), version=20)
    assert (table.version(), sorted_tuples(table.read())) == (10, [("a", 1)])
    table.merge(amounts(spark, ("a", 3)), version=20)
    assert sorted_tuples(table.read()) == [("a", 3)]
    with pytest.raises(ValueError, match="not after"):
        table.merge(amounts(spark, ("a", 4)), version=20)


@pytest.mark.parametrize("save", [storage.materialize, storage.scratch_table])
def test_scratch_scope_cleans_up_only_data_created_inside_it(spark, save):
    outer_df = save(spark.range(3))
    with storage.scratch_scope(spark):
        inner_df = save(outer_df)
        assert inner_df.count() == 3
    with pytest.raises(Exception, match="does not exist"):
        inner_df.collect()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)
