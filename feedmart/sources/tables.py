"""Parquet tables with a declared schema. Each table allows one writer at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import StructType

from feedmart import storage
from feedmart.frames import create_empty_df
from feedmart.operators.joins import (
    anti_join_stored,
    broadcast_if_small,
    join_null_safe,
    with_counterparts,
)
from feedmart.operators.ranking import first_per_group

# Compact a versioned table after this many merges to bound read amplification.
MERGES_PER_REWRITE = 16


def _column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


class AppendResult(NamedTuple):
    """The appended rows, read back from the newly written files, and their count."""

    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that any Spark reader can open.

    `history` holds externally stored rows that are treated as part of the table. It lets a job append to a
    read-only table without copying it.
    """

    spark: SparkSession
    path: str
    schema: str
    history: DataFrame | None = None

    @property
    def columns(self) -> list[str]:
        return _column_names(self.schema)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        create_empty_df(self.spark, self.schema).write.mode("ignore").parquet(self.path)

    def register(self, name: str) -> None:
        """Create the table if it does not exist and register it in the catalog as `name`."""
        self.create()
        if self.spark.catalog.tableExists(name):
            location = (
                storage.qualify_path(self.spark, self.path)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            self.spark.catalog.createTable(
                name, self.path, "parquet", StructType.fromDDL(self.schema)
            )
        self.spark.catalog.refreshTable(name)

    def read(self) -> DataFrame:
        """The rows stored at the time of the call; none if the table does not exist."""
        added_df = self.read_added()
        return (
            added_df
            if self.history is None
            else self.history.select(self.columns).unionByName(added_df)
        )

    def read_added(self) -> DataFrame:
        """Return the stored rows, excluding `history`."""
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(self.columns)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the rows appended to the table directory."""
        storage.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)

    def append(self, df: DataFrame, file_prefix: str = "part") -> None:
        """Append rows in files whose names start with `file_prefix`, creating the table if needed."""
        writer = df.select(self.columns).write.option(
            "mapreduce.output.basename", file_prefix
        )
        writer.mode("append").parquet(self.path)

    def append_absent(
        self,
        df: DataFrame,
        key: Sequence[str],
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> AppendResult:
        """Append the rows whose key is not in the table yet, using `arrange` to control the file layout.

        `df` must be unique on the key. A failure during the file commit can leave a partial write; a rerun
        appends the remaining rows.
        """
        new_df = anti_join_stored(df, self.read(), key)
        observation = Observation()
        file_prefix = f"part-{uuid.uuid4().hex}"
        self.append(
            arrange(new_df).observe(observation, count("*").alias("rows")), file_prefix
        )
        # Read the new files back, since reusing `new_df` would repeat the anti join against the whole table.
        added_df = self.spark.read.schema(self.schema).parquet(
            self.path, pathGlobFilter=f"{file_prefix}-*"
        )
        return AppendResult(added_df.select(self.columns), observation.get["rows"])

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, so that a retry overwrites the previous attempt."""
        df.select(self.columns).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )

    def read_before_batch(self, batch_id: int) -> DataFrame:
        """Read the micro-batches before `batch_id`, excluding any output from a failed attempt at this batch."""
        storage.make_folder(self.spark, self.path)
        batches_df = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            self.path
        )
        return batches_df.filter(col("batch_id") < batch_id).select(self.columns)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given micro-batches written by `append_batch`, without listing the other partitions."""
        if not batch_ids:
            return create_empty_df(self.spark, self.schema)
        partition_paths = (f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def replace_days(
        self, df: DataFrame, partition_col: str, emptied: Iterable[date] = ()
    ) -> None:
        """Overwrite the date partitions present in `df` and truncate those in `emptied`, keeping the rest."""
        writer = (
            df.select(self.columns)
            .hint("rebalance", partition_col)
            .write.partitionBy(partition_col)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        for day in emptied:
            empty_df = create_empty_df(self.spark, self.schema).drop(partition_col)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{partition_col}={day}"
            )


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str


@dataclass(frozen=True)
class VersionedTable:
    """A keyed, merge-on-read table that can be updated from its own contents without overwriting them.

    Every write goes to a new directory and becomes visible only once its commit marker exists, so a failure
    leaves the previous version intact. A merge writes only the changed rows. Callers may set the version number
    to record their progress, such as a batch id, atomically with the data. Key comparison is null-safe.
    Merges are applied on top of `history`, which may keep growing, until the table is replaced.
    In an `insert_only` table, merges must not reference existing keys, which lets readers skip deduplication.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    history: DataFrame | None = None
    insert_only: bool = False

    @property
    def columns(self) -> list[str]:
        return _column_names(self.schema)

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def has_reached(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that stays valid after later writes."""
        return self._resolve(self._live_commits())

    def with_counterparts(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply `joins.with_counterparts` to the current rows, filtering a merge-only table before the shuffle."""
        commits = self._live_commits()
        if not self._has_only_merges(commits):
            return with_counterparts(df, self._resolve(commits), self.key)
        df, changes_df = with_counterparts(df, self._scan(commits), self.key)
        return df, self._undeleted(self._net_changes(changes_df, commits))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the entire contents of the table with `df`."""
        self._commit(
            df.select(*self.columns, lit(False).alias("_deleted")), "full", version
        )

    def merge(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert `df` by key and delete the keys in `deleted`. Keys must be unique across both inputs."""
        changes_df = df.select(*self.columns, lit(False).alias("_deleted"))
        if deleted is not None:
            tombstones_df = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        live_commits = self._live_commits()
        if len(live_commits) <= MERGES_PER_REWRITE:
            self._commit(changes_df, "merge", version)
        elif self.history is None or live_commits[0].kind == "full":
            self.replace(
                self._apply(
                    self._resolve(live_commits), storage.materialize(changes_df)
                ),
                version,
            )
        else:
            # Compact only the changes, since a full rewrite would hide rows added to `history` later.
            versioned_df = changes_df.withColumn(
                "_version", lit(live_commits[-1].version + 1)
            )
            self._commit(
                self._latest(self._scan(live_commits).unionByName(versioned_df)),
                "folded",
                version,
            )

    def superseded_paths(self) -> list[str]:
        """Return the obsolete data directories and commit markers, for a retention policy to expire."""
        live_commits = self._live_commits()
        names = [
            commit.name for commit in self._commits() if commit not in live_commits
        ]
        return [
            f"{self.path}/{prefix}{name}"
            for name in names
            for prefix in ("", "_commits/")
        ]

    def _commits(self) -> list[_Commit]:
        commits = []
        for name in storage.list_child_names(self.spark, f"{self.path}/_commits"):
            version, kind, _ = name.split("_")
            commits.append(_Commit(int(version), kind, name))
        return sorted(commits)

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        last_rewrite_index = max(
            (i for i, commit in enumerate(commits) if commit.kind != "merge"), default=0
        )
        return commits[last_rewrite_index:]

    def _commit(self, df: DataFrame, kind: str, version: int | None) -> None:
        current = self.version()
        if version is None:
            version = 0 if current is None else current + 1
        elif current is not None and version <= current:
            raise ValueError(
                f"version {version} of {self.path} is not after the stored version {current}"
            )
        name = f"{version}_{kind}_{uuid.uuid4().hex}"
        df.withColumn("_version", lit(version).cast("bigint")).write.parquet(
            f"{self.path}/{name}"
        )
        storage.make_marker(self.spark, f"{self.path}/_commits/{name}")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version bigint"
        )
        return reader.parquet(*(f"{self.path}/{commit.name}" for commit in commits))

    def _resolve(self, commits: Sequence[_Commit]) -> DataFrame:
        if self._has_only_merges(commits):
            return self._undeleted(self._net_changes(self._scan(commits), commits))
        if commits and commits[0].kind == "full":
            base_df = self._scan(commits[:1])
            merge_commits = commits[1:]
        else:
            base_df = (
                create_empty_df(self.spark, self.schema)
                if self.history is None
                else self.history
            )
            merge_commits = commits
        base_df = base_df.select(self.columns)
        if not merge_commits:
            return base_df
        return self._apply(
            base_df, self._net_changes(self._scan(merge_commits), merge_commits)
        )

    def _has_only_merges(self, commits: Sequence[_Commit]) -> bool:
        """Return whether the table consists only of merge commits, with no base data to join against."""
        return self.history is None and bool(commits) and commits[0].kind != "full"

    def _net_changes(
        self, changes_df: DataFrame, merge_commits: Sequence[_Commit]
    ) -> DataFrame:
        return (
            self._latest(changes_df)
            if len(merge_commits) > 1 and not self.insert_only
            else changes_df
        )

    def _undeleted(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~col("_deleted")).select(self.columns)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, self.key, [desc("_version")])

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = broadcast_if_small(changes_df.select(*self.key))
        unchanged_df = join_null_safe(base_df, changed_keys_df, self.key, "left_anti")
        return unchanged_df.unionByName(self._undeleted(changes_df))
