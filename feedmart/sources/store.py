"""The root folder for the jobs' tables and streaming checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas, storage
from feedmart.session import configure
from feedmart.sources.tables import Table, VersionedTable

_RELABELLED_TABLE = "relabelled_detections"


class Store:
    """A catalog of tables, each stored in a subfolder of `root` named after it.

    Channels assign message ids independently. By default a message is keyed by its id alone, so if two
    channels use the same id, only the first message is stored. With `ids_per_channel` the channel becomes
    part of the key for messages, detections, facts and the assertions on them.

    `messages` and `detections` are read-only historical rows that seed the two raw tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        ids_per_channel: bool = False,
        messages: DataFrame | None = None,
        detections: DataFrame | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.id_scope: tuple[str, ...] = ("channel",) if ids_per_channel else ()
        self.raw_messages = self.table(
            "raw_messages", schemas.RAW_MESSAGES_SCHEMA, messages
        )
        self._first_detections = self.table(
            "raw_detections", self.scoped(schemas.RAW_DETECTIONS_SCHEMA), detections
        )

    @property
    def raw_detections(self) -> Table:
        """The detections table. After `replace_detections`, reads and appends use the new folder."""
        folder = self.published_folder(_RELABELLED_TABLE)
        return (
            self._first_detections
            if folder is None
            else Table(self.spark, folder, self._first_detections.schema)
        )

    def replace_detections(self, df: DataFrame) -> None:
        """Atomically replace all detections with `df`, which may be derived from the stored detections."""
        self.publish(_RELABELLED_TABLE, df.select(self._first_detections.columns))

    def scoped(self, schema: str) -> str:
        """Extend a schema that has a message id with the columns within which that id is unique."""
        return ", ".join([schema, *(f"{column} string" for column in self.id_scope)])

    def table(self, name: str, schema: str, history: DataFrame | None = None) -> Table:
        """Return an unversioned table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", schema, history)

    def versioned_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        history: DataFrame | None = None,
        insert_only: bool = False,
    ) -> VersionedTable:
        """Return a table that supports merges, which need not exist yet."""
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, key, history, insert_only
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a whole table in its own `Release` and return the written data."""
        release = Release(self)
        written_df = release.write(name, df)
        release.publish()
        return written_df

    def published(self, name: str) -> DataFrame:
        """Read the latest published version of a table. The DataFrame stays valid when a newer one is published."""
        return self.published_together(name)[name]

    def published_together(self, *names: str) -> dict[str, DataFrame]:
        """Read several published tables as of one point in time, even if a release is published during the lookup."""
        folders = list(map(self.published_folder, names))
        while (
            len(names) > 1
            and (latest_folders := list(map(self.published_folder, names))) != folders
        ):
            folders = latest_folders
        if None in folders:
            raise LookupError(
                f"{names[folders.index(None)]} has not been published in {self.root}"
            )
        return {
            name: self.spark.read.parquet(folder)
            for name, folder in zip(names, folders, strict=True)
        }

    def published_folder(self, name: str) -> str | None:
        """Return the plain Parquet folder of a table's latest published version; older versions may be expired."""
        for version in sorted(
            storage.list_child_names(self.spark, f"{self.root}/{name}"), reverse=True
        ):
            if storage.exists(
                self.spark, f"{self.root}/_releases/{version.rpartition('_')[2]}"
            ):
                return f"{self.root}/{name}/{version}"
        return None

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because it must stay in sync with them."""
        return f"{self.root}/_streams/{name}"


class Release:
    """An atomic commit of new versions of one or more tables.

    Each version is written to a new folder next to the old ones, and a single commit marker then makes them all
    visible. Until then, or if the job fails before committing, readers see the previous versions.
    """

    def __init__(self, store: Store) -> None:
        self._spark = store.spark
        self._root = store.root
        self._id = uuid.uuid4().hex

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table and return the written data."""
        prefixes = (
            version.partition("_")[0]
            for version in storage.list_child_names(self._spark, f"{self._root}/{name}")
        )
        next_version = max(map(int, filter(str.isdigit, prefixes)), default=0) + 1
        folder = f"{self._root}/{name}/{next_version:08}_{self._id}"
        df.write.parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def publish(self) -> None:
        """Write the commit marker, making all tables in this release visible to readers."""
        storage.make_marker(self._spark, f"{self._root}/_releases/{self._id}")
