"""A streaming source that lists the files in a lake folder.

Spark's file stream lists a folder on the driver, tracks every path there, and skips empty files and names that
start with a dot or an underscore. This source is stateless and lists the folder on the executors at every trigger.
The consuming job uses a table to distinguish new files from those already processed.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.session import parallelism
from feedmart.sources.files import FILE_LISTING_SCHEMA, Folder

_FILES_PER_BATCH = 8192


def stream_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stream the `path`, `size_bytes` and `modified_at` of every file below `root` in each micro-batch."""
    spark.dataSource.register(_FolderSource)
    reader = spark.readStream.format(_FolderSource.name()).schema(FILE_LISTING_SCHEMA)
    return reader.options(root=root, tasks=parallelism(spark)).load()


class _FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feedmart_folder"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderReader(
            self.options["root"], int(self.options["tasks"]), to_arrow_schema(schema)
        )


class _FolderReader(DataSourceStreamReader):
    def __init__(self, root: str, tasks: int, schema: pa.Schema) -> None:
        self._root = root
        self._tasks = tasks
        self._schema = schema

    def initialOffset(self) -> dict:
        return {"listed_at": 0}

    def latestOffset(self) -> dict:
        return {"listed_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Assign listings to partitions round-robin: a recursive one per day folder and a shallow one for the root."""
        entries = Folder(self._root).entries("", recursive=False)
        listing_specs = [
            ("", False),
            *((entry["path"], True) for entry in entries if entry["is_folder"]),
        ]
        return [
            InputPartition(listing_specs[i :: self._tasks])
            for i in range(min(self._tasks, len(listing_specs)))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folder = Folder(self._root)
        entries = chain.from_iterable(
            folder.entries(path, recursive) for path, recursive in partition.value
        )
        for batch in batched(
            (entry for entry in entries if not entry["is_folder"]), _FILES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(batch), self._schema)
