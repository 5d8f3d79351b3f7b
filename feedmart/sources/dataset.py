"""Access the read-only directory of input tables used by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.schemas import INPUT_SCHEMAS
from feedmart.session import configure
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store
from feedmart.storage import new_scratch_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def create_scratch_store(spark: SparkSession, data_dir: str, *raw_tables: str) -> Store:
    """Create a store in scratch space, seeding the named raw tables from the dataset without modifying it."""
    seed_tables = {name: read_input(spark, data_dir, name) for name in raw_tables}
    return Store(
        spark,
        new_scratch_path(spark, "store"),
        messages=seed_tables.get("raw_messages"),
        detections=seed_tables.get("raw_detections"),
    )


def create_scratch_lake(spark: SparkSession, data_dir: str) -> MessageLake:
    """Restore the dataset's archived message files into a new lake in scratch space."""
    lake = MessageLake(spark, new_scratch_path(spark, "messages"))
    lake.restore(read_input(spark, data_dir, "message_files"))
    return lake
