"""Arrow-based conversions between DataFrames and plain Python records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_df_from_records(
    spark: SparkSession, records: Iterable[Record], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of records, such as job results."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def map_records(
    rows: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
    batch_size: int = 1024,
) -> DataFrame:
    """Apply `transform` to each partition's records. Intended for costly per-row work such as file or image I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for results in batched(transform(records), batch_size):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return rows.mapInArrow(process_partition, schema)
