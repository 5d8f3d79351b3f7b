"""Shared helpers for starting streaming queries and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmart.session import STREAM_SETTINGS, apply_default_settings
from feedmart.sources.store import Store
from feedmart.sources.tables import Table
from feedmart.storage import new_scratch_path, scratch_scope


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query from its checkpoint in the store.

    If `every` is a trigger interval such as '1 minute', the query keeps running. Otherwise it processes all
    available data and stops.
    """
    apply_default_settings(store.spark, STREAM_SETTINGS)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", store.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls an idempotent function on each micro-batch, then cleans up its scratch space."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_and_clean_up
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into `num_batches` batches of similar size, by consecutive ranges of `arrival_col`."""
    if num_batches == 1:
        return [df]
    arrival_time = col(arrival_col)
    quantiles = percentile_approx(
        unix_micros(arrival_time), [i / num_batches for i in range(1, num_batches)], 100
    )
    bounds = [
        timestamp_micros(lit(micros))
        for micros in df.agg(quantiles).first()[0] or [0] * (num_batches - 1)
    ]
    predicates = [
        arrival_time < bounds[0],
        *(
            (arrival_time >= low) & (arrival_time < high)
            for low, high in pairwise(bounds)
        ),
        arrival_time >= bounds[-1],
    ]
    return [df.filter(predicate) for predicate in predicates]


def replay(start_job: Callable[..., StreamingQuery], *sources: list[DataFrame]) -> None:
    """Replay each source to a job as a separate stream, one input batch at a time.

    After each batch is appended, the job resumes from its checkpoint, processes all available data and stops.
    """
    spark = sources[0][0].sparkSession
    input_tables = [
        Table(spark, new_scratch_path(spark, "inbox"), batches[0].schema.toDDL())
        for batches in sources
    ]
    for batches in zip(*sources, strict=True):
        for table, batch_df in zip(input_tables, batches, strict=True):
            table.append(batch_df)
        start_job(*(table.stream() for table in input_tables)).awaitTermination()
