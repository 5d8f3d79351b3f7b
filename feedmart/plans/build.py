"""Build the warehouse: publish the staging view, replace the four marts and validate each model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct, when

from feedmart.frames import Record, create_df_from_records
from feedmart.operators.checks import Check, count_failures, row_check_aggregates
from feedmart.operators.joins import prepare_lookup, estimate_total_bytes
from feedmart.sources.store import Release, Store
from feedmart.sources.tables import Table
from feedmart.storage import materialize
from feedmart.warehouse import marts
from feedmart.warehouse.assertions import build_model_assertions, get_dimension_keys
from feedmart.warehouse.staging import (
    has_content,
    missing_key_reason,
    stage_messages,
    build_staging_sql,
)

# Models in build order, mapped to their upstream dependencies.
MODEL_DEPENDENCIES = {
    "stg_messages": (),
    "dim_channels": ("stg_messages",),
    "dim_dates": ("stg_messages",),
    "fct_messages": ("dim_channels", "dim_dates"),
    "fct_image_detections": ("fct_messages",),
}
MARTS = tuple(MODEL_DEPENDENCIES)[1:]

_MODEL_RESULTS_SCHEMA = (
    "model string, status string, row_count bigint, failed_assertions bigint"
)
_ASSERTION_RESULTS_SCHEMA = "model string, assertion string, column_name string, failures bigint, passed boolean"


class BuildFailedError(RuntimeError):
    """Raised when one or more assertions fail in a warehouse build."""


@dataclass
class BuildResult:
    """Assertion results of a build. A model with no results was skipped."""

    assertions: list[Record] = field(default_factory=list)

    def outcome(self, model: str) -> Record:
        """Return a model's status (passed, failed or skipped), row count and number of failed assertions."""
        results = [result for result in self.assertions if result["model"] == model]
        if not results:
            return {"model": model, "status": "skipped"}
        failed_count = sum(not result["passed"] for result in results)
        return {
            "model": model,
            "status": "failed" if failed_count else "passed",
            "row_count": results[0]["row_count"],
            "failed_assertions": failed_count,
        }

    def outcomes(self) -> list[Record]:
        return [self.outcome(model) for model in MODEL_DEPENDENCIES]

    def has_passed(self, models: Iterable[str] = MODEL_DEPENDENCIES) -> bool:
        return all(self.outcome(model)["status"] == "passed" for model in models)

    def model_results(self, spark: SparkSession) -> DataFrame:
        return create_df_from_records(spark, self.outcomes(), _MODEL_RESULTS_SCHEMA)

    def assertion_results(self, spark: SparkSession) -> DataFrame:
        return create_df_from_records(spark, self.assertions, _ASSERTION_RESULTS_SCHEMA)

    def raise_if_failed(self) -> None:
        """Raise `BuildFailedError` listing the failed assertions, if there are any."""
        template = "{model}.{column_name} {assertion}: {failures}"
        if errors := [
            template.format(**result)
            for result in self.assertions
            if not result["passed"]
        ]:
            raise BuildFailedError("; ".join(errors))


class Models:
    """Lazily build the warehouse models. Each is written on first access, after its dependencies.

    Readers continue to see the previous marts until `release` is published. The inputs default to the current
    contents of the store's raw tables.
    """

    def __init__(
        self,
        store: Store,
        built_at: datetime | None = None,
        messages: DataFrame | None = None,
        detections: DataFrame | None = None,
    ) -> None:
        self.store = store
        self.release = Release(store)
        self._built_at = built_at or datetime.now(UTC)
        self._messages = store.raw_messages.read() if messages is None else messages
        self._detections = (
            store.raw_detections.read() if detections is None else detections
        )
        self._channel_bytes: int | None = None

    def __getitem__(self, model: str) -> DataFrame:
        if model not in MODEL_DEPENDENCIES:
            raise KeyError(model)
        return getattr(self, model)

    @cached_property
    def stg_messages(self) -> DataFrame:
        staged_df = stage_messages(self._messages)
        staged_df.createOrReplaceTempView("stg_messages")
        return staged_df

    @cached_property
    def dim_channels(self) -> DataFrame:
        channels_df = marts.dim_channels(
            self._staging_summary, self._built_at, grouped=True
        )
        observation = Observation()
        size_metric = estimate_total_bytes(
            marts.build_channel_lookup(channels_df)
        ).alias("size")
        written_df = self.release.write(
            "dim_channels", channels_df.observe(observation, size_metric)
        )
        self._channel_bytes = observation.get["size"]
        return written_df

    @cached_property
    def dim_dates(self) -> DataFrame:
        date_bounds_df = self._staging_summary.select(explode("span").alias("date"))
        return self.release.write(
            "dim_dates", marts.dim_dates(date_bounds_df, self._built_at)
        )

    @cached_property
    def fct_messages(self) -> DataFrame:
        dimensions = self.dim_channels, self.dim_dates
        facts_df = marts.fct_messages(
            self.stg_messages,
            *dimensions,
            self._built_at,
            self.store.id_scope,
            self._channel_bytes,
        )
        return self.release.write("fct_messages", facts_df)

    @cached_property
    def fct_image_detections(self) -> DataFrame:
        facts_df = marts.fct_image_detections(
            self._detections, self.fct_messages, self._built_at, self.store.id_scope
        )
        return self.release.write("fct_image_detections", facts_df)

    def write(self, *models: str) -> Release:
        """Build the given models if not already built, and return the release with all models written so far."""
        for model in models:
            getattr(self, model)
        return self.release

    def failure_counts(self, model: str) -> DataFrame:
        """Build a model and return the failure count for each of its assertions."""
        precomputed_df = self._staging_summary if model == "stg_messages" else None
        counts_df = count_failures(
            self[model],
            self._assertions(model),
            precomputed_df,
            get_dimension_keys(model),
        )
        return counts_df.withColumn("model", lit(model))

    def _assertions(self, model: str) -> list[Check]:
        return build_model_assertions(model, self, self.store.id_scope)

    @cached_property
    def _staging_summary(self) -> DataFrame:
        """Aggregate messages per channel in a single scan shared by both dimensions and the staging checks."""
        date_range = array(F.min("date"), F.max("date")).alias("span")
        check_aggs = row_check_aggregates(self._assertions("stg_messages"))
        return materialize(
            self.stg_messages.groupBy(*marts.CHANNEL_KEY).agg(date_range, *check_aggs)
        )


def build_warehouse(
    store: Store,
    gate: bool = True,
    built_at: datetime | None = None,
    detections: DataFrame | None = None,
) -> BuildResult:
    """Build and validate all models from the store's raw tables, and write the `assertion_results` table.

    The new tables are published atomically at the end, so an interrupted build changes nothing. With `gate`, a
    model is skipped and keeps its previous table unless all its dependencies passed. Otherwise, failures are
    only reported. Pass `detections` to build from a subset of the stored detections.
    """
    return _build_and_check(Models(store, built_at, detections=detections), gate)


def build_with_quarantine(
    store: Store, built_at: datetime | None = None
) -> BuildResult:
    """Build the warehouse, quarantining the rows that would fail its assertions.

    Messages missing a date, chat or channel are written to `quarantined_messages`, and detections without a
    matching warehouse message to `quarantined_detections`, each with a `reason`. Each chat is assigned the
    channel name of its latest message.
    """
    if store.id_scope:
        raise ValueError(
            "chats cannot be renamed in a store whose message key includes the channel name"
        )
    staged_df = (
        store.raw_messages.read()
        .filter(has_content())
        .withColumn("reason", missing_key_reason())
    )
    store.publish("quarantined_messages", staged_df.filter(col("reason").isNotNull()))

    valid_df = staged_df.filter(col("reason").isNull())
    latest_names_df = valid_df.groupBy("chat_id").agg(
        max_by("channel", struct("date", "id")).alias("channel")
    )
    messages_df = valid_df.drop("channel").join(
        prepare_lookup(latest_names_df), "chat_id"
    )

    validity_df = staged_df.select(
        col("id").alias("message_id"), col("reason").isNull().alias("is_kept")
    )
    reason = when(col("is_kept").isNull(), "no_staged_message").when(
        ~col("is_kept"), "message_quarantined"
    )
    flagged_df = store.raw_detections.read().join(validity_df, "message_id", "left")
    flagged_df = materialize(flagged_df.withColumn("reason", reason).drop("is_kept"))
    store.publish(
        "quarantined_detections", flagged_df.filter(col("reason").isNotNull())
    )

    detections_df = flagged_df.filter(col("reason").isNull())
    return _build_and_check(
        Models(store, built_at, messages_df, detections_df), gate=True
    )


def _build_and_check(builder: Models, gate: bool) -> BuildResult:
    result = BuildResult()
    if gate:
        for model, dependencies in MODEL_DEPENDENCIES.items():
            if result.has_passed(dependencies):
                result.assertions += _run_assertions(builder, [model])
    else:
        result.assertions += _run_assertions(builder, list(MODEL_DEPENDENCIES))
    builder.release.write(
        "assertion_results", result.assertion_results(builder.store.spark).coalesce(1)
    )
    builder.release.publish()
    return result


def _run_assertions(builder: Models, models: Sequence[str]) -> list[Record]:
    """Build the given models and run all their assertions in one job."""
    counts_df = reduce(DataFrame.unionByName, map(builder.failure_counts, models))
    return [
        row.asDict()
        for row in counts_df.withColumn("passed", col("failures") == 0).collect()
    ]


def register_catalog(store: Store, database: str) -> None:
    """Register the raw tables, the staging view and the published marts in a database for SQL clients.

    The catalog points to the currently published table versions, so call this again after every build.
    """
    spark = store.spark
    quoted_db = "`" + database.replace("`", "``") + "`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    store.raw_messages.register(f"{quoted_db}.raw_messages")
    store.raw_detections.register(f"{quoted_db}.raw_detections")
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_db}.stg_messages AS {build_staging_sql(f'{quoted_db}.raw_messages')}"
    )
    for model in MARTS:
        if path := store.published_folder(model):
            Table(spark, path, spark.read.parquet(path).schema.toDDL()).register(
                f"{quoted_db}.{model}"
            )
