"""Audit reports for built marts: changes between builds and assertion failures per message."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from feedmart.warehouse.assertions import build_model_assertions
from feedmart.warehouse.marts import CHANNEL_KEY


def summarise_mart_changes(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    id_scope: Sequence[str] = (),
) -> DataFrame:
    """Count each mart's rows in two builds and how many were `added` or `changed`, ignoring audit timestamps.

    Rows are matched on their natural key and compared by SHA-256 digest to avoid shuffling text.
    """
    natural_keys = {
        "dim_channels": CHANNEL_KEY,
        "dim_dates": ("date_id",),
        "fct_messages": ("message_id", *id_scope),
        "fct_image_detections": ("message_id", *id_scope, "object_class", "confidence"),
    }

    def hash_rows(mart: DataFrame, key: Sequence[str], hash_column: str) -> DataFrame:
        row_json = to_json(struct(*mart.drop("created_at", "updated_at").columns))
        return mart.select(*key, unhex(sha2(row_json, 256)).alias(hash_column))

    def compare_builds(model: str, key: Sequence[str]) -> DataFrame:
        row_hashes = hash_rows(before[model], key, "old").unionByName(
            hash_rows(after[model], key, "new"), True
        )
        hashes_by_key = row_hashes.groupBy(*key).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        return hashes_by_key.agg(
            lit(model).alias("model"),
            count("old").alias("rows_before"),
            count("new").alias("rows_after"),
            count_if(col("old").isNull()).alias("added"),
            count_if(col("old") != col("new")).alias("changed"),
        )

    return reduce(
        DataFrame.union,
        (compare_builds(model, key) for model, key in natural_keys.items()),
    )


def audit_messages(
    models: Mapping[str, DataFrame], id_scope: Sequence[str] = ()
) -> DataFrame:
    """Return a `staged` flag, dimension keys, and `detections` and `failures` counts per message in either fact table.

    Each staging or fact row of a message counts as one failure per assertion that it fails.
    """
    key = [*id_scope, "message_id"]
    audit_dfs = [
        models["fct_messages"].select(
            *key, "channel_id", "date_id", lit("message").alias("kind")
        ),
        models["fct_image_detections"].select(
            *key, "channel_id", "date_id", lit("detection").alias("kind")
        ),
    ]
    for model in ("stg_messages", "fct_messages", "fct_image_detections"):
        for check in build_model_assertions(model, models, id_scope):
            failures = check.failures(models[model]).withColumnRenamed(
                "id", "message_id"
            )
            audit_dfs.append(failures.select(*key, lit("failure").alias("kind")))
    kind = col("kind")
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), audit_dfs)
        .groupBy(*key)
        .agg(
            bool_or(kind == "message").alias("staged"),
            F.max("channel_id").alias("channel_id"),
            F.max("date_id").alias("date_id"),
            count_if(kind == "detection").alias("detections"),
            count_if(kind == "failure").alias("failures"),
        )
    )
