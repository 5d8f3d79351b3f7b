"""Cluster channels into segments by the products detected in their images."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from feedmart.analytics.products import count_messages_per_product, collect_product_sets
from feedmart.functions.lambdas import let
from feedmart.functions.nulls import all_not_null
from feedmart.operators.joins import prepare_lookup
from feedmart.operators.ordering import add_row_numbers
from feedmart.storage import materialize, materialize_with_metrics

_MAX_INITIALIZATIONS = 20


def segment_channels(
    messages: DataFrame,
    detections: DataFrame,
    num_segments: int = 6,
    min_messages: int = 5,
    num_inits: int = 2,
) -> DataFrame:
    """Assign a k-means `segment` to every channel with at least `min_messages` labelled messages.

    A channel's profile is its vector of message counts per product, L2-normalized so that only the proportions
    matter. The best model from `num_inits` initializations is used.
    """
    profiles = _build_channel_profiles(messages, detections, min_messages)
    distinct_profiles, metrics = materialize_with_metrics(
        profiles.groupBy("profile").count(), profiles=F.count("*")
    )
    num_clusters = min(num_segments, metrics["profiles"])
    if num_clusters < 2:
        segmented = profiles.withColumn("segment", lit(0))
    else:
        segmented = _fit_best_model(
            distinct_profiles, num_clusters, num_inits
        ).transform(profiles)
    return segmented.select("channel", "labelled_messages", "segment")


def _build_channel_profiles(
    messages: DataFrame, detections: DataFrame, min_messages: int
) -> DataFrame:
    labelled = collect_product_sets(detections).join(
        messages.filter(all_not_null("channel")), "id"
    )
    counts = materialize(
        count_messages_per_product(labelled, "channel").filter(
            col("labelled_messages") >= min_messages
        )
    )
    product_index = add_row_numbers(
        counts.select("product").distinct(), ["product"], "index", start=0
    )
    by_channel = counts.join(prepare_lookup(product_index), "product").groupBy(
        "channel", "labelled_messages"
    )
    channel_counts = by_channel.agg(
        F.sum("messages").alias("total"),
        sort_array(collect_list(struct("index", "messages"))).alias("mix"),
    )
    # Convert to shares before normalizing so that proportional counts produce bit-identical profiles.
    shares = transform("mix.messages", lambda count: count / col("total"))
    l2_norm = sqrt(aggregate(shares, lit(0.0), lambda acc, share: acc + share * share))
    normalized = let(
        l2_norm, lambda norm: transform(shares, lambda share: share / norm)
    )
    return channel_counts.withColumn(
        "profile", _sparse_vector(product_index.count(), col("mix.index"), normalized)
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in function for this; a JSON round trip stays in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _fit_best_model(
    profiles: DataFrame, num_clusters: int, num_inits: int
) -> KMeansModel:
    """Return the best k-means model, retrying with random initialization if every fit so far has an empty cluster."""
    candidates = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            featuresCol="profile",
            weightCol="count",
            predictionCol="segment",
            k=num_clusters,
            initMode="k-means||" if seed < num_inits else "random",
            maxIter=100,
            seed=seed,
        ).fit(profiles)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        candidates.append((num_empty_clusters, model.summary.trainingCost, seed, model))
        if seed + 1 >= num_inits and min(candidates)[0] == 0:
            break
    return min(candidates)[-1]
