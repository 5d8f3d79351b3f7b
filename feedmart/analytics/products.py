"""Product analytics on image detections. A product is a detected object class.

Detections are pre-aggregated to one row per message and product, so the rows per message are bounded by
the number of detector classes, regardless of how many bounding boxes the message has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnan,
    lag,
    lit,
    nanvl,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
)

from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import utc_day
from feedmart.operators.matching import match_substrings
from feedmart.operators.ranking import first_per_group, top_n_per_group
from feedmart.operators.series import fill_missing_dates
from feedmart.storage import materialize_with_metrics
from feedmart.warehouse.staging import stage_messages


def count_product_mentions(detections: DataFrame) -> DataFrame:
    """Count detections per message `id` and `product` as `mentions`."""
    grouped = detections.groupBy(
        col("message_id").alias("id"), col("object_class").alias("product")
    )
    return grouped.agg(count("*").alias("mentions"))


def get_primary_products(detections: DataFrame) -> DataFrame:
    """Return the class of the highest-confidence detection per `message_id` as `label`."""
    sort_order = [isnan("confidence"), desc("confidence"), "object_class"]
    top_detections = first_per_group(detections, ["message_id"], sort_order)
    return top_detections.select("message_id", col("object_class").alias("label"))


def collect_product_sets(detections: DataFrame) -> DataFrame:
    """Collect a sorted array of distinct `products` per message `id`."""
    products = sort_array(collect_set("object_class")).alias("products")
    return detections.groupBy(col("message_id").alias("id")).agg(products)


def count_messages_per_product(
    labelled_messages: DataFrame, group_col: str
) -> DataFrame:
    """Explode `products` and count `messages` per group and product, with the group total as `labelled_messages`."""
    counts = (
        labelled_messages.select(
            group_col, posexplode("products").alias("position", "product")
        )
        .groupBy(group_col, "product")
        .agg(
            count("*").alias("messages"),
            count_if(col("position") == 0).alias("listed_first"),
        )
    )
    # Each message has exactly one product at position 0, so this sum counts every message once.
    total = F.sum("listed_first").over(Window.partitionBy(group_col))
    return counts.select(
        group_col, "product", "messages", total.alias("labelled_messages")
    )


def get_top_products_per_channel(
    detections: DataFrame, messages: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each channel's top products by detection count, with their share of the channel's detections."""
    counts = (
        count_product_mentions(detections)
        .join(stage_messages(messages).filter(all_not_null("channel")), "id")
        .groupBy("channel", "product")
        .agg(F.sum("mentions").alias("mentions"), count("*").alias("messages"))
        .withColumn(
            "share",
            col("mentions") / F.sum("mentions").over(Window.partitionBy("channel")),
        )
    )
    ranked = top_n_per_group(counts, ["channel"], [desc("mentions"), "product"], limit)
    return ranked.select("channel", "place", "product", "mentions", "messages", "share")


def compute_weekly_trend(detections: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute gap-filled detection and channel counts per product and posting week, with week-over-week change."""
    weekly = (
        count_product_mentions(detections)
        .join(stage_messages(messages).filter(all_not_null("date")), "id")
        .groupBy("product", trunc(utc_day("date"), "week").alias("week_start"))
        .agg(
            F.sum("mentions").alias("mentions"),
            count_distinct("channel").alias("channels"),
        )
    )
    prev_mentions = lag("mentions").over(
        Window.partitionBy("product").orderBy("week_start")
    )
    change = col("mentions") - prev_mentions
    series = fill_missing_dates(
        weekly, ["product"], "week_start", ["mentions", "channels"], step_days=7
    )
    return series.withColumns(
        {"mentions_change": change, "growth": try_divide(change, prev_mentions)}
    )


def compute_cooccurrence(detections: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and `lift` for pairs of products detected in the same message.

    Messages are pre-aggregated by product set, so pairs are generated once per distinct set of labels
    rather than once per row.
    """
    distinct_sets = collect_product_sets(detections).groupBy("products").count()
    distinct_sets, metrics = materialize_with_metrics(
        distinct_sets, messages=F.sum("count")
    )
    exploded = distinct_sets.select(
        "*", posexplode("products").alias("position", "product_a")
    )
    product_counts = exploded.groupBy("product_a").agg(
        F.sum("count").alias("messages_a")
    )
    remaining_products = F.slice("products", col("position") + 2, size("products"))
    pair_counts = (
        exploded.withColumn("product_b", explode(remaining_products))
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("together"))
    )
    lift_denominator = col("messages_a").cast("double") * col("messages_b")
    lift = (
        col("together").cast("double") * (metrics["messages"] or 0) / lift_denominator
    )
    return (
        pair_counts.join(product_counts, "product_a")
        .join(product_counts.toDF("product_b", "messages_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "together",
            "messages_a",
            "messages_b",
            lift.alias("lift"),
        )
    )


def sweep_confidence_thresholds(
    detections: DataFrame, threshold_pcts: Sequence[int] = range(25, 100, 5)
) -> DataFrame:
    """Compute each product's detection count, message count and rank at each confidence threshold in `threshold_pcts`.

    Conditional aggregation covers all thresholds in a single pass, without exploding rows before the shuffle.
    """
    confidence = nanvl("confidence", lit(None).cast("double"))
    per_message = detections.groupBy(
        col("object_class").alias("product"), "message_id"
    ).agg(
        *(
            count_if(confidence >= percent / 100).alias(f"from_{percent}")
            for percent in threshold_pcts
        )
    )
    threshold_aggs = (
        struct(
            lit(percent).alias("threshold_percent"),
            F.sum(f"from_{percent}").alias("mentions"),
            count_if(col(f"from_{percent}") > 0).alias("messages"),
        )
        for percent in threshold_pcts
    )
    per_product = per_message.groupBy("product").agg(
        array(*threshold_aggs).alias("steps")
    )
    rank = F.rank().over(
        Window.partitionBy("threshold_percent").orderBy(desc("mentions"))
    )
    return per_product.select("product", inline("steps")).withColumn("place", rank)


def get_top_products_per_keyword(
    keywords: DataFrame, messages: DataFrame, detections: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top products among the messages that contain each lowercased keyword (`needle`).

    Only messages with at least one detection are searched, so `share` is relative to those that match the keyword.
    """
    labelled_messages = messages.select("id", "message").join(
        collect_product_sets(detections), "id"
    )
    matches = match_substrings(
        labelled_messages, "message", keywords
    ).withColumnRenamed("needle", "keyword")
    counts = count_messages_per_product(matches, "keyword")
    shares = counts.withColumn("share", col("messages") / col("labelled_messages"))
    ranked = top_n_per_group(shares, ["keyword"], [desc("messages"), "product"], limit)
    return ranked.select("keyword", "place", "product", "messages", "share")
