"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import utc_month

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_distinct_senders(
    messages: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Count messages and estimate distinct `senders` over a cube of channel and month.

    A null `channel` or `month_start` marks a rollup row. HyperLogLog sketches are built once and then merged,
    so each sender counts once per row. The default sketch size has a standard error of about 0.8%.
    """
    sketches = (
        messages.filter(all_not_null("from_id", "channel", "date"))
        .groupBy("channel", utc_month("date").alias("month_start"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("from_id", log2_registers).alias("sketch"),
        )
    )
    return sketches.cube("channel", "month_start").agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("senders"),
    )


def estimate_confidence_quantiles(
    detections: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p10, p50 and p90 of valid confidence scores per class and month, for drift monitoring."""
    quantiles = percentile_approx(
        "confidence", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        detections.filter(col("confidence").between(0, 1))
        .groupBy("object_class", utc_month("detected_at").alias("month_start"))
        .agg(
            count("*").alias("detections"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
