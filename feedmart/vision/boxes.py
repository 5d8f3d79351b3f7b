"""Post-process a network's candidate bounding boxes into detections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    greatest,
    isnan,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from feedmart.functions.nulls import all_not_null
from feedmart.operators.joins import broadcast_if_small, join_null_safe
from feedmart.operators.ranking import top_n_per_group
from feedmart.storage import materialize, materialize_with_metrics

MIN_CONFIDENCE = 0.25

CORNER_COLUMNS = ("x1", "y1", "x2", "y2")


@dataclass(frozen=True)
class NmsConfig:
    """Non-maximum suppression (NMS) thresholds. `wave_size` is the per-image batch size and does not affect results."""

    min_confidence: float = MIN_CONFIDENCE
    max_overlap: float = 0.7
    max_boxes: int = 300
    wave_size: int = 1000


def non_max_suppression(
    boxes: DataFrame,
    image_keys: Sequence[str] = ("message_id",),
    limits: NmsConfig = NmsConfig(),
) -> DataFrame:
    """Apply greedy non-maximum suppression per image and class, numbering the kept boxes by `box_no`.

    Candidates are processed in descending score order and dropped if their IoU with a kept box of the same
    class exceeds `max_overlap`. This is sequential, so each image's top `wave_size` candidates are processed
    in one task. Any others are filtered against the kept boxes in parallel and passed to the next round,
    until the image reaches `max_boxes` or has no candidates left. The result is exact for any number of candidates.
    """
    valid_boxes = boxes.filter(
        (col("score") > limits.min_confidence)
        & ~isnan("score")
        & (col("x2") > col("x1"))
        & (col("y2") > col("y1"))
    )
    sortable_box = struct((-col("score")).alias("rank"), "class_id", *CORNER_COLUMNS)
    candidates = valid_boxes.select(*image_keys, sortable_box.alias("box")).distinct()
    kept_boxes = candidates.select(*image_keys, array("box").alias("kept")).limit(0)
    round_results = []
    while True:
        round_df = _run_nms_round(candidates, kept_boxes, image_keys, limits)
        round_df, metrics = materialize_with_metrics(
            round_df, unfinished=count("resume_after")
        )
        round_results.append(round_df)
        if not metrics["unfinished"]:
            break
        pending_images = broadcast_if_small(
            round_df.filter(all_not_null("resume_after"))
        )
        is_eligible = (col("box") > col("resume_after")) & ~_is_suppressed(
            col("box"), col("kept"), limits
        )
        remaining = join_null_safe(
            candidates, pending_images, image_keys, "inner"
        ).filter(is_eligible)
        candidates = materialize(remaining.select(*image_keys, "box"))
        kept_boxes = pending_images.select(*image_keys, "kept")

    exploded = reduce(DataFrame.unionByName, round_results).select(
        "*", posexplode("kept").alias("position", "box")
    )
    return exploded.filter(col("position") >= col("kept_earlier")).select(
        *image_keys,
        (col("position") + 1).alias("box_no"),
        "box.class_id",
        (-col("box.rank")).alias("score"),
        *(f"box.{corner}" for corner in CORNER_COLUMNS),
    )


def _run_nms_round(
    candidates: DataFrame,
    kept_boxes: DataFrame,
    image_keys: Sequence[str],
    limits: NmsConfig,
) -> DataFrame:
    """Return each image's `kept` boxes after one round, its prior count (`kept_earlier`) and `resume_after` cursor."""

    def keep_unless_suppressed(kept: Column, box: Column) -> Column:
        is_dropped = (size(kept) >= limits.max_boxes) | _is_suppressed(
            box, kept, limits
        )
        return when(is_dropped, kept).otherwise(concat(kept, array(box)))

    top_candidates = top_n_per_group(candidates, image_keys, ["box"], limits.wave_size)
    batches = top_candidates.groupBy(*image_keys).agg(
        sort_array(collect_list("box")).alias("wave")
    )
    box_array_type = batches.schema["wave"].dataType.simpleString()
    previously_kept = coalesce(
        col("kept").cast(box_array_type), array().cast(box_array_type)
    )
    may_have_more = (size("wave") == limits.wave_size) & (
        size("kept") < limits.max_boxes
    )
    return (
        join_null_safe(batches, kept_boxes, image_keys, "left")
        .withColumn("kept_earlier", size(previously_kept))
        .withColumn("kept", aggregate("wave", previously_kept, keep_unless_suppressed))
        .withColumn("resume_after", when(may_have_more, array_max("wave")))
        .drop("wave")
    )


def _is_suppressed(box: Column, kept: Column, limits: NmsConfig) -> Column:
    return exists(
        kept,
        lambda other: (other["class_id"] == box["class_id"])
        & (_iou(box, other) > limits.max_overlap),
    )


def _iou(a: Column, b: Column) -> Column:
    """Compute the intersection over union (IoU) of two boxes."""

    def area(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
        return greatest(x2.cast("double") - x1, lit(0.0)) * greatest(
            y2.cast("double") - y1, lit(0.0)
        )

    intersection = area(
        greatest(a.x1, b.x1), greatest(a.y1, b.y1), least(a.x2, b.x2), least(a.y2, b.y2)
    )
    return intersection / (
        area(a.x1, a.y1, a.x2, a.y2) + area(b.x1, b.y1, b.x2, b.y2) - intersection
    )


def add_class_labels(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each box's label as `object_class` (null for an unknown class) and rename `score` to `confidence`."""
    labels = broadcast_if_small(
        classes.select("class_id", col("label").alias("object_class"))
    )
    return boxes.join(labels, "class_id", "left").withColumnRenamed(
        "score", "confidence"
    )
