"""Build the reports as nested documents, one per row, ready to be served as JSON.

Array sizes are bounded by the report's limit or by the number of calendar days. Only the activity
document at timestamp grain grows with the channel's message count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get_json_object,
    lit,
    sort_array,
    struct,
    to_json,
)

from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import utc_midnight
from feedmart.reports import core

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
}


def _collect_ordered_list(sort_key: Column, *fields: str) -> Column:
    return sort_array(collect_list(struct(sort_key, struct(*fields).alias("item"))))[
        "item"
    ]


def top_products_document(
    detections: DataFrame, limit: int = core.DEFAULT_PRODUCT_LIMIT
) -> DataFrame:
    """Build the top products document: {items: [{product, mentions}]}."""
    items = _collect_ordered_list(col("place"), "product", "mentions")
    return core.top_products(detections, limit).agg(items.alias("items"))


def activity_documents(messages: DataFrame, grain: str = "day") -> DataFrame:
    """Build one activity document per channel: {channel, points: [{date, messages}]}, with null dates last.

    With the grain 'timestamp' there is one point per distinct posting time, labelled with its day.
    """
    counts = (
        messages.filter(all_not_null("channel"))
        .groupBy("channel", core.activity_bucket(grain).alias("bucket"))
        .agg(count("*").alias("messages"))
        .withColumn("date", utc_midnight("bucket"))
    )
    points = _collect_ordered_list(
        struct(col("bucket").isNull(), "bucket"), "date", "messages"
    )
    return counts.groupBy("channel").agg(points.alias("points"))


def activity_document(
    messages: DataFrame, channel: str, grain: str = "day"
) -> DataFrame:
    """Build the activity document for one channel. Raises ChannelNotFoundError if it has no messages."""
    return activity_documents(
        core.filter_channel_messages(messages, channel, must_exist=True), grain
    )


def search_document(
    messages: DataFrame,
    keyword: str,
    limit: int = core.DEFAULT_SEARCH_LIMIT,
    literal: bool = False,
) -> DataFrame:
    """Build the search document: {query, results: [{message_id, channel, text, date}]}."""
    results = _collect_ordered_list(
        col("place"), "message_id", "channel", "text", "date"
    )
    matches = core.search_messages(messages, keyword, limit, literal)
    return matches.agg(lit(keyword).alias("query"), results.alias("results"))


def serialize_to_json(documents: DataFrame) -> DataFrame:
    """Serialize each row as compact JSON in a `body` column, keeping null fields and formatting timestamps in UTC."""
    return documents.select(to_json(struct("*"), _JSON_OPTIONS).alias("body"))


def publish_reports(
    messages: DataFrame, detections: DataFrame, keyword: str, root: str
) -> DataFrame:
    """Overwrite the three reports under `root`, each as a subdirectory of JSON Lines files.

    Returns the `report`, `subject` and `body` of every document as written.
    """

    def publish(report: str, documents: DataFrame, subject: Column) -> DataFrame:
        documents.write.mode("overwrite").options(**_JSON_OPTIONS).json(
            f"{root}/{report}"
        )
        written = messages.sparkSession.read.text(f"{root}/{report}").toDF("body")
        return written.select(
            lit(report).alias("report"), subject.alias("subject"), "body"
        )

    products = publish("top_products", top_products_document(detections), lit("all"))
    activity = publish(
        "channel_activity",
        activity_documents(messages),
        get_json_object("body", "$.channel"),
    )
    search = publish(
        "search_messages", search_document(messages, keyword), lit(keyword)
    )
    return products.union(activity).union(search)
