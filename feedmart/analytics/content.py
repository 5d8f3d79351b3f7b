"""Message text analytics: hashtags, linked hosts and term frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lower,
    posexplode,
    size,
)

from feedmart.functions import text
from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import utc_month
from feedmart.operators.ranking import top_n_per_group
from feedmart.storage import materialize_with_metrics


def get_top_hashtags_by_month(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top hashtags per UTC month by message count, with their distinct channel counts."""
    counts = (
        messages.filter(all_not_null("date"))
        .filter(col("message").contains("#"))
        .withColumn("hashtag", explode(text.hashtags("message")))
        .groupBy(utc_month("date").alias("month_start"), "hashtag")
        .agg(count("*").alias("messages"), count_distinct("channel").alias("channels"))
    )
    ranked = top_n_per_group(
        counts, ["month_start"], [desc("messages"), "hashtag"], limit
    )
    return ranked.select("month_start", "place", "hashtag", "messages", "channels")


def aggregate_linked_hosts(messages: DataFrame) -> DataFrame:
    """Count links, messages and channels per linked host, with first-seen and last-seen timestamps."""
    # Append each message's distinct hosts to its full host list to count messages without shuffling their ids.
    exploded_hosts = (
        messages.filter(col("message").contains("://"))
        .select("channel", "date", text.link_hosts("message").alias("hosts"))
        .select(
            "*",
            posexplode(concat("hosts", array_distinct("hosts"))).alias(
                "position", "host"
            ),
        )
    )
    is_link = col("position") < size("hosts")
    return exploded_hosts.groupBy("host").agg(
        count_if(is_link).alias("links"),
        count_if(~is_link).alias("messages"),
        count_distinct("channel").alias("channels"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    )


def find_frequent_terms(
    messages: DataFrame, inverse_min_support: int = 500
) -> DataFrame:
    """Return terms with a relative frequency of at least 1 / `inverse_min_support`, with their `occurrences`.

    Counts are exact. Map-side partial aggregation makes the shuffle scale with vocabulary size rather than
    text volume.
    """
    word_counts = (
        messages.select(explode(text.words("message")).alias("word"))
        .groupBy("word")
        .count()
    )
    term_counts, metrics = materialize_with_metrics(
        word_counts.groupBy(lower("word").alias("term")).agg(
            F.sum("count").alias("occurrences")
        ),
        words=F.sum("occurrences"),
    )
    return term_counts.filter(
        col("occurrences") * inverse_min_support >= (metrics["words"] or 0)
    )
