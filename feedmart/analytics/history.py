"""Change history for messages and channels: edits, deletions and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lead, lit, when

from feedmart.functions.nulls import all_not_null
from feedmart.operators.joins import prepare_lookup
from feedmart.operators.ordering import OrderedGroups
from feedmart.operators.ranking import first_per_group
from feedmart.storage import materialize


def build_edit_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of message text, with each version valid from its first scrape until the next version.

    Reverting to an earlier text starts a new version. After deduplication, a message has at most one
    snapshot per collector run, which keeps window partitions small.
    """
    scrape_window = Window.partitionBy("channel", "id").orderBy("scraped_at")
    is_first = lag("scraped_at").over(scrape_window).isNull()
    is_edit = ~col("message").eqNullSafe(lag("message").over(scrape_window))
    return (
        feed.select("channel", "id", "scraped_at", "message")
        .distinct()
        .withColumn("starts_version", is_first | is_edit)
        .withColumn(
            "version_no", count_if("starts_version").over(scrape_window).cast("int")
        )
        .groupBy("channel", "id", "version_no", "message")
        .agg(count("*").alias("sightings"), F.min("scraped_at").alias("valid_from"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("channel", "id").orderBy("version_no")
            ),
        )
    )


def find_deleted_messages(feed: DataFrame) -> DataFrame:
    """Find messages missing from the channel's next scrape even though that scrape included older messages."""
    scrape_window = Window.partitionBy("channel").orderBy("scraped_at")
    next_scrapes = (
        feed.groupBy("channel", "scraped_at")
        .agg(F.min("date").alias("oldest"))
        .select(
            "channel",
            "scraped_at",
            lead("scraped_at").over(scrape_window).alias("missing_at"),
            lead("oldest").over(scrape_window).alias("reached_back_to"),
        )
    )
    snapshots = feed.select("channel", "id", "date", "message", "scraped_at")
    return (
        first_per_group(snapshots, ["channel", "id"], [desc("scraped_at")])
        .join(prepare_lookup(next_scrapes), ["channel", "scraped_at"])
        .filter(col("reached_back_to") < col("date"))
        .select(
            "channel",
            "id",
            "date",
            "message",
            col("scraped_at").alias("last_seen_at"),
            "missing_at",
        )
    )


def build_name_history(messages: DataFrame) -> DataFrame:
    """Return one row per period in which a chat was loaded under the same name; the current period is open-ended.

    Most chats are never renamed and need only an aggregation, so only messages from renamed chats are sorted.
    """
    chat_messages = messages.select("chat_id", "loaded_at", "id", "channel").filter(
        all_not_null("chat_id", "channel")
    )
    period_aggs = [count("*").alias("messages"), F.min("loaded_at").alias("valid_from")]
    chat_names = materialize(
        chat_messages.groupBy("chat_id", "channel").agg(*period_aggs)
    )
    renamed_chats = prepare_lookup(
        chat_names.groupBy("chat_id").count().filter(col("count") > 1)
    )
    unchanged_chats = chat_names.join(renamed_chats, "chat_id", "left_anti").withColumn(
        "period_no", lit(1)
    )

    is_period_end = (col("channel") != col("next.channel")).eqNullSafe(True)
    ordered = (
        OrderedGroups.of(
            chat_messages.join(renamed_chats, "chat_id", "left_semi"),
            ["chat_id"],
            ["loaded_at", "id"],
        )
        .with_next("next", ["channel", "loaded_at"])
        .with_sums(is_period_end.cast("int"), before="renames")
    )
    return (
        ordered.rows.groupBy(
            "chat_id", (col("renames") + 1).cast("int").alias("period_no"), "channel"
        )
        .agg(
            *period_aggs,
            F.max(when(is_period_end, col("next.loaded_at"))).alias("valid_to"),
        )
        .unionByName(unchanged_chats, allowMissingColumns=True)
    )
