"""Graph analytics on channels linked by mentions or by shared names and chat ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
)

from feedmart.functions.nulls import all_not_null
from feedmart.functions.text import handles
from feedmart.operators import graphs
from feedmart.operators.joins import prepare_lookup
from feedmart.storage import materialize


def _get_stored_channels(messages: DataFrame) -> DataFrame:
    return (
        messages.select(lower("channel").alias("node"))
        .filter(all_not_null("node"))
        .distinct()
    )


def _build_mention_edges(messages: DataFrame) -> DataFrame:
    """Build edges from each lowercased channel to the other handles it mentions, weighted by message count."""
    return (
        messages.filter(col("message").contains("@"))
        .select(
            lower("channel").alias("source"),
            explode(handles("message")).alias("target"),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def _with_stored_flag(df: DataFrame, handle_col: str, messages: DataFrame) -> DataFrame:
    stored = _get_stored_channels(messages).select(
        col("node").alias(handle_col), lit(True).alias("is_stored_channel")
    )
    return df.join(prepare_lookup(stored), handle_col, "left").fillna(
        False, "is_stored_channel"
    )


def mentions(messages: DataFrame) -> DataFrame:
    """Return channel-to-handle mention edges, flagging stored channels and mutual mentions."""
    pair_window = Window.partitionBy(
        least("source", "target"), greatest("source", "target")
    )
    return _with_stored_flag(_build_mention_edges(messages), "target", messages).select(
        col("source").alias("from_channel"),
        col("target").alias("to_handle"),
        col("weight").alias("messages"),
        "is_stored_channel",
        (count("*").over(pair_window) == 2).alias("is_mutual"),
    )


def compute_pagerank(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the mention graph, restricted to stored channels."""
    nodes = prepare_lookup(_get_stored_channels(messages))
    edges = materialize(
        _build_mention_edges(messages).join(
            nodes, col("target") == col("node"), "left_semi"
        )
    )
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("mentioned_by")
    )
    scores = graphs.page_rank(nodes, edges, iterations, damping)
    return (
        scores.join(in_degrees, "node", "left")
        .fillna(0, "mentioned_by")
        .withColumnRenamed("node", "channel")
    )


def compute_discovery_hops(messages: DataFrame, channel: str) -> DataFrame:
    """Compute hop counts to all handles reachable from `channel` via mentions, as candidates for collection."""
    start_node = messages.sparkSession.range(1).select(
        lower(lit(channel)).alias("node")
    )
    distances = graphs.shortest_path_lengths(
        start_node, materialize(_build_mention_edges(messages))
    )
    return _with_stored_flag(
        distances.withColumnRenamed("node", "handle"), "handle", messages
    )


def find_identity_groups(messages: DataFrame) -> DataFrame:
    """Group (channel, chat_id) pairs into connected components linked by renames and reused names.

    The graph includes only chats that share a name, each with an edge to the lowest chat id for that name.
    """
    pairs = materialize(
        messages.select("channel", "chat_id")
        .filter(all_not_null("channel", "chat_id"))
        .distinct()
    )
    shared_names = (
        pairs.groupBy("channel")
        .agg(F.min("chat_id").alias("target"), count("*").alias("chats"))
        .filter(col("chats") > 1)
    )
    edges = pairs.join(prepare_lookup(shared_names), "channel").select(
        col("chat_id").alias("source"), "target"
    )
    components = prepare_lookup(graphs.connected_components(edges))
    grouped = pairs.join(components, col("chat_id") == col("node"), "left").select(
        "channel", "chat_id", coalesce("component", "chat_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(
        count_distinct("channel").alias("group_names"),
        count_distinct("chat_id").alias("group_chats"),
    )
    return grouped.join(prepare_lookup(sizes), "group_id").select(
        *grouped.columns, "group_names", "group_chats"
    )
