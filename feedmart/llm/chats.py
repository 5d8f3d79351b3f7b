"""Turn chat logs into training texts, with built-in functions only.

A service that logs the whole history with every request leaves each conversation many times, a little longer each
time. Rolling hashes over the turns show which logged conversations are the beginning of another, an anti-join drops
them, and only the rest are rendered.

Logs are *turns*: rows of `conv_id`, an integer `turn`, `role` and `text`. Other columns are ignored. Only the order
of turn numbers matters. Turns without a number come last, and ties go by role and then by a digest of the text.
Repeated rows count once. A null text is empty, a null role is `unknown`, and a null id is an id like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from feedmart.llm.columns import null_to_empty, text_digest
from feedmart.operators.joins import join_null_safe, prepare_lookup
from feedmart.operators.ordering import OrderedGroups
from feedmart.storage import scratch_table

_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, its role, `role_end`, its text, `turn_end` and `separator`."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """`conv_id`, `n_turns` and `n_copies` of the conversations that no longer one begins with.

    Turns are compared by role and text. Of equal conversations the smallest id stays, and `n_copies` counts them.
    Branches from a common beginning all stay. Only hashes are shuffled, and a conversation of any length is spread
    over as many tasks as it needs. No rows give no rows.
    """
    return _select_maximal_conversations(_compute_prefix_hashes(turns))


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the `maximal_conversations`: their three columns, `part`, `text` and `trained_spans`.

    The spans cover the text and the end marker of the turns that a model should learn to write. So that no row
    grows without bound, every `part_turns` turns of a conversation form a part of their own, however they are
    numbered. Joined in order, the parts are the whole conversation; most have only part 0.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    prefixes = _compute_prefix_hashes(turns)
    turns_before = col("n_turns") - 1
    placed = prefixes.withColumn(
        "part", call_function("div", turns_before, lit(part_turns))
    )
    all_parts = placed.filter(turns_before % part_turns == 0).select("conv_id", "part")
    # Structs are equal even where a field is null, and the partitioning of a join on one serves the grouping too.
    part_key = struct("conv_id", zeroifnull("part").alias("part")).alias("part_key")
    maximal = join_null_safe(
        _select_maximal_conversations(prefixes), all_parts, ["conv_id"], "inner"
    )
    wanted = scratch_table(maximal.select(part_key, "n_turns", "n_copies"))

    later_turns = prepare_lookup(
        placed.filter(col("part") > 0).select("turn_key", "part")
    )
    parts = (
        _normalize_turns(turns)
        .withColumn("turn_key", _turn_key())
        .join(later_turns, "turn_key", "left")
        .select(part_key, struct(*_TURN_SORT_COLUMNS, "text").alias("turn"))
        .join(wanted, "part_key")
        .groupBy(*wanted.columns)
        .agg(sort_array(collect_set("turn")).alias("turns"))
    )

    def written(turn: Column) -> Column:
        return concat(
            _render_turn_header(turn, template),
            turn["text"],
            lit(template.turn_end + template.separator),
        )

    return parts.select(
        "part_key.conv_id",
        "n_turns",
        "n_copies",
        "part_key.part",
        array_join(transform("turns", written), "").alias("text"),
        _compute_loss_spans(col("turns"), template).alias("trained_spans"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_digest("text").alias("digest"),
        null_to_empty("text").alias("text"),
    )


def _turn_key() -> Column:
    return struct("conv_id", "turn", "role", "digest")


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each `turn_key`, the hash of its conversation up to there, and whether that `prefix` `is_whole`.

    The hash is the sum of an 88-bit hash of every turn with its position. Unlike a chained hash, a sum can be
    rolled over blocks of turns independently and carried across their borders.
    """
    ordered = OrderedGroups.of(
        _normalize_turns(turns).drop("text").distinct(), ["conv_id"], _TURN_SORT_COLUMNS
    )
    numbered = ordered.with_sums(lit(1), before="turns_before", after="turns_after")
    high, low = (
        xxhash64(lit(half), "turns_before", "role", "digest")
        for half in ("high", "low")
    )
    turn_hash = high.cast("decimal(19,0)") * (1 << 24) + pmod(low, 1 << 24)
    return scratch_table(
        numbered.with_sums(turn_hash, before="hash_before").rows.select(
            "conv_id",
            _turn_key().alias("turn_key"),
            (col("hash_before") + turn_hash).alias("prefix"),
            (col("turns_before") + 1).alias("n_turns"),
            (col("turns_after") == 0).alias("is_whole"),
        )
    )


def _select_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    whole = prefixes.filter("is_whole").groupBy("prefix", "n_turns")
    distinct = whole.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    continued = prefixes.filter(~col("is_whole")).select("prefix", "n_turns").distinct()
    return distinct.join(continued, ["prefix", "n_turns"], "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.turn_start), turn["role"], lit(template.role_end))


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def advance(so_far: Column, turn: Column) -> Column:
        start = so_far["position"] + length(_render_turn_header(turn, template))
        end = start + length(turn["text"]) + len(template.turn_end)
        longer = array_append(
            so_far["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"].isin(*template.trained_roles), longer).otherwise(
            so_far["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("position"), spans.alias("spans")
        )

    no_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    beginning = struct(lit(0).cast("bigint").alias("position"), no_spans.alias("spans"))
    return aggregate(turns, beginning, advance)["spans"]
