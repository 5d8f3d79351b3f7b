"""Staging layer: filter out empty raw messages and add URL, hashtag and mention flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

STAGED_MESSAGES_SCHEMA = (
    "id bigint, date timestamp, message_text string, from_id bigint, chat_id bigint, media boolean, "
    "channel string, file_path string, loaded_at timestamp, message_text_clean string, "
    "has_url boolean, has_hashtag boolean, has_mention boolean"
)

# These columns must be non-null to resolve a staged message's dimension keys.
REQUIRED_COLUMNS = ("date", "chat_id", "channel")

# The model is defined as SQL expressions so that the catalog view and the DataFrame function can share it.
_HAS_CONTENT_SQL = "message <> '' OR media"
_STAGING_SELECT_EXPRS = (
    "id",
    "date",
    "message AS message_text",
    "from_id",
    "chat_id",
    "media",
    "channel",
    "file_path",
    "loaded_at",
    "coalesce(message, '') AS message_text_clean",
    "coalesce(message RLIKE '(?i)http', false) AS has_url",
    "coalesce(contains(message, '#'), false) AS has_hashtag",
    "coalesce(contains(message, '@'), false) AS has_mention",
)


def has_content() -> Column:
    """Return whether a raw message has text or media. Whitespace counts as text, and null `media` as no media."""
    return coalesce(expr(_HAS_CONTENT_SQL), lit(False))


def stage_messages(messages: DataFrame) -> DataFrame:
    """Return non-empty messages with their flags. Text is not trimmed or normalised, and flags are never null."""
    return messages.filter(_HAS_CONTENT_SQL).selectExpr(*_STAGING_SELECT_EXPRS)


def build_staging_sql(raw_table: str) -> str:
    """Return the SQL equivalent of `stage_messages` for a catalog table."""
    return f"SELECT {', '.join(_STAGING_SELECT_EXPRS)} FROM {raw_table} WHERE {_HAS_CONTENT_SQL}"


def lacks_text_and_media(text_col: str) -> Column:
    """Return whether the text is null or empty and `media` is false. Rows with null `media` are not flagged."""
    return (coalesce(text_col, lit("")) == "") & col("media").eqNullSafe(False)


def find_empty_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that staging drops, flagging those that also fail the text-or-media rule."""
    fails_rule = lacks_text_and_media("message").alias("fails_rule")
    return messages.filter(~has_content()).select("id", "channel", "date", fails_rule)


def missing_key_reason() -> Column:
    """Return a reason code for the first null required column (e.g. `null_date`), or null if all are set."""
    return coalesce(
        *(when(col(column).isNull(), f"null_{column}") for column in REQUIRED_COLUMNS)
    )
