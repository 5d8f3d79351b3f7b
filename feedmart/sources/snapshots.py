"""The message lake file format: `<yyyy-MM-dd>/<channel>.json`, each file holding one JSON array of messages.

Elements are validated as VARIANT, because a typed `from_json` cannot distinguish a missing key from a null and
silently coerces types. VARIANT values have a size limit, so a whole file is never parsed into a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from feedmart.functions.lambdas import let
from feedmart.functions.nulls import all_not_null
from feedmart.functions.paths import scrape_date
from feedmart.functions.times import format_iso_time, parse_iso_time
from feedmart.sources.feed import SNAPSHOT_KEY

# Message keys and their JSON types. All except id are nullable; only id and date must be present.
MESSAGE_FIELDS = {
    "id": "BIGINT",
    "date": "STRING",
    "message": "STRING",
    "from_id": "BIGINT",
    "chat_id": "BIGINT",
    "media": "BOOLEAN",
}

# Validation failures in priority order. A file is reported under the first reason that applies to any element.
REJECTION_REASONS = ("not_array", "bad_id", "bad_date", "bad_field")

_ELEMENT_TYPE = f"struct<{', '.join(f'{name}: variant' for name in MESSAGE_FIELDS)}>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_snapshot_path(path: Column) -> dict[str, Column]:
    """Extract `scrape_date` and `channel` from a path. Both are null unless it is a snapshot path."""
    channel = regexp_extract(path, r"\A[^/]+/([^/]+)\.json\z", 1)
    day = scrape_date(path)
    is_snapshot = (channel != "") & day.isNotNull()
    return {
        "scrape_date": when(is_snapshot, day),
        "channel": when(is_snapshot, channel),
    }


def encode_snapshots(messages_df: DataFrame) -> DataFrame:
    """Serialize messages to one row of JSON `content` per snapshot `part`. The part size bounds each array."""
    element = struct(
        *(
            format_iso_time(name).alias(name) if name == "date" else name
            for name in MESSAGE_FIELDS
        )
    )
    sorted_elements = sort_array(
        collect_list(struct("element_no", element.alias("element")))
    )["element"]
    content = to_json(sorted_elements, {"ignoreNullFields": "false"})
    return messages_df.groupBy(*SNAPSHOT_KEY, "part").agg(content.alias("content"))


def _parse_json_array(content: Column) -> Column:
    """Parse a JSON array into its elements, returning null for any other text.

    Spark stops reading after the first JSON value. To detect trailing text, the content is parsed as the first
    of two array items; the second, a sentinel holding the content's hash, is only reached if there is none.
    """
    sentinel = xxhash64(content)
    wrapped_json = concat(
        lit("["),
        try_validate_utf8(content),
        lit(",["),
        sentinel.cast("string"),
        lit("]]"),
    )

    def extract_elements(arrays: Column) -> Column:
        has_sentinel = (
            try_variant_get(get(get(arrays, 1), 0), "$", "bigint") == sentinel
        )
        return when(
            has_sentinel,
            transform(
                arrays[0], lambda element: try_variant_get(element, "$", _ELEMENT_TYPE)
            ),
        )

    return let(
        from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        extract_elements,
    )


def _typed(element: Column) -> Column:
    """Cast an element's values to their declared types (null on failure) and record each key's JSON type."""
    values = {
        name: try_variant_get(element[name], "$", data_type)
        for name, data_type in MESSAGE_FIELDS.items()
    }
    values["date"] = parse_iso_time(values["date"])
    return struct(
        element.isNotNull().alias("is_object"),
        struct(*(value.alias(name) for name, value in values.items())).alias("values"),
        struct(
            *(schema_of_variant(element[name]).alias(name) for name in MESSAGE_FIELDS)
        ).alias("types"),
    )


def _rejection_reason_index(element: Column) -> Column:
    """Return the index in `REJECTION_REASONS` of a typed element's first failed check, or null if it is valid."""
    types = element["types"]
    values = element["values"]
    is_timestamp = (types["date"] == "STRING") & values["date"].isNotNull()
    has_type_mismatch = lit(False)
    for name, data_type in MESSAGE_FIELDS.items():
        has_type_mismatch |= ~types[name].isin(data_type, "VOID")
    return (
        when(~element["is_object"], REJECTION_REASONS.index("not_array"))
        .when(~types["id"].eqNullSafe("BIGINT"), REJECTION_REASONS.index("bad_id"))
        .when(
            ~(is_timestamp | (types["date"] == "VOID")).eqNullSafe(True),
            REJECTION_REASONS.index("bad_date"),
        )
        .when(has_type_mismatch, REJECTION_REASONS.index("bad_field"))
    )


def _messages(elements: Column, content: Column) -> Column:
    """Return the values of typed elements, with each message's text parsed separately by `from_json`.

    VARIANT decodes strings in the JVM's default charset, which corrupts them on hosts without a UTF-8 locale.
    """
    texts = from_json(content, "array<struct<message: string>>")["message"]
    return zip_with(
        elements["values"],
        texts,
        lambda values, text: values.withField("message", text),
    )


def parse_snapshots(files_df: DataFrame) -> DataFrame:
    """Replace each file's `content` with a `status` and, if that is ok, its `elements` count and `messages`.

    One invalid element rejects the whole file, with one of `REJECTION_REASONS` as the status. Files without
    a `channel` are not snapshots; they are not parsed and get the status ignored.
    """
    content = col("content")
    typed_elements = col("_typed")
    is_snapshot = col("channel").isNotNull()
    is_ok = col("status") == "ok"
    reason = get(
        lit(list(REJECTION_REASONS)),
        array_min(transform(typed_elements, _rejection_reason_index)),
    )
    status = (
        when(~is_snapshot, "ignored")
        .when(typed_elements.isNull(), "not_array")
        .otherwise(reason)
    )
    return (
        files_df.withColumn(
            "_typed", when(is_snapshot, transform(_parse_json_array(content), _typed))
        )
        .withColumn("status", coalesce(status, lit("ok")))
        .withColumn("elements", when(is_ok, array_size(typed_elements).cast("bigint")))
        .withColumn("messages", when(is_ok, _messages(typed_elements, content)))
        .drop("content", "_typed")
    )


def validate_snapshots(files_df: DataFrame) -> DataFrame:
    """Validate files given by `path` and `content`, returning each one's status and element count."""
    parsed_df = parse_snapshots(files_df.withColumns(parse_snapshot_path(col("path"))))
    return parsed_df.select("path", "scrape_date", "channel", "status", "elements")


def explode_snapshot_messages(
    parsed_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per message in the valid files, with its source file's metadata and any `passthrough_cols`."""
    source_cols = ["scrape_date", "channel", *passthrough_cols]
    # A plain explode would make Spark add a filter that parses every file a second time.
    exploded_df = parsed_df.select(
        "path",
        *source_cols,
        posexplode_outer("messages").alias("element_no", "element"),
    )
    valid_df = exploded_df.filter(all_not_null("element_no"))
    return valid_df.select(
        col("path").alias("file_path"), "element_no", *source_cols, "element.*"
    )


def get_rejected_snapshots(parsed_df: DataFrame) -> DataFrame:
    """Return the `path` and rejection `reason` of every snapshot that cannot be loaded."""
    return parsed_df.filter(col("status").isin(*REJECTION_REASONS)).select(
        "path", col("status").alias("reason")
    )
