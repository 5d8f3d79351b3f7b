"""Compare product prices across channels, using the price in a post's text and the product detected in its image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, replace, when

from feedmart.analytics.products import get_primary_products
from feedmart.functions.nulls import all_not_null
from feedmart.operators.joins import prepare_lookup
from feedmart.operators.ordering import exact_summary_stats
from feedmart.storage import materialize

_PRICE_PATTERN = r"(?i)price: *([0-9][0-9,]*(?:\.[0-9]+)?)"
_PRICE_UPPER_BOUND = 1_000_000_000


def extract_price(text: Column) -> Column:
    """Parse the first number after `price:`, ignoring commas. Return null if it is missing or out of range."""
    price = replace(regexp_extract(text, _PRICE_PATTERN, 1), lit(",")).try_cast(
        "double"
    )
    return when((price > 0) & (price < _PRICE_UPPER_BOUND), price)


def compare_prices(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Compute the `offers` count, min, median and max price, and `price_index` per product and channel.

    The index is the channel's median divided by the product's overall median. Reposts are not deduplicated.
    """
    prices = messages.select(
        col("id").alias("message_id"),
        "channel",
        extract_price(col("message")).alias("price"),
    )
    offers = prices.filter(all_not_null("channel", "price")).join(
        get_primary_products(detections), "message_id"
    )
    offers = materialize(
        offers.select(col("label").alias("product"), "channel", "price")
    )
    market_prices = exact_summary_stats(offers, ["product"], "price").select(
        "product", col("median").alias("market_price")
    )
    return (
        exact_summary_stats(offers, ["product", "channel"], "price")
        .join(prepare_lookup(market_prices), "product")
        .select(
            "product",
            "channel",
            col("count").alias("offers"),
            *(col(stat).alias(f"{stat}_price") for stat in ("min", "median", "max")),
            (col("median") / col("market_price")).alias("price_index"),
        )
    )
