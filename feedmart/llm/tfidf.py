"""Match passages to labelled templates by the cosine of sparse TF-IDF vectors, with built-in functions only.

A vector is a set of rows, one per term, and the dot products are a join on the term. Terms are words and pairs of
neighbouring words. Their weights come from the templates, so a passage gets the same match in any corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from feedmart.functions.lambdas import let
from feedmart.llm.columns import text_digest
from feedmart.operators.joins import prepare_lookup
from feedmart.storage import materialize_with_metrics


def find_nearest_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """The `label` and `cosine` of the template nearest to each distinct `passage`, a key that has a `text`.

    Templates have a `label` and a `text`. Cosines are rounded to nine places, and the first label wins a tie.
    A passage that shares no term with any template gives no row.
    """
    templates, totals = materialize_with_metrics(
        templates.select("label", "text").dropna().distinct(), templates=count("*")
    )
    # Terms that no template has get the highest weight: they make a passage less like all of them.
    rarity = log((1 + totals["templates"]) / (1 + zeroifnull("holders"))) + 1

    def unit_vectors(counts: DataFrame, key: str) -> DataFrame:
        weight = (1 + log("count")) * rarity
        norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
        return counts.join(holders, "term", "left").select(
            key, "term", (weight / norm).alias(f"{key}_weight")
        )

    keyed = templates.select(
        struct("label", text_digest("text").alias("digest")).alias("template"), "text"
    )
    template_counts = _count_terms(keyed, "template")
    holders = prepare_lookup(
        template_counts.groupBy("term").agg(count("*").alias("holders"))
    )
    postings = prepare_lookup(unit_vectors(template_counts, "template"))

    cosines = (
        unit_vectors(_count_terms(passages, "passage"), "passage")
        .join(postings, "term")
        .groupBy("passage", "template")
        .agg(
            F.round(F.sum(col("passage_weight") * col("template_weight")), 9).alias(
                "cosine"
            )
        )
    )
    nearest = min_by("template.label", struct(-col("cosine"), "template.label"))
    return cosines.groupBy("passage").agg(
        nearest.alias("label"), F.max("cosine").alias("cosine")
    )


def _count_terms(texts: DataFrame, key: str) -> DataFrame:
    # Texts are dealt out by key before they are exploded. All later steps group by that key and need no shuffle.
    terms = texts.repartition(key).select(
        key, explode(_extract_terms(col("text"))).alias("term")
    )
    return terms.groupBy(key, "term").count()


def _extract_terms(text: Column) -> Column:
    """Spelling variants are unified: `licence` is `license`, and version `2.0` is version `2`."""
    unified = regexp_replace(
        replace(lower(text), lit("licenc"), lit("licens")), r"(?<=\d)\.0(?!\d)", ""
    )

    def with_pairs(words: Column) -> Column:
        pairs = transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        )
        return concat(words, array_compact(pairs))

    return let(regexp_extract_all(unified, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0), with_pairs)
