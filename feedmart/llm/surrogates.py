"""Replace personal data by made-up values of the same type, with built-in functions only.

Surrogates are assigned to entities and not to mentions, for the whole corpus at once. An entity therefore reads the
same wherever and however it is spelt, and an address that a third of all documents hold is dealt with once.
Documents without personal data are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    zip_with,
)

from feedmart.llm.columns import null_to_empty
from feedmart.llm.personal_data import (
    GIVEN_NAME,
    to_entity_key,
    contains_pii,
    classify_pii,
    split_on_pii,
)
from feedmart.llm.surrogate_forms import generate_surrogate, match_mention_format
from feedmart.storage import scratch_table

_ENTITY_KEY = ["kind", "entity"]
_SURROGATES_TYPE = "array<struct<kind: string, surrogate: string>>"

_CANDIDATES_PER_PASS = 4
_PASSES_PER_LENGTH_INCREASE = 2
_MAX_PASSES = 40


def with_surrogates(documents: DataFrame, secret: str) -> DataFrame:
    """All documents with their personal data replaced, and the array `surrogates` of what was put in, in order.

    `split_at_mentions` says what is found. A name keeps its script, gender and capitals; a number its length,
    first digit, country code, separators and check digit's validity; an address its punctuation and classes of
    characters. `assign_surrogates` says what is guaranteed across the corpus.

    Ids are not read, so they may be null or repeated, and repeated rows get the same text. Texts of any length are
    read whole. One without personal data, null or empty too, stays as it is. No rows give no rows.

    Keep `secret` as safe as the originals; it shows in query plans. The originals lie in scratch space until the
    surrounding `scratch_scope` ends.
    """
    is_personal = contains_pii(col("text"))
    personal = scratch_table(
        documents.filter(is_personal).select(
            struct("*").withField("text", lit("")).alias("row"),
            split_on_pii(col("text")).alias("split"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    mention = col("mention")
    kind = col("kind")
    entity = col("entity")
    mentions = scratch_table(
        personal.select(
            "serial", posexplode("split.mentions").alias("position", "mention")
        )
        .withColumn("kind", classify_pii(mention))
        .withColumn("entity", to_entity_key(mention, kind))
    )
    spelt = struct(
        kind,
        match_mention_format(mention, kind, entity, col("surrogate")).alias(
            "surrogate"
        ),
    )
    by_document = (
        mentions.join(assign_surrogates(mentions, secret), _ENTITY_KEY)
        .groupBy("serial")
        .agg(
            sort_array(collect_list(struct("position", spelt.alias("spelt")))).alias(
                "in_order"
            )
        )
    )

    surrogates = col("in_order.spelt")
    woven = zip_with(
        "split.gaps",
        surrogates,
        lambda gap, new: concat(gap, null_to_empty(new["surrogate"])),
    )
    row = (
        col("row")
        .withField("text", array_join(woven, ""))
        .withField("surrogates", surrogates)
    )
    rewritten = (
        personal.join(by_document, "serial").select(row.alias("row")).select("row.*")
    )
    untouched = documents.filter(~is_personal).withColumn(
        "surrogates", array().cast(_SURROGATES_TYPE)
    )
    return untouched.union(rewritten)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """The `surrogate` of each distinct `kind` and `entity`.

    No two entities share a surrogate, and none receives the real value of any entity. Given names, which are few
    and identify nobody, are the exception to the second rule: they are exchanged among themselves.

    In each pass every waiting entity makes a few offers, derived from the secret and itself alone. Offers of a
    taken value are dropped, and a contested value goes to the earliest offer and then the first entity. So the
    result does not depend on partitioning, and differs between two corpora only where there was a collision.
    """
    if not secret:
        raise ValueError("surrogates need a secret that is not empty")
    waiting = scratch_table(entities.select(*_ENTITY_KEY).distinct())
    taken = waiting.filter(col("kind") != GIVEN_NAME).select(
        "kind", col("entity").alias("surrogate")
    )
    assigned = []
    for number in range(_MAX_PASSES):
        free = _generate_candidates(waiting, secret, number).join(
            taken, ["kind", "surrogate"], "left_anti"
        )
        won = free.groupBy("kind", "surrogate").agg(
            F.min(struct("offer", "entity")).alias("winner")
        )
        settled = scratch_table(
            won.groupBy("kind", "winner.entity").agg(
                min_by("surrogate", "winner.offer").alias("surrogate")
            )
        )
        assigned.append(settled)
        if settled.count() == waiting.count():
            return reduce(DataFrame.union, assigned)
        waiting = scratch_table(waiting.join(settled, _ENTITY_KEY, "left_anti"))
        taken = taken.union(settled.select("kind", "surrogate"))
    raise RuntimeError(f"no free surrogate is left for {waiting.count()} entities")


def _generate_candidates(
    waiting: DataFrame, secret: str, pass_number: int
) -> DataFrame:
    first = pass_number * _CANDIDATES_PER_PASS
    offers = waiting.withColumn(
        "offer", explode(sequence(lit(first), lit(first + _CANDIDATES_PER_PASS - 1)))
    )
    seeded = offers.withColumn(
        "seed", _keyed_hash(secret, concat_ws(" ", "kind", "offer", "entity"))
    )
    surrogate = generate_surrogate(
        col("kind"),
        col("entity"),
        col("seed"),
        pass_number // _PASSES_PER_LENGTH_INCREASE,
        secret,
    )
    return seeded.select(*_ENTITY_KEY, "offer", surrogate.alias("surrogate"))


def _keyed_hash(secret: str, message: Column) -> Column:
    """Nested as in HMAC, so that knowing some results tells nothing about others."""
    inner = sha2(concat(lit(f"{secret}\0inner\0"), message), 256)
    return sha2(concat(lit(f"{secret}\0outer\0"), inner), 256)
