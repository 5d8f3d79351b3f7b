"""Find near-duplicate documents with a similarity self-join on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one *node*, so exact duplicates add no further work.
2. Nodes are shuffled by MinHash LSH bucket. The smallest node in a shared bucket is its *anchor*. All buckets with
   the same anchor form a *neighbourhood*, so a pair that collides in many bands is usually compared only once, while
   buckets that merely overlap are not merged transitively.
3. In a neighbourhood too large for one task, every text is first compared with a centroid. Texts close to it form a
   *core*, whose members need no pairwise comparison. This keeps the work linear for large near-duplicate groups.
4. If many texts remain, the shingles unique to each text are counted. Texts with many unique shingles form the
   *fringe*, in which no pair can reach the threshold. This keeps the work linear for pages that only share a template.
5. Each neighbourhood is partitioned into slices of bounded size. Each pair of slices, unless both belong to the same
   core or to the fringe, is a *tile* verified by one task. Tiles emit link counts and a spanning forest, never pairs.
6. The connected components of that forest are the clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedmart.frames import create_empty_df
from feedmart.llm.columns import wrap_rows_with_key, text_digest
from feedmart.llm.jaccard_tiles import (
    CORE_MEMBERS_SCHEMA,
    NO_CORE,
    TILE_LINKS_SCHEMA,
    select_core_members,
    link_tile,
)
from feedmart.llm.minhash import BandingConfig, compute_lsh_buckets, compute_shingle_set
from feedmart.operators.graphs import connected_components
from feedmart.operators.joins import prepare_lookup
from feedmart.operators.ranking import top_n_per_group
from feedmart.storage import scratch_table

_FRINGE_SCHEMA = "anchor bigint, node bigint, is_linkable boolean"
# Slice shares are scaled to integers before subtraction, so rounding errors cannot add or drop a slice.
_SHARE_UNITS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and a more similar pair almost surely. There
    are no false positives. The slice size limits, `slice_texts` and `slice_bytes`, affect only per-task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 192
    slice_texts: int = 1024
    slice_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def banding(self) -> BandingConfig:
        return BandingConfig.for_recall(self.threshold, self.recall, self.max_hashes)


class _CoreConfig(NamedTuple):
    """Settings for building a core: the texts whose similarity to a centroid is at least `threshold`.

    The centroid is the set of shingles found in the majority of a sample of `voters` texts. The choice of centroid
    does not affect the result, but a representative one gives a larger core and saves more work.
    """

    voters: int
    threshold: float


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links`, the number of other rows it is linked to.

    A cluster is a connected component of the link graph, and `class_id` is its smallest id. Words are split on ASCII
    whitespace and compared with A-Z lowercased. Texts are never truncated, and a text shorter than one shingle is
    treated as a single shingle. A text without words is linked only to its exact duplicates; a null text has no links.

    Every row is counted, so duplicate rows are linked to each other. A row with a null id is excluded from matching
    and gets a null `class_id`. Other columns are ignored. Empty input gives empty output.

    In a large group where only some pairs are linked, counting links requires pairwise comparison. That work is
    distributed across tiles.
    """
    # Jaccard distance is a metric, so any two texts within half the maximum distance of a centroid are linked.
    core_config = _CoreConfig(voters=7, threshold=(1 + similarity.threshold) / 2)
    return _assign_clusters(documents, similarity, core_config).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, as defined by `cluster_near_duplicates`.

    Rows with the same id and text are deduplicated.
    """
    # With one voter the centroid is an actual text, so texts linked to it share a cluster even if not linked pairwise.
    core_config = _CoreConfig(voters=1, threshold=similarity.threshold)
    duplicates = _assign_clusters(documents, similarity, core_config).filter(
        col("doc_id") != col("class_id")
    )
    keyed_rows = wrap_rows_with_key(
        documents, _document_key("doc_id", text_digest("text"))
    )
    retained_rows = keyed_rows.join(
        duplicates.select(_document_key("doc_id", col("digest")).alias("key")),
        "key",
        "left_anti",
    )
    return retained_rows.dropDuplicates(["key"]).select("row.*")


def _document_key(id_col: str, digest: Column) -> Column:
    return struct(col(id_col).cast("bigint").alias("doc_id"), digest.alias("digest"))


def _assign_clusters(
    documents: DataFrame, similarity: SimilarityConfig, core_config: _CoreConfig
) -> DataFrame:
    """Return each row's `doc_id`, `digest`, `class_id` and `n_links`, treating all members of a core as linked."""
    text = when(col("doc_id").isNotNull(), col("text"))
    sketches = scratch_table(
        documents.select(
            col("doc_id").cast("bigint"),
            when(text.isNotNull(), text_digest(text)).alias("digest"),
            octet_length("text").alias("size"),
            compute_lsh_buckets(
                text, similarity.shingle_words, similarity.banding
            ).alias("buckets"),
        )
    )
    nodes = scratch_table(
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _build_neighbourhoods(nodes, similarity)
    texts = _attach_texts(nodes.join(members, "node", "left_semi"), documents)
    cores = _find_core_members(members, texts, similarity.shingle_words, core_config)
    members = members.join(cores.select("node", "core"), "node", "left").fillna(
        NO_CORE, "core"
    )
    fringe = _find_fringe_members(members, texts, similarity)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, similarity.shingle_words, similarity.threshold)

    links = scratch_table(
        _group_into_tiles(members, fringe, texts).applyInArrow(
            verify_tile, TILE_LINKS_SCHEMA
        )
    )
    return sketches.join(
        _cluster_linked_texts(nodes, cores, links), "digest", "left"
    ).select(
        "doc_id",
        "digest",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _build_neighbourhoods(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `anchor` and `node` with a common bucket, their `anchored_bands` and the node's slice `share`."""
    bucket_entries = nodes.select(
        "node", "size", posexplode("buckets").alias("band", "bucket")
    )
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("nodes")
    )
    # AQE can split a skewed bucket in the next join only if this side is materialized first.
    shared_buckets = scratch_table(bucket_stats.filter(col("nodes") > 1).drop("nodes"))
    share = least(
        greatest(col("size") / similarity.slice_bytes, lit(1 / similarity.slice_texts)),
        lit(1),
    )
    by_member = bucket_entries.join(shared_buckets, "bucket").groupBy(
        "anchor", "node", share.alias("share")
    )
    return scratch_table(by_member.agg(collect_list("band").alias("anchored_bands")))


def _attach_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each node's `text`, joining on its first document so that exact duplicates do not skew the join key."""
    texts = documents.select(
        _document_key("doc_id", text_digest("text")).alias("key"), "text"
    )
    joined = texts.join(
        nodes.withColumn("key", _document_key("first_id", col("digest"))), "key"
    ).dropDuplicates(["key"])
    return scratch_table(joined.select("node", "first_id", "copies", "buckets", "text"))


def _find_core_members(
    members: DataFrame, texts: DataFrame, shingle_words: int, core_config: _CoreConfig
) -> DataFrame:
    """Return the core members of large neighbourhoods as `CORE_MEMBERS_SCHEMA` rows.

    A node in several large neighbourhoods is tested only in the one where it shares the most buckets.
    """
    slice_counts = members.groupBy("anchor").agg(ceil(F.sum("share")).alias("slices"))
    large_anchors = prepare_lookup(slice_counts.filter(col("slices") > 1))
    if large_anchors.isEmpty():
        return create_empty_df(members.sparkSession, CORE_MEMBERS_SCHEMA)

    def compare_to_centroid(tile: pa.Table) -> pa.Table:
        return select_core_members(tile, shingle_words, core_config.threshold)

    best_anchor = F.min(struct(-F.size("anchored_bands"), "anchor", "slices")).alias(
        "choice"
    )
    assigned = (
        members.join(large_anchors, "anchor")
        .groupBy("node")
        .agg(best_anchor)
        .select("node", "choice.anchor", "choice.slices")
    )
    assigned_slice = _assign_slice(col("slices"))
    all_slices = explode(sequence(lit(0), col("slices") - 1))
    candidates = assigned.select(
        "node", "anchor", assigned_slice.alias("slice"), lit(False).alias("is_voter")
    )
    voters = top_n_per_group(assigned, ["anchor"], ["node"], core_config.voters).select(
        "node", "anchor", all_slices, lit(True)
    )
    tiles = (
        texts.drop("buckets")
        .join(candidates.union(voters), "node")
        .groupBy("anchor", "slice")
    )
    return scratch_table(tiles.applyInArrow(compare_to_centroid, CORE_MEMBERS_SCHEMA))


def _find_fringe_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of large neighbourhoods that cannot be linked to each other, or to any text unless `is_linkable`.

    A shingle unique to one text counts towards the union of every pair with that text, but never the intersection.
    If two texts have a and b unique shingles per shared shingle, their similarity is at most 1 / (1 + a + b).
    """
    non_core_sizes = (
        members.filter(col("core") == NO_CORE)
        .groupBy("anchor")
        .agg(F.sum("share").alias("slices"))
    )
    large_anchors = prepare_lookup(non_core_sizes.filter(col("slices") > 1))
    if large_anchors.isEmpty():
        return create_empty_df(members.sparkSession, _FRINGE_SCHEMA)

    candidates = members.join(large_anchors, "anchor", "left_semi")
    unique_shingles = (
        texts.join(candidates, "node", "left_semi")
        .withColumn("shingles", compute_shingle_set("text", similarity.shingle_words))
        # Shingle sets are never empty, but with a plain explode Spark would recompute each one to check that.
        .select(
            "node",
            F.size("shingles").alias("size"),
            explode_outer("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(col("holders") == 1)
    )
    size, n_unique = col("size"), col("count")
    fringe_nodes = (
        unique_shingles.groupBy("node", "size")
        .count()
        .filter((size - n_unique) / (size + n_unique) < similarity.threshold)
    )
    is_linkable = (size - n_unique) / size >= similarity.threshold
    return scratch_table(
        candidates.join(fringe_nodes, "node").select(
            "anchor", "node", is_linkable.alias("is_linkable")
        )
    )


def _group_into_tiles(
    members: DataFrame, fringe: DataFrame, texts: DataFrame
) -> GroupedData:
    """Replicate each text to every tile that needs it, and group by tile.

    The slices of the largest core and of the fringe are numbered last.
    """
    members = members.join(fringe, ["anchor", "node"], "left").filter(
        coalesce("is_linkable", lit(True))
    )
    share = col("share")
    is_in_fringe = col("is_linkable").isNotNull() & (col("core") == NO_CORE)
    core_share = when(col("core") != NO_CORE, share)
    core_units = zeroifnull(F.max(core_share))
    fringe_units = zeroifnull(F.sum(when(col("is_in_fringe"), share)))
    layouts = scratch_table(
        members.groupBy("anchor", "core", is_in_fringe.alias("is_in_fringe"))
        .agg(ceil(F.sum(share) * _SHARE_UNITS).alias("share"))
        .groupBy("anchor")
        .agg(
            max_by("core", core_share).alias("largest_core"),
            ceil((F.sum(share) - core_units - fringe_units) / _SHARE_UNITS).alias(
                "other_slices"
            ),
            ceil(core_units / _SHARE_UNITS).alias("core_slices"),
            ceil(fringe_units / _SHARE_UNITS).alias("fringe_slices"),
        )
    )

    other_slices = col("other_slices")
    core_slices = col("core_slices")
    fringe_slices = col("fringe_slices")
    is_in_core = col("core") == col("largest_core")
    # A core or fringe text is assigned to one of its group's slices and is never paired with any of those slices.
    first_skipped = when(is_in_fringe, other_slices + core_slices).otherwise(
        other_slices
    )
    n_skipped = (
        when(is_in_fringe, fringe_slices).when(is_in_core, core_slices).otherwise(0)
    )
    assigned_slice = when(
        n_skipped > 0, first_skipped + _assign_slice(n_skipped)
    ).otherwise(_assign_slice(other_slices))
    assignments = members.join(layouts, "anchor").select(
        "node",
        "anchor",
        "anchored_bands",
        "core",
        assigned_slice.alias("slice"),
        first_skipped.alias("first_skipped"),
        n_skipped.alias("skipped"),
        (other_slices + core_slices + fringe_slices - n_skipped).alias("partners"),
    )
    partner_index = col("number")
    partner_slice = when(partner_index < col("first_skipped"), partner_index).otherwise(
        partner_index + col("skipped")
    )
    return (
        texts.join(assignments.filter(col("partners") > 0), "node")
        .withColumn("number", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {
                "low_slice": least("slice", partner_slice),
                "high_slice": greatest("slice", partner_slice),
            }
        )
        .drop("number", "first_skipped", "skipped", "partners")
        .groupBy("anchor", "low_slice", "high_slice")
    )


def _assign_slice(n_slices: Column) -> Column:
    return pmod(xxhash64("node"), n_slices)


def _cluster_linked_texts(
    nodes: DataFrame, cores: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the `digest`, `class_id` and `n_links` of every text that has an exact or near duplicate."""
    # Vertices sort by document id first, so the smallest vertex of a component holds the cluster id.
    vertex = struct("first_id", "node")
    root = struct(col("root_id").alias("first_id"), col("root_node").alias("node"))
    core_totals = prepare_lookup(
        cores.groupBy("core").agg(
            F.sum("copies").alias("rows"), F.min(vertex).alias("root")
        )
    )
    core_edges = cores.join(core_totals, "core").select(
        vertex, "root", col("rows") - col("copies")
    )
    forest = links.select(
        vertex.alias("source"), root.alias("target"), "n_links"
    ).union(core_edges)

    clusters = connected_components(forest).select(
        "node.node", col("component.first_id").alias("class_id")
    )
    exact_clusters = nodes.select(
        "node",
        "digest",
        col("first_id").alias("class_id"),
        (col("copies") - 1).alias("n_links"),
    )
    return scratch_table(
        exact_clusters.unionByName(clusters, allowMissingColumns=True)
        .unionByName(forest.select("source.node", "n_links"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("digest").alias("digest"),
            F.min("class_id").alias("class_id"),
            F.sum("n_links").alias("n_links"),
        )
        .filter(col("n_links") > 0)
        .drop("node")
    )
