"""Near-duplicate detection using SetSketch LSH, a likelihood-ratio filter and exact Jaccard verification.

Each document is represented by its set of five-word shingles, after splitting on ASCII whitespace and lowercasing
A to Z. A text with fewer words is a single shingle; a null or blank text has an empty set and matches nothing. Two
documents match when their Jaccard similarity meets the threshold, and a group is a connected component of the match
graph. Shingles are compared by their 64-bit hashes.

To avoid an all-pairs comparison within each LSH bucket:

1. Documents with identical sets are collapsed into one node.
2. Each bucket member is compared with the bucket's hub, its most central member. This resolves a cluster of near
   duplicates of any size with at most one comparison per member and band.
3. A bucket that still spans multiple groups may contain more matches. An exact prefix filter on its members'
   cross-group shingles generates every pair that could still match. See Xiao, Wang, Lin and Yu, "Efficient
   similarity joins for near duplicate detection", WWW 2008.

With the default settings, the LSH false-negative rate for a pair exactly at the threshold is about five in a
million. The last step is slow only when many texts fall just below the threshold, each differing in its own way.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    substring,
    xxhash64,
)

from tillroll.llm import set_sketch
from tillroll.llm.batches import Batches, map_batches, map_texts
from tillroll.llm.corpus import (
    document_key,
    min_document_key,
    select_documents_by_key,
    checkpoint_to_storage,
    sanitized_text,
)
from tillroll.llm.ragged import CACHED_BYTES, Ragged, run_offsets
from tillroll.llm.words import shingles, split_on_whitespace
from tillroll.operators.components import connected_components
from tillroll.operators.skew import find_hot_key_hashes, lookup_join
from tillroll.sources.scratch import materialize

# A low similarity estimate prunes a pair only if it is over a million times as likely as the threshold similarity.
_LOG_LIKELIHOOD_MARGIN = 14.0


@dataclass(frozen=True)
class Settings:
    """The Jaccard similarity threshold in percent, the shingle width in words, and the LSH banding parameters."""

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 4

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)


STANDARD = Settings()


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order."""
    hashes = shingles(split_on_whitespace(texts), width)
    for row in hashes:
        row.sort()
    run_starts = run_offsets(hashes.values, hashes.row_numbers())[:-1]
    return Ragged(
        hashes.values[run_starts], np.searchsorted(run_starts, hashes.offsets)
    )


def _compute_sketches(settings: Settings, texts: pa.Array) -> Sequence:
    sets = shingle_sets(texts, settings.shingle_words)
    registers = set_sketch.sketch(sets, settings.bands * settings.band_registers)
    return (
        sets.lengths,
        [xxhash.xxh3_128_digest(row) for row in sets],
        [row.tobytes() for row in registers],
    )


def _assign_lsh_buckets(nodes: DataFrame, settings: Settings) -> DataFrame:
    """Assign each ``node`` to one ``bucket`` per LSH band."""
    band_bytes = 2 * settings.band_registers
    bands = (
        substring("registers", band * band_bytes + 1, band_bytes)
        for band in range(settings.bands)
    )
    buckets = [xxhash64(lit(band), registers) for band, registers in enumerate(bands)]
    return nodes.select("node", explode(array(*buckets)).alias("bucket"))


def _filter_shared_buckets(node_buckets: DataFrame, hot: list[int]) -> DataFrame:
    """Keep rows in buckets with multiple ``members``, adding ``company``, the total size of a node's shared buckets."""
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    centrality = F.sum("members").over(Window.partitionBy("node"))
    return lookup_join(node_buckets, shared_buckets, "bucket", hot=hot).withColumn(
        "company", centrality
    )


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, settings: Settings
) -> DataFrame:
    """Recompute ``shingles`` for the given nodes from their representative documents."""
    texts = docs.select(document_key(), sanitized_text().alias("text")).dropDuplicates(
        ["doc"]
    )

    def compute_shingle_lists(batch: pa.Array) -> Sequence:
        sets = shingle_sets(batch, settings.shingle_words)
        return [Ragged(sets.values.view(np.int64), sets.offsets).to_lists()]

    node_texts = texts.join(nodes.select("doc", "node"), "doc")
    return map_texts(
        node_texts,
        compute_shingle_lists,
        "shingles array<bigint>",
        key="node",
        batch_bytes=CACHED_BYTES,
    )


def _join_pair_details(
    pairs: DataFrame, details: DataFrame, hot: list[int] | None = None
) -> DataFrame:
    """Join ``details`` on both ``node`` and ``other``, prefixing the latter's columns with ``other_``."""
    other_details = details.toDF(
        "other", *(f"other_{name}" for name in details.columns[1:])
    )
    return lookup_join(
        lookup_join(pairs, details, "node", hot=hot),
        other_details,
        "other",
        sample_from=pairs,
        hot=hot,
    )


def _filter_candidate_pairs(threshold: float, batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        left, right = (
            Ragged.of_bytes(batch[name]).values.view("<u2").reshape(len(batch), -1)
            for name in ("registers", "other_registers")
        )
        joint = set_sketch.JointLikelihood(
            left, right, batch["size"].to_numpy(), batch["other_size"].to_numpy()
        )
        estimate = joint.estimate()
        log_ratio = joint.log_likelihood(estimate) - joint.log_likelihood(threshold)
        keep = (joint.highest_possible >= threshold) & (
            (estimate >= threshold) | (log_ratio <= _LOG_LIKELIHOOD_MARGIN)
        )
        yield batch.select(["node", "other"]).filter(keep).columns


def _confirmed(
    pairs: DataFrame, nodes: DataFrame, sets: DataFrame, settings: Settings
) -> DataFrame:
    """Prefilter the materialized ``pairs`` by sketch likelihood, then keep those that meet the exact Jaccard threshold."""
    hot_nodes = find_hot_key_hashes(
        pairs.select(explode(array("node", "other")).alias("node")), "node"
    )
    sketched = _join_pair_details(
        pairs, nodes.select("node", "size", "registers"), hot_nodes
    )
    prefilter = partial(_filter_candidate_pairs, settings.percent / 100)
    pair_sets = _join_pair_details(
        materialize(map_batches(sketched, prefilter, "node bigint, other bigint")),
        sets,
        hot_nodes,
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("bigint")
    scored = pair_sets.select(
        "node",
        "other",
        overlap.alias("overlap"),
        (size("shingles") + size("other_shingles")).alias("total"),
    )
    return (
        checkpoint_to_storage(scored)
        .filter(settings.reached(col("overlap"), col("total")))
        .select("node", "other")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(ordered.filter(col("node") != col("other")).distinct())


def _hub_pairs(buckets: DataFrame, hot: list[int]) -> DataFrame:
    hubs = buckets.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("other")
    )
    return _deduplicate_pairs(lookup_join(buckets, hubs, "bucket", hot=hot))


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``edges`` (two columns of group ids), returning each ``node`` and its ``group``."""
    joined = lookup_join(
        groups, connected_components(edges).toDF("group", "leader"), "group", "left"
    )
    return materialize(
        joined.select("node", coalesce("leader", "group").alias("group"))
    )


def _find_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one group, with their row counts as ``uses``."""
    spans_groups = (F.min("group") != F.max("group")).alias("spanning")
    return (
        df.groupBy(key)
        .agg(count("*").alias("uses"), spans_groups)
        .filter("spanning")
        .drop("spanning")
    )


def _prefix_filter_shingles(sets: DataFrame, settings: Settings) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one shared with a match in another group.

    ``reach`` counts a shingle and the set's more frequent cross-group ones, an upper bound on such a pair's overlap.
    """
    exploded = sets.select(
        "node",
        "group",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    cross_group = lookup_join(
        exploded, _find_cross_group_keys(exploded, "shingle"), "shingle"
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("uses"), "shingle"))
        .cast("bigint")
    )
    in_prefix = settings.reached(col("reach"), col("reach") + col("size"))
    prefixes = cross_group.withColumn("reach", max_overlap).filter(in_prefix)
    return materialize(prefixes.select("shingle", "node", "group", "size", "reach"))


def _find_unresolved_nodes(
    buckets: DataFrame, groups: DataFrame, hot: list[int]
) -> DataFrame:
    """Return ``node`` and ``group`` for the members of buckets that span groups and still have uncompared pairs."""
    members = buckets.filter(col("members") > 2).join(groups, "node")
    unresolved = lookup_join(
        members,
        _find_cross_group_keys(members, "bucket"),
        "bucket",
        "left_semi",
        hot=hot,
    )
    return unresolved.groupBy("node").agg(F.min("group").alias("group"))


def _cross_group_candidate_pairs(sets: DataFrame, settings: Settings) -> DataFrame:
    """Return all pairs of sets from different groups that could meet the similarity threshold."""
    prefixes = _prefix_filter_shingles(sets, settings)

    # The smaller set of a pair needs a shorter prefix. Prune on per-group bounds before joining individual members.
    short_prefixes = prefixes.filter(
        settings.reached(col("reach"), 2 * col("size"))
    ).select(
        struct("shingle", "group").alias("entry"),
        col("node").alias("other"),
        col("size").alias("other_size"),
        col("reach").alias("other_reach"),
    )
    group_bounds = short_prefixes.groupBy("entry").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    can_match = (col("other_size") <= col("size")) & settings.reached(
        least("reach", "other_reach"), col("size") + col("other_size")
    )
    candidates = lookup_join(
        prefixes, group_bounds.withColumn("shingle", col("entry.shingle")), "shingle"
    )
    candidates = candidates.filter(
        (col("group") != col("entry.group")) & can_match
    ).drop("other_size", "other_reach")
    return _deduplicate_pairs(
        lookup_join(materialize(candidates), short_prefixes, "entry").filter(can_match)
    )


def _cluster_nodes(docs: DataFrame, nodes: DataFrame, settings: Settings) -> DataFrame:
    """Assign a ``group`` to each ``node`` that shares an LSH bucket with another node."""
    node_buckets = _assign_lsh_buckets(nodes, settings)
    hot = find_hot_key_hashes(node_buckets, "bucket")
    buckets = checkpoint_to_storage(_filter_shared_buckets(node_buckets, hot))
    candidates = materialize(nodes.join(buckets, "node", "left_semi"))
    sets = checkpoint_to_storage(_recompute_shingle_sets(docs, candidates, settings))

    singletons = candidates.select("node", col("node").alias("group"))
    groups = _merge_groups(
        singletons, _confirmed(_hub_pairs(buckets, hot), candidates, sets, settings)
    )
    remaining_pairs = _cross_group_candidate_pairs(
        materialize(_find_unresolved_nodes(buckets, groups, hot).join(sets, "node")),
        settings,
    )
    if remaining_pairs.isEmpty():
        return groups
    edges = _join_pair_details(
        _confirmed(remaining_pairs, candidates, sets, settings), groups
    )
    return _merge_groups(groups, edges.select("group", "other_group"))


def _verdicts(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return each row's ``doc`` key, its shingle set ``size``, and its group's canonical document key as ``keeper``."""
    schema = "size bigint, digest binary, registers binary"
    sketches = materialize(
        map_texts(
            docs,
            partial(_compute_sketches, settings),
            schema,
            document_key(),
            CACHED_BYTES,
        )
    )
    grouped_by_set = sketches.filter(col("size") > 0).groupBy(
        "digest", "size", "registers"
    )
    distinct_sets = grouped_by_set.agg(min_document_key().alias("doc"))
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    groups = _cluster_nodes(docs, nodes, settings)
    canonical_docs = (
        nodes.join(groups, "node")
        .groupBy("group")
        .agg(min_document_key().alias("keeper"))
    )
    canonical_by_digest = nodes.join(
        lookup_join(groups, canonical_docs, "group"), "node", "left"
    ).select("digest", coalesce("keeper", "doc").alias("keeper"))
    joined = lookup_join(
        sketches.drop("registers"), canonical_by_digest, "digest", "left"
    )
    return joined.select("doc", "size", coalesce("keeper", "doc").alias("keeper"))


def find_near_duplicates(docs: DataFrame, settings: Settings = STANDARD) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Null ids sort last, and ties on id go to the lower text hash. Duplicate rows get identical results. Texts are
    never truncated. Other columns are ignored. Empty input produces empty output.
    """
    return _verdicts(docs, settings).select(
        "doc.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        (col("doc") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = STANDARD) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, unchanged."""
    return select_documents_by_key(
        docs,
        checkpoint_to_storage(
            _verdicts(docs, settings).filter(col("doc") == col("keeper"))
        ),
    )
