"""Find connected components by iterative graph contraction.

Each iteration relabels every node with the highest-ranked of itself and its neighbours in a new pseudo-random
order, then drops self-loops and duplicate edges. Nodes with a much higher degree than their neighbours outrank
them. One iteration halves a chain and collapses a star, so the work shrinks geometrically and the iteration
count is logarithmic. See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    max_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillroll.operators.skew import fits_broadcast, find_hot_key_hashes, lookup_join
from tillroll.sources.scratch import materialize


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge once in each direction, dropping self-loops."""
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    return (
        edges_df.filter(col("node") != col("other"))
        .select(inline(array(forward, backward)))
        .distinct()
    )


def _select_leaders(edges_df: DataFrame, seed: int, hot: list[int]) -> DataFrame:
    """Select each node's leader: the highest-ranked node among itself and its neighbours."""
    log_degree = floor(log2(count("*")))
    tiebreaker = shiftrightunsigned(xxhash64("other", lit(seed)), 8)
    ranks_df = edges_df.groupBy("other").agg(
        (shiftleft(log_degree, 56) + tiebreaker).alias("rank")
    )
    candidates_df = lookup_join(edges_df, ranks_df, "other", hot=hot).unionByName(
        ranks_df.withColumn("node", col("other"))
    )
    return candidates_df.groupBy("node").agg(max_by("other", "rank").alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, leaders_df: DataFrame, hot: list[int] | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined_df = lookup_join(
        df, leaders_df.toDF(column, "_leader"), column, "left", hot=hot
    )
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``leader`` that identifies its connected component.

    Nodes with only self-loops are omitted.
    """
    remaining_df = materialize(_symmetrize_edges(edges_df.toDF("node", "other")))
    levels = []
    while not remaining_df.isEmpty():
        # Edges are symmetric, so both columns have the same hot keys.
        hot_hashes = (
            []
            if fits_broadcast(remaining_df)
            else find_hot_key_hashes(remaining_df, "node")
        )
        leaders_df = materialize(_select_leaders(remaining_df, len(levels), hot_hashes))
        levels.append(leaders_df)
        relabelled_df = _relabel_nodes(
            _relabel_nodes(remaining_df, "node", leaders_df, hot_hashes),
            "other",
            leaders_df,
            hot_hashes,
        )
        remaining_df = materialize(_symmetrize_edges(relabelled_df))

    components_df = levels.pop() if levels else remaining_df.toDF("node", "leader")
    for leaders_df in reversed(levels):
        components_df = _relabel_nodes(leaders_df, "leader", components_df)
    return components_df
