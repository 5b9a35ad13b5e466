"""Identity resolution: group record ids into persons through shared emails and phones.

Links become a graph whose connected components are the persons. Components are found with
the alternating large-star / small-star method (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014), which needs a number of rounds that grows with the
logarithm of the graph size rather than with the length of the longest chain. Every round
is a pair of grouped aggregates and joins over the edge list; the edge list is written to
the shared checkpoint folder between rounds, so lineage stays short and a lost executor
only recomputes its own round.

A shared value never produces all pairs of its records: each record is linked to the
smallest record holding the same value (a star), so a value held by a third of the table
yields one edge per record.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwash.session import stored

log = logging.getLogger(__name__)


def node_dictionary(nodes: DataFrame, node: str) -> DataFrame:
    """Distinct nodes with a unique 64-bit id each (node, _id), written to the shared folder.

    The rounds then shuffle and aggregate 8-byte ids with hash aggregation instead of long
    text keys. The dictionary is stored once so that every later join sees the same ids.
    """
    ids = nodes.select(F.col(node)).filter(F.col(node).isNotNull()).distinct().withColumn("_id", F.monotonically_increasing_id())
    return stored(ids, "node_ids")


def star_links(df: DataFrame, node: str, value: Column, ids: DataFrame | None = None) -> DataFrame:
    """Edges (lo, hi) linking each node to the smallest node sharing ``value`` with it.

    With ``ids`` (from :func:`node_dictionary`) nodes are replaced by their 64-bit ids
    first, after the (node, value) pairs have been made distinct.
    """
    pairs = df.select(F.col(node).alias("_n"), value.alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    if ids is not None:
        pairs = pairs.join(ids.select(F.col(node).alias("_n"), "_id"), "_n").select(F.col("_id").alias("_n"), "_v")
    centers = pairs.groupBy("_v").agg(F.min("_n").alias("_c"))
    return (
        pairs.join(centers, "_v")
        .filter(F.col("_n") != F.col("_c"))
        .select(F.col("_c").alias("lo"), F.col("_n").alias("hi"))
    )


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .filter(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood.

    The minima are stored, here and in the small star: Spark can split the join at a node with
    very many neighbours only if neither side is still being aggregated.
    """
    d = _both_directions(edges)
    m = stored(d.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m")), "smallest_neighbours")
    out = d.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out, "a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    d = _both_directions(edges).filter(F.col("v") < F.col("u"))
    m = stored(d.groupBy("u").agg(F.min("v").alias("m")), "smallest_neighbours")
    linked = d.join(m, "u")
    out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _canonical(out, "a", "b")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds when no node has two smaller neighbours and no node is both the smaller and
    the larger end of edges. The rounds keep the components of the original graph, so at
    that point the stars are exactly the components.
    """
    parents = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("_p"))
    two_parents = parents.filter(F.col("_p") > 1).select(F.col("hi").alias("node"))
    chained = edges.select(F.col("lo").alias("node")).distinct().join(parents.select(F.col("hi").alias("node")), "node")
    return two_parents.unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map every node of ``edges`` (lo, hi) to the smallest node of its component.

    Returns (node, component). Rounds alternate large-star and small-star until every
    component is a star around its minimum (checked after each round, so no extra round
    is spent confirming that nothing changes).
    """
    # The rounds accept edges in either direction and with repeats; each round's output is
    # canonical (lo < hi) and distinct, which the convergence test relies on.
    current = stored(edges.select("lo", "hi"), "component_edges")
    for round_no in range(1, max_rounds + 1):
        current = stored(_small_star(stored(_large_star(current), "component_edges")), "component_edges")
        done = _is_star_forest(current)
        log.info("connected components: round %d, converged=%s", round_no, done)
        if done:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return leaves.unionByName(roots)


def link_values(df: DataFrame, node: str, values: Sequence[Column]) -> DataFrame:
    """(node, _t, _v) rows: for each row of ``df``, one cell per link kind with its value.

    Kind i is ``values[i]``; all kinds of a table come from one scan of it.
    """
    cells = [F.struct(F.lit(i).alias("_t"), v.cast("string").alias("_v")) for i, v in enumerate(values)]
    return df.select(F.col(node), F.inline(F.array(*cells)))


def cluster_records(nodes: DataFrame, node: str, values: DataFrame) -> DataFrame:
    """Every node with its cluster id (smallest node of its component) and cluster size.

    ``nodes`` lists every node (isolated ones form clusters of one); ``values`` holds
    (node, _t, _v) rows from :func:`link_values`: rows of the same kind ``_t`` sharing a
    non-NULL value ``_v`` link their nodes. All kinds are handled in one pass (one
    distinct, one dictionary join, one grouping), and components are computed on 64-bit
    node ids; the smallest node text of each component is found once at the end with a
    combinable aggregate.
    """
    ids = node_dictionary(nodes, node)
    pairs = (
        values.select(F.col(node).alias("_n"), "_t", "_v")
        .filter(F.col("_n").isNotNull() & F.col("_v").isNotNull())
        .distinct()
        .join(ids.select(F.col(node).alias("_n"), "_id"), "_n")
        .select("_t", "_v", F.col("_id").alias("_n"))
    )
    # Stored, so that a value that very many records share can be split in the join.
    centers = stored(pairs.groupBy("_t", "_v").agg(F.min("_n").alias("_c"), F.count("*").alias("_k")).filter("_k > 1").drop("_k"), "link_centres")
    edges = (
        pairs.join(centers, ["_t", "_v"])
        .filter(F.col("_n") != F.col("_c"))
        .select(F.col("_c").alias("lo"), F.col("_n").alias("hi"))
    )
    comp = connected_components(edges)
    labelled = ids.join(comp.withColumnRenamed("node", "_id"), "_id", "left").select(
        F.col(node), F.coalesce("component", "_id").alias("_comp")
    )
    clusters = labelled.groupBy("_comp").agg(
        F.min(node).alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return labelled.join(clusters, "_comp").select(node, "cluster_id", "cluster_size")
