"""Embedding deduplication by cosine similarity, using NN-descent (Dong et al., 2011).

Each distinct vector is a node with a short nearest-neighbour list, initialized from the leaves of
random projection trees. Each iteration runs a local join: a node's neighbours are compared with
each other and retain their nearest candidates. A list whose entries all meet the threshold is
saturated, and is expanded to hold every such neighbour. Iteration stops when no new edge is found.
Recall is then estimated by brute force on a sample, and more trees are added if it is too low.

Two optimizations keep dense clusters cheap. Saturated lists with the same hub are merged into one
shared pool, whose internal edges are counted once, inside the tasks, and never materialized as
rows. Nodes within half the threshold angle of their hub form its core: the triangle inequality
guarantees that they are linked, so their pairwise comparisons are skipped.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exists,
    expr,
    forall,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    size,
    when,
    xxhash64,
)

from strataframe.functions.columns import quoted_col
from strataframe.llm import vectors
from strataframe.llm.components import connected_components, with_component
from strataframe.llm.frames import join_narrow_table
from strataframe.llm.tiles import assign_tiles
from strataframe.workspace import Materializer, passing_snapshots, snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmbeddingDedupResult:
    """The input rows with their duplicate groups, and the edge recall on the audit sample."""

    rows: DataFrame
    recall: float


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    neighbours: int = 5,
    trees: int = 8,
    audit_sample_size: int = 2_000,
    target_recall: float = 0.99,
    most_attempts: int = 8,
    label: str | None = "label",
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> EmbeddingDedupResult:
    """Group near-duplicate embeddings, adding `n_links`, `component_id` and `kept` to every row.

    Rows with the same `label` and dimension are linked if their cosine similarity is at least
    `threshold`. There are no false positives. `n_links` counts the other directly linked rows,
    `component_id` is the minimum id in the connected component, and `kept` marks rows with that id.

    Recall is estimated by comparing `audit_sample_size` nodes with all others. While it is below
    `target_recall`, NN-descent resumes with `trees` more trees. A warning is logged if it is still
    too low after `most_attempts` attempts.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Exact duplicates are linked to each other. Null ids are ignored for
    `component_id`; a row with a null id is kept only if its component has no non-null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1]")
    vec_col = quoted_col(vector)
    label_col = quoted_col(label) if label else lit(0)
    is_finite = forall(vec_col, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = label_col.isNotNull() & is_finite & exists(vec_col, lambda x: x != 0)
    key = when(
        is_valid, array(*[xxhash64(lit(seed), label_col, vec_col) for seed in (1, 2)])
    )
    keyed = embeddings.select(
        key, xxhash64(label_col, size(vec_col)), vec_col, quoted_col(id_column)
    )
    distinct_vectors = (
        keyed.toDF("key", "space", "vector", "id")
        .filter("key is not null")
        .groupBy("key", "space", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    with passing_snapshots(embeddings.sparkSession) as materialize:
        nodes = materialize(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        graph = _NNDescentGraph(nodes, threshold, neighbours, materialize)
        exact_degrees = materialize(
            _sample_exact_degrees(nodes, audit_sample_size, threshold)
        )
        for attempt in range(most_attempts):
            graph.seed(range(attempt * trees, (attempt + 1) * trees))
            while graph.refine():
                pass
            degrees = materialize(graph.degrees())
            recall = _estimate_recall(exact_degrees, degrees)
            if recall >= target_recall:
                break
        else:
            log.warning("The audit found a recall of only %.3f", recall)
        clustered = materialize(
            with_component(
                degrees, connected_components(graph.connections(), materialize)
            )
        )
        min_ids = materialize(
            clustered.groupBy("component").agg(F.min("id").alias("component_id"))
        )
        lookup = snapshot(
            clustered.join(min_ids, "component").select(
                "key", "n_links", "component_id"
            )
        )

    annotated = join_narrow_table(embeddings, key, lookup).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", quoted_col(id_column)),
        }
    )
    is_canonical = quoted_col(id_column).eqNullSafe(col("component_id"))
    return EmbeddingDedupResult(annotated.withColumn("kept", is_canonical), recall)


class _NNDescentGraph:
    """NN-descent state, held entirely in materialized tables.

    `lists` holds each node's nearest neighbours. `links` holds the edges: pairs that meet the
    threshold and are not within one pool. An entry is `fresh` if the latest step added it. `hubs`
    holds the `hub`, `core` and `pool` of the nodes linked by the first batch of trees, and
    `tallies` holds the edge counts within the pools.
    """

    def __init__(
        self, nodes: DataFrame, threshold: float, width: int, materialize: Materializer
    ):
        self.nodes = nodes
        self.threshold = threshold
        self.width = width
        self.keep = materialize
        self.vectors = nodes.select("node", "vector")
        self.lists = nodes.selectExpr(
            "node", "node other", "0d cosine", "true fresh"
        ).limit(0)
        self.links = self.lists.drop("cosine")
        self.hubs = self.tallies = None

    def seed(self, trees: range) -> None:
        """Add candidate neighbours from the given random projection trees."""
        points = self.nodes.select("node", "space", "vector")
        schema = points.withColumn("paths", lit(None).cast("array<long>")).schema
        with_paths = points.mapInArrow(partial(vectors.tree_paths, trees=trees), schema)
        sort_keys = ["space", "tree", "path", "node"]
        exploded = with_paths.select(
            *points.columns, posexplode_outer("paths").alias("tree", "path")
        )
        sorted_points = exploded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        search = partial(vectors.leaf_neighbours, width=self.width)
        candidates = self.keep(
            sorted_points.mapInArrow(search, vectors.NEIGHBOUR_SCHEMA)
        )
        if self.hubs is None:
            self.hubs = self.keep(self._hubs(candidates))
            self.tallies = self.keep(self._tallies())
        self._absorb(candidates)

    def refine(self) -> bool:
        """Run one local join iteration and return whether it found a new edge."""
        groups = self.keep(self._introductions().union(self._pools()))
        is_full = count("*") == self.width
        cutoffs = self.lists.groupBy("node").agg(
            when(is_full, F.min("cosine")).alias("floor")
        )
        points = self.vectors.join(cutoffs, "node", "left").fillna(-2.0, "floor")
        tiles = assign_tiles(groups.withColumn("load", lit(1)), self.keep).join(
            points, "node"
        )
        search = partial(
            vectors.tile_neighbours, width=self.width, threshold=self.threshold
        )
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        self._absorb(
            self.keep(sorted_tiles.mapInArrow(search, vectors.NEIGHBOUR_SCHEMA))
        )
        return not self.links.filter("fresh").isEmpty()

    def connections(self) -> DataFrame:
        """Return edges that preserve the connectivity of the links, pools and cores."""
        internal_edges = self.hubs.select("node", "core").union(
            self.tallies.select("node", "reached")
        )
        return self.links.select("node", "other").union(internal_edges)

    def degrees(self) -> DataFrame:
        """Count the other nodes (`degree`) and other rows (`n_links`) linked to each node."""
        weights = self.nodes.select("node", "copies")
        cores = self.hubs.select("node", "core")
        members = cores.join(weights, "node")
        totals = members.groupBy("core").agg(
            count("*").alias("n"), F.sum("copies").alias("rows")
        )
        core_members = members.join(self.keep(totals), "core")
        external_edges = _symmetrize_pairs(self.links).join(
            weights.toDF("other", "copies"), "other"
        )
        edge_counts = (
            weights.selectExpr("node", "0L degree", "copies - 1 n_links")
            .union(core_members.selectExpr("node", "n - 1", "rows - copies"))
            .union(self.tallies.select("node", "degree", "n_links"))
            .union(external_edges.selectExpr("node", "1L", "copies"))
            .groupBy("node")
            .agg(F.sum("degree").alias("degree"), F.sum("n_links").alias("n_links"))
        )
        return self.nodes.select("node", "key", "id").join(edge_counts, "node")

    def _hubs(self, candidates: DataFrame) -> DataFrame:
        """Assign a hub, core and pool to each linked node.

        The hub is the node with the highest in-degree in the component. If that is too far away,
        it is the lowest-numbered of the node and its neighbours. A node belongs to its hub's pool
        if it is in the core or its neighbour list is saturated.
        """
        edges = candidates.filter(col("cosine") >= self.threshold).select(
            "node", "other"
        )
        endpoints = edges.selectExpr(
            "stack(2, node, other, 0, other, node, 1) as (node, other, listed)"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.sum("listed").alias("listed"),
            F.min(least("node", "other")).alias("neighbour"),
            (count_distinct("other") >= self.width).alias("saturated"),
        )
        members = self.keep(
            with_component(node_stats, connected_components(edges, self.keep))
        )
        centres = members.groupBy("component").agg(
            max_by("node", "listed").alias("middle")
        )

        @arrow_udf("double")
        def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(vectors.UnitVectors(left).dots(vectors.UnitVectors(right)))

        angle = math.acos(self.threshold)
        pairs = (
            members.join(self.keep(centres), "component")
            .join(self.vectors, "node")
            .join(self.vectors.toDF("middle", "centre"), "middle")
        )
        similarity = cosine("vector", "centre")
        centre = col("middle")
        hub = when(similarity >= math.cos(2 * angle), centre).otherwise(
            col("neighbour")
        )
        core = when(similarity >= math.cos(angle / 2) + 1e-12, centre).otherwise(
            col("node")
        )
        assignments = pairs.select(
            "node", hub.alias("hub"), core.alias("core"), "saturated"
        )
        pool = expr("if(saturated or core = hub, hub, null)")
        return assignments.withColumn("pool", pool).drop("saturated")

    def _tallies(self) -> DataFrame:
        """Count the edges in each pool, comparing each pair once and skipping core-only pairs."""
        pooled = self.hubs.filter("pool is not null")
        members = pooled.selectExpr(
            "pool group", "node", "1 load", "core = pool settled"
        )
        points = self.nodes.select("node", "vector", "copies")
        tiles = assign_tiles(members, self.keep).join(points, "node")
        count_edges = partial(vectors.tile_tallies, threshold=self.threshold)
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        return sorted_tiles.mapInArrow(count_edges, vectors.NODE_STATS_SCHEMA)

    def _absorb(self, candidates: DataFrame) -> None:
        merged = _merge_neighbours(
            self.lists, candidates, F.max("cosine").alias("cosine")
        )
        self.lists = self.keep(_nearest(merged, "node", "other", self.width))

        pools = self.hubs.select("node", "pool")
        edges = candidates.filter(col("cosine") >= self.threshold)
        external_edges = (
            edges.join(pools, "node", "left")
            .join(pools.toDF("other", "other_pool"), "other", "left")
            .filter("coalesce(pool != other_pool, true)")
            .selectExpr("least(node, other) node", "greatest(node, other) other")
        )
        self.links = self.keep(_merge_neighbours(self.links, external_edges))

    def _introductions(self) -> DataFrame:
        """Group the neighbours and nearest reverse neighbours of each node with a fresh entry."""
        reverse_neighbours = _nearest(self.lists, "other", "node", self.width)
        entries = self.lists.selectExpr("node host", "other node", "fresh").union(
            reverse_neighbours.select("other", "node", "fresh")
        )
        has_fresh_entry = F.max("fresh").over(Window.partitionBy("host"))
        active = entries.withColumn("fresh", has_fresh_entry).filter("fresh").distinct()
        return active.selectExpr(
            "xxhash64('list', host) group", "node", "false settled"
        )

    def _pools(self) -> DataFrame:
        """Group each hub's pool with the expanded neighbour lists of the nodes assigned to it."""
        match_counts = (
            self.lists.filter(col("cosine") >= self.threshold).groupBy("node").count()
        )
        saturated = match_counts.filter(col("count") == self.width)
        dense_nodes = saturated.join(self.hubs, "node", "full").filter(
            "count > 0 or pool = hub"
        )
        node_hubs = dense_nodes.selectExpr("node", "coalesce(hub, node) host")
        adjacent = (
            _symmetrize_pairs(self.links)
            .join(node_hubs, "node")
            .select("other", "host")
        )
        members = node_hubs.union(adjacent).distinct().join(self.hubs, "node", "left")
        return members.selectExpr(
            "xxhash64('pool', host) group", "node", "pool <=> host settled"
        )


def _merge_neighbours(existing: DataFrame, new: DataFrame, *aggs: Column) -> DataFrame:
    combined = existing.withColumn("fresh", lit(False)).unionByName(
        new.selectExpr("*", "true fresh")
    )
    return combined.groupBy("node", "other").agg(*aggs, F.min("fresh").alias("fresh"))


def _nearest(pairs: DataFrame, node_col: str, neighbour_col: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(node_col).orderBy(desc("cosine"), neighbour_col)
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k).drop("rank")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, node, other, other, node) as (node, other)")


def _sample_exact_degrees(
    nodes: DataFrame, sample_size: int, threshold: float
) -> DataFrame:
    """Compute the `exact` degree of `sample_size` hash-sampled nodes, omitting isolated ones."""
    points = nodes.select("node", "space", "vector")
    sample = nodes.orderBy("key").limit(sample_size).select(points.columns).toArrow()
    if not sample.num_rows:
        return nodes.selectExpr("node", "0L exact").limit(0)
    queries = sample.combine_chunks().to_batches()[0]
    search = partial(vectors.exact_degrees, queries=queries, threshold=threshold)
    partial_counts = points.mapInArrow(search, "node long, exact long")
    return partial_counts.groupBy("node").agg(F.sum("exact").alias("exact"))


def _estimate_recall(exact_degrees: DataFrame, degrees: DataFrame) -> float:
    """Return the lower of edge recall and mean per-node recall, so isolated pairs also count."""
    recall_expr = "coalesce(least(sum(degree) / sum(exact), avg(degree / exact)), 1)"
    return (
        degrees.join(broadcast(exact_degrees), "node")
        .selectExpr(recall_expr)
        .first()[0]
    )
