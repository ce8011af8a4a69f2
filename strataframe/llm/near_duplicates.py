"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Each distinct text is a graph node with a SetSketch. Locality-sensitive hashing (LSH) puts nodes
that match on a band of registers in the same bucket. Candidate pairs in a bucket are screened by
the joint likelihood of their sketches, and become edges only if their exact similarity confirms it.

Most buckets hold copies of one text, so every node is first compared with a single pivot. Only the
pairs still in different components are then compared exhaustively, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode_outer,
    first,
    lit,
    max_by,
    min_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    substring,
    xxhash64,
)

from strataframe.functions.columns import quoted_col
from strataframe.llm import set_sketch
from strataframe.llm.arrays import (
    lengths_to_offsets,
    ranges,
    run_offsets,
    split_by_budget,
)
from strataframe.llm.components import connected_components, with_component
from strataframe.llm.frames import join_narrow_table, hash_text, sanitize_text
from strataframe.llm.shingles import compute_shingle_sets
from strataframe.llm.tasks import apply_text_udf, rebatch_by_key
from strataframe.llm.texts import blocks
from strataframe.llm.tiles import assign_tiles, get_partner_ranges
from strataframe.workspace import Materializer, passing_snapshots, snapshot

# A bucket is crowded if at least this many of its members are outside its largest component.
CROWDED = 1024

# Number of shingles that count as one unit of load (one typical member) when sizing tiles.
SHINGLES_PER_LOAD_UNIT = 4000

PAIR_BATCH_SIZE = 50_000


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and add `n_shingles`, `component_id` and `kept` columns.

    Documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the minimum id in the connected component, and `kept` is true if it equals the
    row's id. There are no false positives. A pair exactly at the threshold is missed with a
    probability of about `miss_rate`, and more similar pairs far less often.

    A text that is null or has no words has no shingles and matches nothing. Rows with duplicate ids
    are each evaluated on their own text, so exact duplicates of a kept row are all kept. Null ids
    are ignored when choosing `component_id`; such a row is kept only if its component has no
    non-null id.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be in (0, 1]"
        )
    matcher = _NearDuplicateMatcher(shingle_words, threshold, miss_rate)
    text_hash = hash_text(sanitize_text(text))
    doc_id = quoted_col(id_column)
    rows = documents.select(
        doc_id.alias("id"), sanitize_text(text).alias("text"), text_hash.alias("key")
    )
    with passing_snapshots(documents.sparkSession) as materialize:
        nodes = materialize(_sketch_distinct_texts(rows, matcher))
        clustered = materialize(
            with_component(
                nodes.drop("registers"),
                _find_duplicate_components(rows, nodes, matcher, materialize),
            )
        )
        component_ids = materialize(
            clustered.groupBy("component").agg(F.min("id").alias("component_id"))
        )
        labeled = clustered.join(component_ids, "component")
        component_lookup = snapshot(labeled.select("key", "n_shingles", "component_id"))

    joined = join_narrow_table(documents, text_hash, component_lookup)
    filled = joined.withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": coalesce("component_id", doc_id),
        }
    )
    return filled.withColumn("kept", doc_id.eqNullSafe(col("component_id")))


def _sketch_distinct_texts(
    rows: DataFrame, matcher: _NearDuplicateMatcher
) -> DataFrame:
    """Return one sketch per distinct text that has words, deduplicating before the shuffle."""
    sketch = apply_text_udf(
        rows.sparkSession, matcher.sketch, "text", "n_shingles long, registers binary"
    )
    sketched = rows.select("id", "key", sketch.alias("sketch")).select(
        "id", "key", "sketch.*"
    )
    min_aggs = [F.min(name).alias(name) for name in ("id", "n_shingles", "registers")]
    distinct = sketched.filter("n_shingles > 0").groupBy("key").agg(*min_aggs)
    return distinct.withColumn("node", monotonically_increasing_id())


def _find_duplicate_components(
    rows: DataFrame,
    nodes: DataFrame,
    matcher: _NearDuplicateMatcher,
    materialize: Materializer,
) -> DataFrame:
    members = materialize(_get_bucket_members(nodes, matcher.band_width, materialize))
    candidate_nodes = materialize(nodes.join(members.select("node").distinct(), "node"))
    candidate_keys = candidate_nodes.select(struct("id", "key").alias("key"), "node")
    with_texts = join_narrow_table(rows, struct("id", "key"), candidate_keys, "inner")
    texts = materialize(with_texts.groupBy("node").agg(first("text").alias("text")))

    def find_edges(groups: DataFrame) -> DataFrame:
        sketches = candidate_nodes.select("node", "n_shingles", "registers")
        tiles = assign_tiles(groups, materialize).join(sketches, "node")
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
        candidates = sorted_tiles.mapInArrow(matcher.screen, _CANDIDATE_SCHEMA).join(
            texts, "node"
        )
        sorted_candidates = candidates.repartition("tile").sortWithinPartitions("tile")
        return sorted_candidates.mapInArrow(matcher.verify, "node long, component long")

    components = connected_components(
        find_edges(_group_by_pivot(members, materialize)), materialize
    )
    unresolved = members.drop("pivot")
    pending_count = float("inf")
    for attempt in count():
        unresolved = _find_multi_component_buckets(unresolved, components, materialize)
        crowded = unresolved.filter("crowded")
        previous_count = pending_count
        pending_count = crowded.filter("not settled").count()
        if not 0 < pending_count < 0.7 * previous_count:
            break
        pivot_groups = _group_by_pivot(
            _resample_pivots(crowded, attempt, materialize), materialize
        )
        components = connected_components(
            components.union(find_edges(pivot_groups)), materialize
        )
    if pending_count:
        isolated_nodes = _find_isolated_nodes(
            texts.join(crowded.select("node").distinct(), "node"), matcher
        )
        remaining = crowded.join(isolated_nodes, "node", "anti")
        unresolved = materialize(
            unresolved.filter("not crowded").unionByName(remaining)
        )
    return connected_components(
        components.union(find_edges(unresolved.drop("crowded"))), materialize
    )


def _get_bucket_members(
    nodes: DataFrame, band_width: int, materialize: Materializer
) -> DataFrame:
    """Return the members of each multi-node LSH bucket (`group`), with its minimum as `pivot`."""
    band_bytes = 2 * band_width
    buckets = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(set_sketch.NUM_REGISTERS // band_width)
    ]
    load = ceil(col("n_shingles") / SHINGLES_PER_LOAD_UNIT).alias("load")
    entries = nodes.select(
        "node", load, posexplode(array(*buckets)).alias("band", "group")
    )
    node_bounds = entries.groupBy("group").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return entries.join(
        materialize(node_bounds.filter("pivot < last").drop("last")), "group"
    )


def _group_by_pivot(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Group nodes by their most frequent pivot, and add each pivot to its own group."""
    by_node = members.filter("node != pivot").groupBy("node", "load")
    assignments = materialize(
        by_node.agg(mode("pivot", deterministic=True).alias("group"))
    )
    pivots = assignments.selectExpr(
        "group node", "1L load", "group", "false settled"
    ).distinct()
    pivot_groups = assignments.withColumn("settled", lit(True)).union(pivots)
    return pivot_groups.selectExpr("*", "node component", "-1 band")


def _resample_pivots(
    members: DataFrame, seed: int, materialize: Materializer
) -> DataFrame:
    """Assign members that are not `settled` a pivot sampled at random from their whole bucket."""
    sample_key = xxhash64(lit(seed), "node")
    pivots = materialize(
        members.groupBy("group").agg(min_by("node", sample_key).alias("pivot"))
    )
    return members.filter("not settled").join(pivots, "group")


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the members of multi-component buckets, marking the largest component `settled`."""
    clustered = materialize(
        with_component(members.select("group", "band", "node", "load"), components)
    )
    component_sizes = clustered.groupBy("group", "component").count().groupBy("group")
    outside_count = (F.sum("count") - F.max("count")).alias("outsiders")
    bucket_stats = component_sizes.agg(
        max_by("component", "count").alias("largest"), outside_count
    )
    return clustered.join(
        materialize(bucket_stats.filter("outsiders > 0")), "group"
    ).selectExpr(
        *clustered.columns,
        "component = largest settled",
        f"outsiders >= {CROWDED} crowded",
    )


def _find_isolated_nodes(texts: DataFrame, matcher: _NearDuplicateMatcher) -> DataFrame:
    """Return the nodes that have too many unique shingles to match any other node in `texts`.

    Pages that share a long template collide in the same buckets without being near duplicates.
    Counting their shingles prunes them exactly, in linear time.
    """
    shingles = apply_text_udf(
        texts.sparkSession, matcher.shingle_lists, "text", "array<long>"
    )
    occurrences = texts.select("node", shingles.alias("shingles")).select(
        "node",
        size("shingles").alias("size"),
        explode_outer("shingles").alias("shingle"),
    )
    min_aggs = [F.min(name).alias(name) for name in ("node", "size")]
    shingle_stats = occurrences.groupBy("shingle").agg(
        *min_aggs, F.count("*").alias("uses")
    )
    unique_counts = shingle_stats.filter("uses = 1").groupBy("node", "size").count()
    shared_count = col("size") - col("count")
    min_ratio = matcher.ratio
    return unique_counts.filter(
        shared_count * min_ratio.denominator
        < col("size").cast("long") * min_ratio.numerator
    )


_CANDIDATE_SCHEMA = "tile long, node long, component long, partners array<long>"


@dataclass(frozen=True)
class _NearDuplicateMatcher:
    """Similarity settings and the executor-side sketching, screening and verification steps."""

    shingle_words: int
    threshold: float
    miss: float

    @cached_property
    def band_width(self) -> int:
        return set_sketch.band_width(self.threshold, self.miss)

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = compute_shingle_sets(texts, self.shingle_words)
        registers = [row.tobytes() for row in set_sketch.sketch(shingles, offsets)]
        fields = {"n_shingles": np.diff(offsets), "registers": registers}
        return pa.record_batch(fields).to_struct_array()

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets = compute_shingle_sets(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the members of candidate pairs, and add their `partners`."""
        for tiles in rebatch_by_key(batches, "tile"):
            bounds = run_offsets(tiles["tile"].to_numpy())
            pair_counts = np.add.reduceat(get_partner_ranges(tiles)[1], bounds[:-1])
            for start, end in split_by_budget(pair_counts, PAIR_BATCH_SIZE):
                rows = tiles.slice(bounds[start], bounds[end] - bounds[start])
                left, right = self._likely_pairs(rows)
                offsets = lengths_to_offsets(
                    np.bincount(left, minlength=len(rows))
                ).astype(np.int32)
                partners = pa.ListArray.from_arrays(offsets, rows["node"].take(right))
                members = rows.select(["tile", "node", "component"])
                yield members.append_column("partners", partners).take(
                    np.union1d(left, right)
                )

    def _likely_pairs(self, rows: pa.RecordBatch) -> np.ndarray:
        starts, counts = get_partner_ranges(rows)
        pairs = np.stack(
            [np.repeat(np.arange(len(rows)), counts), ranges(starts, counts)]
        )
        sizes = rows["n_shingles"].to_numpy()
        components = rows["component"].to_numpy()
        smaller = np.minimum(*sizes[pairs])
        larger = np.maximum(*sizes[pairs])
        pairs = pairs[
            :, np.not_equal(*components[pairs]) & self._reaches(smaller, larger)
        ]

        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2")
        left, right = registers.reshape(len(rows), -1)[pairs]
        n_bands = set_sketch.NUM_REGISTERS // self.band_width
        width = self.band_width
        band_matches = (
            (left == right)[:, : n_bands * width]
            .reshape(-1, n_bands, width)
            .all(axis=2)
        )
        # A pair that shares several buckets is compared only in its first matching band.
        band = rows["band"].to_numpy()[pairs[0]]
        should_compare = (band < 0) | (band == band_matches.argmax(axis=1))
        likelihood = set_sketch.JointLikelihood(
            left[should_compare],
            right[should_compare],
            *sizes[pairs[:, should_compare]],
        )
        return pairs[:, should_compare][
            :, likelihood.may_reach(self.threshold, self.miss)
        ]

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Check exact similarity and emit the fewest edges that merge each tile's matches."""
        for tiles in rebatch_by_key(batches, "tile"):
            bounds = run_offsets(tiles["tile"].to_numpy())
            shingle_sets = self._each_set(tiles["text"])
            edges = []
            for start, end in pairwise(bounds.tolist()):
                members = (
                    tiles.slice(start, end - start).drop_columns("text").to_pylist()
                )
                edges += self._merges(members, list(islice(shingle_sets, end - start)))
            nodes, components = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": nodes, "component": components})

    def _each_set(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(texts, 1 << 20):
            shingles, offsets = compute_shingle_sets(block, self.shingle_words)
            yield from np.split(shingles, offsets[1:-1])

    def _merges(
        self, members: list[dict], shingle_sets: list[np.ndarray]
    ) -> list[tuple[int, int]]:
        by_node = {
            row["node"]: (row["component"], shingles)
            for row, shingles in zip(members, shingle_sets)
        }
        parents: dict[int, int] = {}

        def find_root(component: int) -> int:
            while component in parents:
                parents[component] = parents.get(parents[component], parents[component])
                component = parents[component]
            return component

        for row, shingles in zip(members, shingle_sets):
            for other_component, other_shingles in map(by_node.get, row["partners"]):
                low, high = sorted(
                    (find_root(row["component"]), find_root(other_component))
                )
                if low != high:
                    combined = np.sort(
                        np.concatenate([shingles, other_shingles]), kind="stable"
                    )
                    intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
                    if self._reaches(
                        intersection_size, len(combined) - intersection_size
                    ):
                        parents[high] = low
        return [(component, find_root(component)) for component in parents]

    def _reaches(
        self, numerator: np.ndarray | int, denominator: np.ndarray | int
    ) -> np.ndarray | bool:
        return numerator * self.ratio.denominator >= denominator * self.ratio.numerator
