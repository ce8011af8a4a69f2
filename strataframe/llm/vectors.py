"""Cosine comparisons among the vectors that one task holds, in double precision.

Rows have a `node`, a `vector` and a `space`. Only vectors of one space are compared, and they are
equally long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from strataframe.llm.arrays import lengths_to_offsets, ranges, run_offsets
from strataframe.llm.tasks import rebatch_by_key

NEIGHBOUR_SCHEMA = "node long, other long, cosine double"
NODE_STATS_SCHEMA = "node long, reached long, degree long, n_links long"
TREE_DEPTH = 62
LEAF_SIZE = 128


class UnitVectors:
    """Vectors of any lengths, none of them zero, each scaled to a norm of 1."""

    def __init__(self, vectors: pa.ListArray):
        self._lengths = vectors.value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        values = vectors.flatten().to_numpy().astype(np.float64)
        # Scaling by the largest component first keeps the squares from overflowing.
        values /= np.maximum.reduceat(np.abs(values), self._starts).repeat(
            self._lengths
        )
        values /= np.sqrt(np.add.reduceat(values * values, self._starts)).repeat(
            self._lengths
        )
        self._values = values

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Some equally long vectors as the rows of a matrix."""
        return self._values[ranges(self._starts[rows], self._lengths[rows])].reshape(
            len(rows), -1
        )

    def dots(self, others: UnitVectors) -> np.ndarray:
        """The cosine of each vector with the one in the same place."""
        return np.add.reduceat(self._values * others._values, self._starts)


def tree_paths(
    batches: Iterator[pa.RecordBatch], trees: range
) -> Iterator[pa.RecordBatch]:
    """Add `paths`: per random projection tree, the side of each hyperplane as one bit."""
    for rows in filter(len, batches):
        units = UnitVectors(rows["vector"])
        lengths = rows["vector"].value_lengths().to_numpy()
        paths = np.zeros((len(rows), len(trees)), np.int64)
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            matrix = units.matrix(chosen)
            for place, tree in enumerate(trees):
                planes = np.random.default_rng(tree).standard_normal(
                    (length, TREE_DEPTH)
                )
                paths[chosen, place] = (matrix @ planes > 0) @ (
                    1 << np.arange(TREE_DEPTH)
                )
        yield rows.append_column("paths", pa.array(list(paths)))


def leaf_neighbours(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """For rows sorted by space, tree and path: each one's nearest others in and beside its leaf.

    Looking a little beyond the leaf gives neighbours even to a row that is alone in it.
    """
    for rows in filter(len, batches):
        units = UnitVectors(rows["vector"])
        paths = rows["path"].to_numpy()
        found = []
        roots = np.union1d(
            *(run_offsets(rows[name].to_numpy()) for name in ("space", "tree"))
        )
        for start, end in pairwise(roots.tolist()):
            for leaf in _iter_tree_leaves(paths, start, end):
                around = np.arange(
                    max(leaf[0] - 2 * width, start), min(leaf[-1] + 2 * width, end)
                )
                found.append(_nearest(units, leaf, around, width, np.inf))
        yield _to_record_batch(rows, found)


def tile_neighbours(
    batches: Iterator[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For rows sorted by tile: their nearest partners there, and all that reach the threshold.

    Below the threshold, a partner is reported only if it is nearer than the row's `floor`.
    """
    for rows in rebatch_by_key(batches, "tile"):
        units = UnitVectors(rows["vector"])
        sides = rows["side"].to_numpy()
        floors = rows["floor"].to_numpy()
        found, held = [], 0
        for start, end in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
            members = np.arange(start, end)
            own_sides = sides[start:end]
            for side in set(own_sides.tolist()):
                askers = members[own_sides == side]
                others = members[own_sides == -side]
                if len(others):
                    asker, other, cosine = _nearest(
                        units, askers, others, width, threshold
                    )
                    useful = (cosine >= threshold) | (cosine > floors[asker])
                    found.append((asker[useful], other[useful], cosine[useful]))
                    held += len(cosine)
            if found and (held > 1 << 19 or end == len(rows)):
                yield _to_record_batch(rows, found)
                found, held = [], 0


def tile_tallies(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For rows sorted by tile: one row that sums up all of a member's links there.

    `degree` counts the partners that reach the threshold, `n_links` adds up their `copies`, and
    `reached` is the least node that the tile's links lead to.
    """
    for rows in rebatch_by_key(batches, "tile"):
        units = UnitVectors(rows["vector"])
        sides, nodes, copies = (
            rows[name].to_numpy() for name in ("side", "node", "copies")
        )
        reached, degrees, n_links = np.zeros((3, len(rows)), np.int64)
        for start, end in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
            members = np.arange(start, end)
            matrix = units.matrix(members)
            are_partners = sides[members, None] == -sides[members]
            linked = np.triu(are_partners & (matrix @ matrix.T >= threshold), 1)
            linked = linked | linked.T
            degrees[members], n_links[members] = (
                linked.sum(axis=1),
                linked @ copies[members],
            )
            reached[members] = _propagate_min_labels(linked, nodes[members])
        tallies = {
            "node": nodes,
            "reached": reached,
            "degree": degrees,
            "n_links": n_links,
        }
        yield pa.record_batch(tallies).filter(pa.array(degrees > 0))


def exact_degrees(
    batches: Iterator[pa.RecordBatch], queries: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each query, the number of other rows that reach the threshold, by brute force."""
    asking = UnitVectors(queries["vector"])
    spaces = queries["space"].to_numpy()
    nodes = queries["node"].to_numpy()
    degrees = np.zeros(len(queries), np.int64)
    for batch in batches:
        for start in range(0, len(batch), 1024):
            rows = batch.slice(start, 1024)
            units = UnitVectors(rows["vector"])
            row_spaces, row_nodes = rows["space"].to_numpy(), rows["node"].to_numpy()
            for space in np.intersect1d(spaces, row_spaces):
                askers, others = (
                    np.flatnonzero(own == space) for own in (spaces, row_spaces)
                )
                linked = asking.matrix(askers) @ units.matrix(others).T >= threshold
                degrees[askers] += (
                    linked & (nodes[askers, None] != row_nodes[others])
                ).sum(axis=1)
    yield pa.record_batch({"node": nodes[degrees > 0], "exact": degrees[degrees > 0]})


def _iter_tree_leaves(paths: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
    """Split at the first hyperplane that parts the rows, or in the middle if none does."""
    if end - start <= LEAF_SIZE:
        yield np.arange(start, end)
        return
    bit = int(paths[start] ^ paths[end - 1]).bit_length() - 1
    middle = (start + end) // 2
    if bit >= 0:
        middle = start + int(
            paths[start:end].searchsorted(paths[end - 1] >> bit << bit)
        )
    yield from _iter_tree_leaves(paths, start, middle)
    yield from _iter_tree_leaves(paths, middle, end)


def _nearest(
    units: UnitVectors,
    askers: np.ndarray,
    others: np.ndarray,
    width: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cosines = units.matrix(askers) @ units.matrix(others).T
    cosines[askers[:, None] == others] = -np.inf
    wanted = cosines >= threshold
    nearest = np.argpartition(-cosines, min(width, len(others)) - 1, axis=1)[:, :width]
    wanted[np.arange(len(askers))[:, None], nearest] = True
    rows, columns = cells = np.nonzero(wanted & (cosines > -np.inf))
    return askers[rows], others[columns], cosines[cells]


def _propagate_min_labels(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        lower = np.where(linked, nodes, nodes[:, None]).min(axis=1)
        if np.array_equal(lower, nodes):
            return nodes
        nodes = lower


def _to_record_batch(rows: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
    askers, others, cosines = map(np.concatenate, zip(*found))
    nodes = rows["node"].to_numpy()
    return pa.record_batch(
        {"node": nodes[askers], "other": nodes[others], "cosine": cosines}
    )
