"""Tests for connected components and for tiling pairwise comparisons within a group."""

from collections import Counter
from itertools import combinations, pairwise

from strataframe.llm.components import connected_components
from strataframe.llm.tiles import assign_tiles, get_partner_ranges
from strataframe.workspace import snapshot


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_components_match_reference_on_path_star_and_random_graphs(table, draw):
    edges = [*pairwise(range(100)), *pairwise(draw.sample(range(100, 200), 100))]
    edges += [(299, node) for node in range(200, 300)]
    edges += [(draw.randrange(300, 500), draw.randrange(300, 500)) for _ in range(150)]
    actual = connected_components(table("a long, b long", edges), snapshot).collect()
    assert sorted(actual) == [
        (n, c)
        for n, c in reference_connected_components(range(500), edges).items()
        if n != c
    ]


def test_each_pair_with_unsettled_member_is_in_exactly_one_bounded_tile(
    table, monkeypatch
):
    monkeypatch.setattr("strataframe.llm.tiles.BLOCK_LOAD", 8)
    members = [
        (node // 100, node, 1, node % 3 > 0 or node > 200) for node in range(97, 205)
    ]
    schema = "group long, node long, load long, settled boolean"
    tiles_df = assign_tiles(table(schema, members), snapshot)
    batch = tiles_df.orderBy("tile", "side").toArrow().combine_chunks().to_batches()[0]
    nodes = batch["node"].to_pylist()
    actual = [
        (min(node, partner), max(node, partner))
        for node, start, count in zip(nodes, *get_partner_ranges(batch))
        for partner in nodes[start : start + count]
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and not a[3] & b[3]
    ]
    assert sorted(actual) == expected
    assert max(Counter(batch["tile"].to_pylist()).values()) <= 32
