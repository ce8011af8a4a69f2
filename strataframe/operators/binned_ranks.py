"""Approximate Spearman rank correlation with a guaranteed error bound and no row shuffle or sort.

Values are assigned to narrow bins, with a dedicated bin for each frequent value, and the bins are
ranked. The first pass computes each measure's bin counts over the complete rows of every pair, and
the second sums the rank products. The counts also give an upper bound on the binning error.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from strataframe.operators.array_sums import sum_over_batches
from strataframe.operators.rank_correlation import select_indexed_measures, spearman
from strataframe.workspace import create_literal_table

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With about 1/512 of the rows per bin, the correlation error is at most about 0.004.
_NUM_CUTS = 512
_NUM_BINS = 2 * _NUM_CUTS + 1

# Rows sampled to choose cut points. Affects the tightness of the error bound, not its validity.
_CUT_SAMPLE_SIZE = 20_000


def estimate_spearman(
    df: DataFrame, measures: Sequence[str], tolerance: float = 0.02
) -> DataFrame:
    """Approximate `spearman`, with every `rho` within `tolerance` of the exact value.

    Falls back to exact ranking for the measures of any pair whose rows are concentrated in too few
    bins to meet the tolerance.
    """
    measures_df = select_indexed_measures(df, measures)
    num_measures = len(measures)
    cuts = _compute_cut_points(measures_df)

    # Arrays are indexed by (measure, paired measure, bin). Ranks are mean-centred.
    counts = sum_over_batches(
        measures_df, partial(_count_bins, cuts), (num_measures, num_measures, _NUM_BINS)
    )
    pair_counts = counts.sum(axis=2)
    ranks = counts.cumsum(axis=2) - (counts + pair_counts[..., None]) / 2
    norms = np.sqrt((counts * ranks**2).sum(axis=2))
    products = sum_over_batches(
        measures_df,
        partial(_sum_rank_products, cuts, ranks),
        (num_measures, num_measures),
    )

    # Exact ranks are bin ranks plus within-bin offsets. The offsets are uncorrelated with the bin
    # ranks, and their squares sum to at most (c^3 - c) / 12 in a bin of c rows. This bounds the
    # angle between the exact and binned rank vectors, and a pair's correlation error is at most
    # the sum of its two angles.
    interval_counts = counts[..., ::2]
    angles = np.arctan2(
        np.sqrt((interval_counts**3 - interval_counts).sum(axis=2) / 12), norms
    )
    exceeds_tolerance = (angles + angles.T > tolerance) & ~np.eye(
        num_measures, dtype=bool
    )
    needs_exact = exceeds_tolerance.any(axis=1)

    estimates = []
    for a, b in combinations(range(num_measures), 2):
        if not (needs_exact[a] and needs_exact[b]):
            scale = norms[a, b] * norms[b, a]
            rho = (
                np.clip(products[a, b] / scale, -1, 1)
                if pair_counts[a, b] >= 3 and scale
                else None
            )
            estimates.append((measures[a], measures[b], int(pair_counts[a, b]), rho))
    schema = "column_a string, column_b string, n bigint, rho double"
    estimates_df = create_literal_table(df.sparkSession, estimates, schema)
    if not needs_exact.any():
        return estimates_df
    return estimates_df.union(
        spearman(df, [measures[i] for i in np.flatnonzero(needs_exact)])
    )


def _compute_cut_points(df: DataFrame) -> list[np.ndarray]:
    fraction = min(1.0, _CUT_SAMPLE_SIZE / max(df.count(), 1))
    cuts = []
    # Sample by a hash of the row values so the result does not depend on the file layout.
    sample_df = df.filter(f"pmod(xxhash64(*), 1e12) < {fraction} * 1e12").distinct()
    for column in sample_df.toArrow().columns:
        values = np.append(column.drop_null().to_numpy(), 0.0)
        cuts.append(
            np.unique(
                np.quantile(values, np.linspace(0, 1, _NUM_CUTS), method="nearest")
            )
        )
    return cuts


def _assign_bins(cuts: Sequence[np.ndarray], batch: np.ndarray) -> list[np.ndarray]:
    """Return bin indices: odd for values equal to a cut point, even for those between cuts."""
    cut_indices = [np.searchsorted(edges, values) for edges, values in zip(cuts, batch)]
    return [
        2 * indices + (edges.take(indices, mode="clip") == values)
        for edges, values, indices in zip(cuts, batch, cut_indices)
    ]


def _count_bins(cuts: Sequence[np.ndarray], batch: np.ndarray) -> np.ndarray:
    valid_masks = ~np.isnan(batch)
    return np.array(
        [
            [np.bincount(bins, mask_a & mask_b, _NUM_BINS) for mask_b in valid_masks]
            for bins, mask_a in zip(_assign_bins(cuts, batch), valid_masks)
        ]
    )


def _sum_rank_products(
    cuts: Sequence[np.ndarray], ranks: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    valid_masks = ~np.isnan(batch)
    bins = _assign_bins(cuts, batch)
    products = np.zeros(ranks.shape[:2])
    for a, b in combinations(range(len(batch)), 2):
        pair_mask = valid_masks[a] & valid_masks[b]
        products[a, b] = (
            ranks[a, b].take(bins[a]) * ranks[b, a].take(bins[b]) * pair_mask
        ).sum()
    return products
