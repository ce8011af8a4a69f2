"""Binning of numeric columns using predefined edges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from strataframe.functions.columns import double_sql, quoted, text_sql


@dataclass(frozen=True)
class Bins:
    """Labelled bins that exclude their lower edge and include their upper edge.

    Missing and out-of-range values get a null label and bin number.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != max(len(self.edges) - 1, 0):
            raise ValueError(
                f"{len(self.edges)} edges do not fit {len(self.labels)} labels"
            )

    @classmethod
    def intervals(cls, edges: Sequence[float]) -> Bins:
        """Create bins labelled in interval notation, such as `(1920, 1930]`."""
        return cls(
            tuple(edges), tuple(f"({low}, {high}]" for low, high in pairwise(edges))
        )

    def label(self, col_name: str) -> Column:
        """Return the bin label for each value in the column."""
        return self._choose(col_name, map(text_sql, self.labels), "string")

    def number(self, col_name: str) -> Column:
        """Return the 1-based bin number for each value in the column."""
        return self._choose(col_name, map(str, range(1, len(self.edges))), "int")

    def upper_edge(self, col_name: str) -> Column:
        """Return the upper bin edge for each value in the column."""
        return self._choose(col_name, map(double_sql, self.edges[1:]), "double")

    def _choose(self, col_name: str, result_exprs: Iterable[str], dtype: str) -> Column:
        value = quoted(col_name)
        cases = "".join(
            f" when {value} > {double_sql(low)} and {value} <= {double_sql(high)} then {result_expr}"
            for (low, high), result_expr in zip(pairwise(self.edges), result_exprs)
        )
        return expr(f"case when {value} is null then {dtype}(null){cases} end")


def equal_width_edges(min_value: float, max_value: float, num_bins: int) -> list[float]:
    """Return `num_bins + 1` evenly spaced edges, ending exactly at `max_value`."""
    width = (max_value - min_value) / num_bins
    return [min_value + i * width for i in range(num_bins)] + [max_value]


def bin_number_sql(value: str, edges: Sequence[float], *, right_closed: bool) -> str:
    """Build SQL that finds a value's 1-based bin number by binary search over the edges.

    Comparing against the edges, rather than dividing by the bin width, ensures that a value exactly
    on an edge respects `right_closed`. The first and last bins include their outer edges.
    """
    comparison_op = "<=" if right_closed else "<"

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{value} {comparison_op} {double_sql(edges[mid])}"
        return f"if({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return f"if({value} is null, null, {build_search_sql(1, len(edges) - 1)})"
