"""Remove boilerplate lines that appear on many sites, such as menus, notices and licences.

Repetition within a single site does not make a line boilerplate. Only the number of distinct sites
matters, which is estimated in constant space with one HyperLogLog sketch per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strataframe.functions.columns import quoted_col
from strataframe.llm.frames import (
    WHITESPACE,
    join_narrow_table,
    hash_text,
    bind_once,
    hash_row,
    unique_column_name,
    sanitize_text,
)
from strataframe.operators.joins import join_lookup
from strataframe.workspace import Materializer, passing_snapshots, snapshot

# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STD_ERRORS = 6


def remove_cross_site_lines(
    documents: DataFrame,
    min_sites: int = 5,
    *,
    keep_first: bool = False,
    sketch_bits: int = 10,
    site: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites and add `n_lines_removed`.

    Text is split on line feeds, and lines are compared after trimming whitespace. Remaining lines
    keep their content and order. With `keep_first`, each line is retained in the document with the
    lowest ID, so widely syndicated text is not removed from the corpus entirely.

    All rows are returned, even if their text becomes empty. Blank lines are never removed and null
    text stays null. Null sites count as a single site, null IDs sort last, and duplicate rows get
    the same result.
    """
    row_key = hash_row(quoted_col(id_column), sanitize_text(text))
    doc_id = quoted_col(id_column)
    text_lines = split(sanitize_text(text), "\n")
    doc_ref = struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), row_key.alias("key")
    )
    split_df = documents.select(doc_ref, xxhash64(quoted_col(site)), text_lines).toDF(
        "owner", "site", "pieces"
    )
    exploded_df = split_df.select(
        "owner", "site", posexplode_outer("pieces").alias("place", "piece")
    )
    trimmed_line = btrim("piece", lit(WHITESPACE))
    hashed_df = exploded_df.filter(trimmed_line != "").select(
        "owner", "site", "place", hash_text(trimmed_line).alias("line")
    )

    positions_col = unique_column_name(documents, "places")
    with passing_snapshots(documents.sparkSession) as materialize:
        lines_df = materialize(hashed_df)
        boilerplate_df = materialize(
            find_cross_site_lines(lines_df, min_sites, sketch_bits, materialize)
        )
        to_remove_df = join_lookup(lines_df, boilerplate_df, ["line"], "inner")
        if keep_first:
            to_remove_df = to_remove_df.filter("owner.key != first.key")
        by_document = to_remove_df.groupBy(col("owner.key").alias("key"))
        removals_df = snapshot(
            by_document.agg(collect_set("place").alias(positions_col))
        )

    def rebuild_text(all_lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), positions_col
        )
        return array_join(
            transform(remaining_positions, lambda pos: all_lines[pos]), "\n"
        )

    is_unchanged = col(positions_col).isNull()
    output_cols = {
        text: when(is_unchanged, quoted_col(text)).otherwise(
            bind_once(text_lines, rebuild_text)
        ),
        "n_lines_removed": when(is_unchanged, 0)
        .otherwise(size(positions_col))
        .cast("long"),
    }
    return (
        join_narrow_table(documents, row_key, removals_df)
        .withColumns(output_cols)
        .drop(positions_col)
    )


def find_cross_site_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int, materialize: Materializer
) -> DataFrame:
    """Return each `line` seen on at least `min_sites` sites, with its minimum `owner` as `first`.

    Sketches are merged both before and after the shuffle, so even a heavily skewed line costs only
    one sketch per task. Exact counts are computed only for estimates near the threshold.
    """
    error_margin = 1 + min_sites * MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates_df = lines_df.groupBy("line").agg(
        approx_site_count.alias("sites"), F.min("owner").alias("first")
    )
    candidates_df = materialize(
        estimates_df.filter(col("sites") >= min_sites - error_margin)
    )

    is_above_margin = col("sites") > min_sites + error_margin
    borderline_df = join_lookup(
        lines_df, materialize(candidates_df.filter(~is_above_margin)), ["line"], "inner"
    )
    exact_counts_df = (
        borderline_df.select("line", "first", "site")
        .distinct()
        .groupBy("line", "first")
        .count()
    )
    confirmed_df = exact_counts_df.filter(col("count") >= min_sites).drop("count")
    return candidates_df.filter(is_above_margin).drop("sites").union(confirmed_df)
