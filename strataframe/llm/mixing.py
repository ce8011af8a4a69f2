"""Source mixing to target weights, by sampling each document an integer number of times.

A source with a sampling rate of 1.4 includes every document once, and a second time with
probability 0.4. Independent Bernoulli draws would miss the target by about the square root of the
source's size. Pivotal sampling (Deville and Tillé, 1998) instead transfers probability mass,
measured in words, between two documents until one is fully included or excluded. Each pairwise step
preserves both the total word count and each document's expected value.

Sampling runs in leaf nodes of a few thousand documents. Each leaf leaves at most one document
undecided, which moves up a tree to be paired with those from other leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from strataframe.functions.columns import quoted_col
from strataframe.llm.arrays import run_offsets
from strataframe.llm.frames import (
    WORD_PATTERN,
    join_narrow_table,
    hash_row,
    unique_column_name,
    hash_uniform,
    sanitize_text,
)
from strataframe.llm.tasks import rebatch_by_key
from strataframe.operators.ranking import running_totals
from strataframe.workspace import Materializer, passing_snapshots, snapshot

# Target number of documents per leaf, and number of children per internal node.
FAN_IN = 2048


def mix_sources(
    documents: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    most_copies: int = 3,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `size` (in words), `source_size`, `target` (per source) and `copies` to every document.

    `weight` is an expression over the per-source columns `source`, `source_size` and `rank`
    (zero-based, in code point order, nulls last). A total of `budget` times the corpus word count
    is allocated to the sources by weight. Each target is capped at `most_copies` times the source's
    size, and the excess is redistributed among the other sources.

    The word count sampled from a source is within half a document of its target. The result depends
    only on the rows and the seed. A null source is treated like any other, and a null or negative
    weight counts as 0. Texts that are null or have no words are never sampled. Duplicate rows are
    sampled separately.
    """
    metadata = to_json(
        struct(*[quoted_col(name) for name in documents.drop(text).columns])
    )
    key = hash_row(quoted_col(text), metadata)
    doc_stats = documents.select(
        key.alias("key"),
        quoted_col(source).alias("source"),
        regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(seed), quoted_col(id_column), quoted_col(text)).alias("lot"),
    )
    with passing_snapshots(documents.sparkSession) as materialize:
        unique_docs = materialize(
            doc_stats.groupBy(*doc_stats.columns).agg(F.count("*").alias("rows"))
        )
        sources = materialize(
            _with_target_sizes(
                materialize(_aggregate_sources(unique_docs, weight)),
                budget,
                most_copies,
            )
        )
        sampled = _run_pivotal_sampling(
            _build_leaf_rows(unique_docs, sources), materialize
        )
        copies = (col("whole") + (col("mass") > 0).cast("int")).alias("copies")
        copy_counts = snapshot(
            sampled.select("key", "size", "source_size", "target", copies)
        )
        has_duplicates = not unique_docs.filter("rows > 1").isEmpty()

    if has_duplicates:
        # Each duplicate has its own row in copy_counts, so deduplicate and let the join fan out.
        temp_col = unique_column_name(documents, "key")
        documents = (
            documents.withColumn(temp_col, key)
            .dropDuplicates([temp_col])
            .drop(temp_col)
        )
    return join_narrow_table(documents, key, copy_counts, "inner")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    copy_indices = sequence(lit(0), col("copies") - 1)
    return mixed.filter("copies > 0").withColumn("copy", explode(copy_indices))


def _aggregate_sources(unique_docs: DataFrame, weight: Column) -> DataFrame:
    """Compute each source's size, weight and range of leaf node ids."""
    totals = unique_docs.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(F.sum("rows") / FAN_IN).alias("width"),
        lit(1).alias("sources"),
    )
    ranked = running_totals(
        totals, [], [col("source").asc_nulls_last()], ["sources", "width"]
    )
    renamed = ranked.withColumnsRenamed(
        {"sources_before": "rank", "width_before": "first_node"}
    )
    clamped = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    return renamed.select(
        "source", "source_size", "width", "first_node", clamped.alias("weight")
    )


def _with_target_sizes(
    sources: DataFrame, budget: float, most_copies: int
) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    The words per unit of weight are raised until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(most_copies)
    weight = col("weight")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap)).drop(
                "weight"
            )
        scale = max(scale, (budget * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _build_leaf_rows(unique_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Build one row per document with its leaf, `whole` copies and expected extra words (`mass`).

    Heavily duplicated rows are distributed to the leaves in chunks, and are only exploded into
    individual rows after the shuffle.
    """
    joined = unique_docs.join(
        sources.withColumnRenamed("source", "name"), expr("source <=> name")
    )
    chunks = joined.selectExpr("*", f"explode(sequence(0, rows - 1, {FAN_IN})) skipped")
    leaves = chunks.selectExpr(
        "*", "first_node + pmod(xxhash64(lot, skipped), width) node"
    )
    explode_expr = (
        f"explode(sequence(skipped, least(skipped + {FAN_IN}, rows) - 1)) repeat"
    )
    rate_expr = "if(size > 0, target / source_size, 0)"
    return (
        leaves.drop("source", "name")
        .repartition("node")
        .selectExpr("*", explode_expr)
        .selectExpr(
            *("key", "size", "source_size", "target", "first_node", "width", "node"),
            "xxhash64(lot, repeat) lot",
            f"int({rate_expr}) whole",
            f"({rate_expr} % 1) * size mass",
        )
    )


def _run_pivotal_sampling(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Run pivotal sampling level by level until each row's `mass` is either 0 or its full size."""
    level_results = []
    for level in count():
        # Pair long documents first, so that the remaining undecided one tends to be short.
        sorted_df = df.sortWithinPartitions("node", desc("size"), "lot", "key")
        with_draws = sorted_df.withColumn("coin", hash_uniform(level, col("lot")))
        level_results.append(
            materialize(with_draws.mapInArrow(_pivotal_round_batches, df.schema))
        )
        undecided = level_results[-1].filter("0 < mass and mass < size")
        if undecided.isEmpty():
            return reduce(DataFrame.union, level_results).filter(
                "mass <= 0 or mass >= size"
            )
        parent_cols = {
            "node": expr(f"first_node + (node - first_node) div {FAN_IN}"),
            "width": ceil(col("width") / FAN_IN),
        }
        df = undecided.withColumns(parent_cols).repartition("node")


def _pivotal_round_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node"):
        sizes, masses, draws = (
            batch[name].to_numpy().tolist() for name in ("size", "mass", "coin")
        )
        rounded = []
        for start, end in pairwise(run_offsets(batch["node"].to_numpy()).tolist()):
            node_masses = pivotal_round(
                sizes[start:end], masses[start:end], draws[start:end]
            )
            if batch["width"][start].as_py() == 1:
                node_masses = [
                    size * (2 * mass >= size)
                    for size, mass in zip(sizes[start:end], node_masses)
                ]
            rounded += node_masses
        yield batch.drop_columns(["mass", "coin"]).append_column(
            "mass", pa.array(rounded, "f8")
        )


def pivotal_round(
    sizes: list[int], masses: list[float], draws: list[float]
) -> list[float]:
    """Transfer mass between items until at most one has a mass strictly between 0 and its size.

    The total mass is preserved. If `draws` are uniform on [0, 1), so is each item's expected mass.
    """
    masses, pivot = list(masses), None
    for i, (size, draw) in enumerate(zip(sizes, draws)):
        if not 0 < masses[i] < size:
            continue
        if pivot is not None:
            pair_mass = masses[pivot] + masses[i]
            upper = min(pair_mass, size)
            lower = max(pair_mass - sizes[pivot], 0)
            rounds_up = draw * (upper - lower) < masses[i] - lower
            receiver, donor = (i, pivot) if rounds_up else (pivot, i)
            masses[receiver] = min(pair_mass, sizes[receiver])
            masses[donor] = pair_mass - masses[receiver]
        candidates = (i,) if pivot is None else (i, pivot)
        pivot = next((j for j in candidates if 0 < masses[j] < sizes[j]), None)
    return masses
