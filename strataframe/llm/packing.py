"""Pack documents into fixed-length training sequences with minimal padding.

Documents are tokenised and packed in the same task, one window at a time, so full sequences are
never shuffled. Only partially filled sequences are pooled and repacked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from strataframe.functions.columns import quoted_col
from strataframe.llm import bin_completion
from strataframe.llm.arrays import lengths_to_offsets, offsets_to_row_indices, ranges
from strataframe.llm.frames import sanitize_text
from strataframe.llm.tasks import share
from strataframe.llm.texts import blocks
from strataframe.llm.tokens import TextEncoder
from strataframe.workspace import snapshot

# Bytes of text per window and tokens per repacking pool. Each amounts to a few thousand pieces.
WINDOW_BYTES = 8 << 20
POOL_TOKENS = 8 << 20

_PIECE_SCHEMA = (
    "piece int, start long, length long, ids binary, sequence_id long, offset long"
)


def pack_sequences(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    *,
    steps_per_piece: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise every document and pack it into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full pieces plus a remainder. Returns one
    row per piece: the document id, `piece` (zero-based), `start` (token offset in the document),
    `length`, `ids` (little-endian uint32), `sequence_id` and `offset` (token offset in the
    sequence).

    `steps_per_piece` limits the search for a better packing than best-fit decreasing; every piece
    is packed regardless of its value. A null or empty text yields one piece containing the
    end-of-text token. Duplicate rows are packed separately, and ids may be null. Other columns are
    ignored. Which pieces share a sequence depends on the input row order.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    rows = documents.select(
        quoted_col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}, loose boolean"
    broadcast_encoder = share(documents.sparkSession, encoder)
    pack = partial(
        _pack_windows,
        encoder=broadcast_encoder,
        capacity=capacity,
        effort=steps_per_piece,
    )
    packed = snapshot(rows.mapInArrow(pack, schema), compression="zstd")

    def repack(pool_key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.drop_columns("pool")
        unassigned = pieces.drop_columns(["sequence_id", "offset", "loose"])
        repacked = _assign_to_sequences(
            unassigned, (2 * pool_key[0].as_py() + 1) << 32, capacity, steps_per_piece
        )
        return min(
            pieces, repacked, key=lambda packing: len(packing["sequence_id"].unique())
        )

    underfilled = packed.filter("loose")
    n_pools = (underfilled.agg(F.sum("length")).first()[0] or 0) // POOL_TOKENS + 1
    pooled = underfilled.withColumn("pool", pmod(xxhash64("sequence_id"), lit(n_pools)))
    pieces = packed.filter("not loose").union(
        pooled.groupBy("pool").applyInArrow(repack, schema)
    )
    return pieces.drop("loose").withColumnRenamed("id", id_column)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with token `ids` and piece start `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.offset").alias("offsets"),
    )


def _pack_windows(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int, effort: int
) -> Iterator[pa.RecordBatch]:
    # To keep sequence ids unique, tasks use even blocks of 2**32 ids and pools use odd blocks.
    first_sequence_id = 2 * TaskContext.get().partitionId() << 32
    for batch in batches:
        row_offset = 0
        for window in blocks(batch["text"], WINDOW_BYTES):
            doc_ids = batch["id"].slice(row_offset, len(window))
            pieces = _split_into_pieces(
                doc_ids, *encoder.value.encode(window), capacity
            )
            yield from _assign_to_sequences(
                pieces, first_sequence_id, capacity, effort
            ).to_batches()
            row_offset += len(window)
            first_sequence_id += len(pieces)


def _split_into_pieces(
    doc_ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Table:
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(tokens))
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype("i4")),
        pa.py_buffer(tokens.astype("<u4")),
    ]
    return pa.table(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _assign_to_sequences(
    pieces: pa.Table, first_sequence_id: int, capacity: int, effort: int
) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    bins = bin_completion.pack_bins(
        lengths.tolist(), capacity, effort * max(len(lengths), 1000)
    )
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    token_offsets = lengths_to_offsets(slot_lengths)
    # Pieces of equal length are interchangeable, so assign them to that length's slots in order.
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    bin_indices = offsets_to_row_indices(bin_offsets)[slot_indices]
    return (
        pieces.append_column("sequence_id", pa.array(first_sequence_id + bin_indices))
        .append_column(
            "offset",
            pa.array(
                token_offsets[slot_indices] - token_offsets[bin_offsets[bin_indices]]
            ),
        )
        .append_column(
            "loose",
            pa.array(np.diff(token_offsets[bin_offsets])[bin_indices] < capacity),
        )
    )
