"""Pack tokenized documents into fixed-length training sequences with little padding.

``chunk_documents`` tokenizes documents and splits those longer than a sequence. ``pack_chunks``
solves a cutting-stock problem over the chunk length histogram and assigns chunks to pattern slots
by rank. ``build_sequences`` concatenates the packed chunks into padded rows.

Token ids are stored as little-endian uint32 bytes; decode with ``np.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import binary_array, lengths_to_offsets, iter_text_batches
from martwright.llm.columns import unused_column_names
from martwright.llm.cutting_stock import bins_to_empty, pattern_waste, plan_patterns
from martwright.llm.tokenizer import shared_encoder
from martwright.scratch import materialize

_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MAX_BROADCAST_RUNS = 500_000


class _Placement(NamedTuple):
    """A rank range of one chunk size assigned to a pattern's bins, some of which may be emptied."""

    size: int
    first_rank: int
    end_rank: int
    first_bin: int
    n_bins: int
    n_emptied: int
    gap: int


_PLACEMENT_SCHEMA = (
    f"struct<{', '.join(f'{name}: long' for name in _Placement._fields)}>"
)


def chunk_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    tokenizer_file: str | os.PathLike | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of up to ``sequence_length``.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. Other columns are ignored. A null or empty text yields only the EOS
    token. Each input row is a separate document, even if it is a duplicate or has a null id.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, all_texts in (batch.columns for batch in batches):
            for texts in iter_text_batches(all_texts):
                ids, bounds = encoder().encode(texts)
                ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _pieces(
                    doc_ids, ids_with_eos, np.diff(bounds) + 1, sequence_length
                )
                doc_ids = doc_ids[len(texts) :]

    sanitized = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return sanitized.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    sequence_length: int = 1024,
    n_sizes: int = 128,
    max_padding: float = 0.01,
    summaries: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Lengths are rounded up into at most ``n_sizes`` buckets, which bounds the linear program and by
    default wastes up to 7 tokens per chunk. If the best patterns leave more than ``max_padding`` of
    the capacity unused, as when many chunks are just over half a sequence, some chunks are split to
    fit the gaps and the program is solved again. A ``max_padding`` of 1 disables splitting.

    Every row is packed once, including duplicates, and empty input produces no sequences. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Sequences with the same pattern have
    consecutive ids, so shuffle them before training.

    Chunks are ranked within each size without repartitioning, so size skew is not a bottleneck.
    They are shuffled once, by sequence. ``summaries`` are extra columns, such as a checksum,
    computed per chunk after the final split and before that shuffle. This keeps the token ids out
    of the shuffle unless the caller also selects them.
    """
    unit = math.ceil(sequence_length / n_sizes)
    capacity = sequence_length // unit
    temp_cols = size_col, rank_col, placement_col = unused_column_names(
        chunks, "size", "rank", "place"
    )
    size, rank, placement = map(F.col, temp_cols)
    size_in_units = F.least(F.ceil(F.col("length") / unit), F.lit(capacity))
    validated_size = F.when(
        F.col("length").between(1, sequence_length), size_in_units
    ).otherwise(
        F.raise_error(f"the length of a piece must be between 1 and {sequence_length}")
    )
    join_cond = (
        (size == placement["size"])
        & (placement["first_rank"] <= rank)
        & (rank < placement["end_rank"])
    )
    bin_index = (rank - placement["first_rank"]) % placement["n_bins"]
    min_bins = math.inf
    while True:
        ranked, counts = _rank_within_key(
            chunks.withColumn(size_col, validated_size), size_col, rank_col
        )
        placements = _places(
            np.array([counts.get(i, 0) for i in range(capacity + 1)]), max_padding
        )
        # The number of patterns, and so of placements, scales with distinct sizes, not chunk count.
        placements_df = chunks.sparkSession.createDataFrame(
            zip(placements), f"{placement_col} {_PLACEMENT_SCHEMA}"
        )
        packed = ranked.join(F.broadcast(placements_df), join_cond)
        n_bins = max((p.first_bin + p.n_bins for p in placements), default=0)
        if n_bins >= min_bins or not any(p.n_emptied for p in placements):
            break
        min_bins = n_bins
        split_length = F.when(
            bin_index < placement["n_emptied"], placement["gap"] * unit
        )
        chunks = _split_chunks(packed, split_length.otherwise(sequence_length)).drop(
            *temp_cols
        )

    sequence_window = Window.partitionBy("sequence_id").orderBy(size.desc(), rank)
    return (
        packed.withColumns(dict(summaries or {}))
        .withColumn("sequence_id", placement["first_bin"] + bin_index)
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .drop(*temp_cols)
    )


def build_sequences(
    packed: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` and ``pieces``.

    ``pieces`` lists each chunk's ``offset``, ``length``, ``doc_id`` and ``start``, which a trainer
    can use to mask cross-document attention.
    """
    chunk = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = F.rpad(concatenated, sequence_length * _ID_BYTES, padding)
    layout = F.transform("pieces", lambda x: x.dropFields("ids"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), "n_tokens", layout.alias("pieces")
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_tokens // sequence_length)
    doc_idx = np.repeat(np.arange(len(doc_tokens)), n_chunks)
    starts = (
        np.arange(len(doc_idx)) - lengths_to_offsets(n_chunks)[doc_idx]
    ) * sequence_length
    lengths = np.minimum(doc_tokens[doc_idx] - starts, sequence_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": binary_array(ids, lengths_to_offsets(lengths) * _ID_BYTES).cast(
                pa.binary()
            ),
        }
    )


def _rank_within_key(
    df: DataFrame, key: str, rank_col: str
) -> tuple[DataFrame, dict[int, int]]:
    """Add a zero-based row number within a low-cardinality key, and return the counts per key.

    Each partition is sorted locally into one run per key. A row's rank is its index in its run,
    offset by the number of rows with that key in earlier partitions.
    """
    partition_id, row_id, offset = unused_column_names(df, "part", "serial", "shift")
    id_cols = {
        partition_id: F.spark_partition_id(),
        row_id: F.monotonically_increasing_id(),
    }
    staged = materialize(df.sortWithinPartitions(key).withColumns(id_cols), "zstd")
    runs = materialize(
        staged.groupBy(key, partition_id).agg(
            F.min(row_id).alias("first"), F.count("*").alias("n_rows")
        )
    )
    totals = runs.groupBy(key).agg(F.sum("n_rows"), F.count("*")).collect()
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy(key).orderBy(partition_id)
    ) - F.col("n_rows")
    offsets = runs.select(
        key, partition_id, (n_preceding - F.col("first")).alias(offset)
    )
    if sum(n_runs for _, _, n_runs in totals) <= _MAX_BROADCAST_RUNS:
        offsets = F.broadcast(offsets)
    ranked = staged.join(offsets, [key, partition_id]).withColumn(
        rank_col, F.col(row_id) + F.col(offset)
    )
    return ranked.drop(partition_id, row_id, offset), {
        value: n_rows for value, n_rows, _ in totals
    }


def _places(demand: np.ndarray, max_padding: float) -> list[_Placement]:
    plan = plan_patterns(demand)
    placements = []
    next_rank = [0] * len(demand)
    next_bin = 0
    for (pattern, n_bins), n_emptied in zip(plan, bins_to_empty(plan, max_padding)):
        for size in np.flatnonzero(pattern).tolist():
            ranks = next_rank[size], next_rank[size] + int(pattern[size]) * n_bins
            placements.append(
                _Placement(
                    size, *ranks, next_bin, n_bins, n_emptied, pattern_waste(pattern)
                )
            )
            next_rank[size] = ranks[1]
        next_bin += n_bins
    return placements


def _split_chunks(chunks: DataFrame, max_length: Column) -> DataFrame:
    [offset_col] = unused_column_names(chunks, "skipped")
    offset = F.col(offset_col)
    length = F.least(max_length, F.col("length") - offset)
    ids = F.substring("ids", offset * _ID_BYTES + 1, length * _ID_BYTES)
    return (
        chunks.withColumn(
            offset_col, F.explode(F.sequence(F.lit(0), F.col("length") - 1, max_length))
        )
        .withColumns({"start": F.col("start") + offset, "length": length, "ids": ids})
        .drop(offset_col)
    )
