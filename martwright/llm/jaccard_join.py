"""Cluster near-duplicate documents with an exact Jaccard similarity join on parity sketches.

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. Each document emits blocking keys from its sketch. By the pigeonhole principle, similar documents
   are guaranteed to share some keys (see ``JaccardThreshold``).
3. One document per key is chosen as its leader. Documents with the same leader form a *candidate
   group*, so every similar pair falls within a group and candidate pairs are never enumerated.
4. Groups too large for one task are regrouped by prefix filtering on their members' rarest
   shingles, which separates documents that only share boilerplate.
5. Within each group, candidates are filtered by Hamming distance, then verified on their sets.
6. The spanning edges from all groups are merged into connected components.

Shingle hashes are larger than the source text, so they are recomputed wherever they are needed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    lengths_to_offsets,
    factorize,
    is_first_occurrence,
    is_repeated,
    mix64,
    iter_text_batches,
)
from martwright.llm.columns import unused_column_names
from martwright.llm.parity_sketch import BAND_MASK, JaccardThreshold, shingle_sets
from martwright.operators.graphs import connected_components
from martwright.operators.joins import balanced_join
from martwright.scratch import materialize, materialize_result
from martwright.session import get_shuffle_partitions

# Per-task memory budgets, in shingles: a cell holds their blocking keys, a tile holds their sets.
_SHINGLES_PER_CELL = 2_000_000
_SHINGLES_PER_TILE = 1_000_000
_MAX_CONCURRENT_BATCHES = 50
_MAX_BROADCAST_IDS = 1_000_000


def jaccard_components(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    docs_per_tile: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set holds the distinct
    shingles of its full text; a text with too few words forms a single shingle. Two documents
    match if their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the
    smallest ID in the connected component. There are no false negatives; shingles are compared by
    64-bit hash. ``docs_per_tile`` only controls how many sets a task compares at a time.

    Null, empty and blank texts have no shingles and match nothing. Rows with the same ID count as
    one document, with the matches of all their texts. A null ID matches nothing and gets a null
    component. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words at least 1"
        )
    threshold = JaccardThreshold(min_percent)
    texts = docs.select(F.col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    profiles = _profile_shingle_sets(texts, shingle_words)
    groups = _candidate_groups_by_sketch(texts, profiles, threshold, shingle_words)
    candidate_texts = _join_texts(texts, groups.select("doc_id"), "left_semi")
    candidate_texts = materialize(candidate_texts.distinct())
    groups = _regroup_oversized(
        groups, candidate_texts, profiles, threshold, shingle_words, docs_per_tile
    )
    edges = _build_edges(
        groups, candidate_texts, _make_tile_merger(threshold, shingle_words)
    )
    labels = _label_components(edges.union(_link_duplicate_ids(profiles)))
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "first"))
    return balanced_join(
        profiles, labels.toDF("first", "smallest"), "first", "left"
    ).select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest ID in each ``jaccard_components`` component, unchanged.

    One row is kept per distinct text of that ID, and per distinct text with a null ID. Ties between
    rows that differ only in other columns are broken by a hash of the whole row.
    """
    doc_id_col, is_duplicate_col, count_col = unused_column_names(
        docs, "doc_id", "is_copy", "n_rows"
    )

    def find_duplicate_ids() -> DataFrame:
        return (
            jaccard_components(docs, min_percent, shingle_words)
            .groupBy(F.col("doc_id").alias(doc_id_col))
            .agg(
                (F.count_if(F.col("doc_id") != F.col("component_id")) > 0).alias(
                    is_duplicate_col
                ),
                F.count("*").alias(count_col),
            )
            .filter(F.col(is_duplicate_col) | (F.col(count_col) > 1))
        )

    flagged_ids = materialize_result(find_duplicate_ids)
    same_id = F.col("doc_id").eqNullSafe(F.col(doc_id_col))
    unique_docs = docs.join(flagged_ids, same_id, "left_anti")
    repeated_ids = flagged_ids.filter(~F.col(is_duplicate_col))
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _deduplicate_texts(docs.join(repeated_ids, same_id, "left_semi"))
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
    )
    selected_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return (
        rows.groupBy("doc_id", "digest").agg(selected_row.alias("row")).select("row.*")
    )


def _map_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    to_columns: Callable[[pa.Array, list[np.ndarray]], dict],
    schema: str,
) -> DataFrame:
    """Build a DataFrame by applying ``to_columns`` to batches of IDs and their shingle sets."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, all_texts in (batch.columns for batch in batches):
            for text_batch in iter_text_batches(all_texts, max_bytes=4 * 2**20):
                sets = shingle_sets(text_batch, shingle_words)
                yield pa.record_batch(to_columns(doc_ids[: len(text_batch)], sets))
                doc_ids = doc_ids[len(text_batch) :]

    return texts.mapInArrow(map_partition, schema)


def _to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.view(np.int64)
    )


def _profile_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``first`` (min ID with the same set)."""

    def profile_batch(doc_ids: pa.Array, sets: list[np.ndarray]) -> dict:
        digests = [xxhash.xxh3_128_digest(s) for s in sets]
        return {
            "doc_id": doc_ids,
            "n_shingles": [len(s) for s in sets],
            "digest": digests,
        }

    schema = "doc_id long, n_shingles long, digest binary"
    digests = materialize(
        _map_shingle_sets(texts, shingle_words, profile_batch, schema)
    )
    duplicate_digests = (
        digests.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    joined = balanced_join(digests, duplicate_digests, "digest", "left")
    canonical_id = F.coalesce("first", "doc_id").alias("first")
    return materialize(joined.select("doc_id", "n_shingles", canonical_id))


def _link_duplicate_ids(profiles: DataFrame) -> DataFrame:
    """Return edges connecting the distinct shingle sets of rows that share a ``doc_id``."""
    id_ranges = (
        profiles.dropna()
        .groupBy("doc_id")
        .agg(F.min("first").alias("root"), F.max("first"))
    )
    duplicate_ids = id_ranges.filter(F.col("root") < F.col("max(first)"))
    return balanced_join(profiles, duplicate_ids, "doc_id").select("first", "root")


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shingles`` and a ``version`` to distinguish an ID's sets."""

    def to_columns(doc_ids: pa.Array, sets: list[np.ndarray]) -> dict:
        sizes = [len(s) for s in sets]
        return {
            "doc_id": doc_ids,
            "size": sizes,
            "shingles": _to_list_array(np.concatenate(sets), sizes),
        }

    schema = "doc_id long, size long, shingles array<long>"
    sets = _map_shingle_sets(texts, shingle_words, to_columns, schema)
    return materialize(sets.withColumn("version", F.xxhash64("shingles")))


def _join_texts(texts: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join texts to a narrow ID table, broadcasting it if small enough to avoid shuffling text."""
    can_broadcast = ids.count() <= _MAX_BROADCAST_IDS
    return balanced_join(
        texts, F.broadcast(ids) if can_broadcast else ids, "doc_id", how
    )


def _candidate_groups_by_sketch(
    texts: DataFrame,
    profiles: DataFrame,
    threshold: JaccardThreshold,
    shingle_words: int,
) -> DataFrame:
    """Group documents by shared blocking keys and return (``leader``, ``doc_id``) memberships."""
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_cells = max(
        n_shingles // _SHINGLES_PER_CELL, 8 * get_shuffle_partitions(texts.sparkSession)
    )

    def emit_keys(doc_ids: pa.Array, sets: list[np.ndarray]) -> dict:
        keys = [threshold.keys(s) for s in sets]
        key_doc_ids = np.repeat(
            doc_ids.to_numpy(), [len(doc_keys) for doc_keys in keys]
        )
        return _partition_keys(np.concatenate(keys), key_doc_ids, n_cells)

    # Cell assignment depends on how texts are batched, so a retried task must see the same order.
    sorted_texts = texts.filter(F.col("doc_id").isNotNull()).sortWithinPartitions(
        "doc_id", "text"
    )
    schema = "cell long, keys array<long>, holders array<long>"
    cells = _map_shingle_sets(sorted_texts, shingle_words, emit_keys, schema).groupBy(
        "cell"
    )
    shared_keys = cells.applyInArrow(_find_shared_keys, "key long, doc_id long")

    canonical_docs = profiles.filter(F.col("doc_id") == F.col("first"))
    band = F.col("key").bitwiseAND(BAND_MASK)
    min_shared = F.lit(
        [threshold.min_shared(band_id) for band_id in range(BAND_MASK + 1)]
    )
    candidates = materialize(
        shared_keys.join(canonical_docs, "doc_id", "left_semi")
        .groupBy("doc_id", band.alias("band"))
        .agg(F.collect_set("key").alias("keys"))
        .filter(F.size("keys") >= min_shared[F.col("band")])
    )
    postings = candidates.select("doc_id", F.explode("keys").alias("key"))
    leaders = (
        postings.groupBy("key")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    return materialize(_build_memberships(balanced_join(postings, leaders, "key")))


def _partition_keys(keys: np.ndarray, doc_ids: np.ndarray, n_cells: int) -> dict:
    """Hash-partition keys and their document IDs into cells, returning one row per cell.

    Only a key's first occurrence goes to its unsalted cell, to be matched against other batches.
    If the key repeats within this batch, all its occurrences also go to one salted cell. This
    spreads hot keys across all cells while still colocating each occurrence with another.
    """
    codes = factorize(keys)
    first_idx = np.flatnonzero(is_first_occurrence(codes))
    repeated_idx = np.flatnonzero(is_repeated(codes))
    salted_keys = keys[repeated_idx] + mix64(doc_ids[first_idx[codes[repeated_idx]]])
    cells = mix64(np.concatenate([keys[first_idx], salted_keys])) % n_cells
    order = np.argsort(cells.astype(np.min_scalar_type(n_cells)), kind="stable")
    row_idx = np.concatenate([first_idx, repeated_idx])[order]
    cell_ids, lengths = np.unique(cells.view(np.int64), return_counts=True)
    return {
        "cell": cell_ids,
        "keys": _to_list_array(keys[row_idx], lengths),
        "holders": _to_list_array(doc_ids[row_idx], lengths),
    }


def _find_shared_keys(cell: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield every occurrence of each repeated key, retaining only one row per key in memory."""
    first_seen = []
    while batches := list(itertools.islice(cell, _MAX_CONCURRENT_BATCHES)):
        columns = (
            {"key": b["keys"].flatten(), "doc_id": b["holders"].flatten()}
            for b in batches
        )
        postings = pa.concat_batches([*first_seen, *map(pa.record_batch, columns)])
        codes = factorize(postings["key"])
        yield postings.filter(is_repeated(codes))
        first_seen = [postings.filter(is_first_occurrence(codes))]


def _build_memberships(assignments: DataFrame) -> DataFrame:
    """Return distinct (``leader``, ``doc_id``) rows, including leaders but not singleton groups."""
    member = F.explode(F.array("doc_id", "leader")).alias("doc_id")
    return (
        assignments.filter(F.col("doc_id") != F.col("leader"))
        .select("leader", member)
        .distinct()
    )


def _regroup_oversized(
    groups: DataFrame,
    texts: DataFrame,
    profiles: DataFrame,
    threshold: JaccardThreshold,
    shingle_words: int,
    docs_per_tile: int,
) -> DataFrame:
    """Rebuild groups that span multiple tiles; add ``n_members`` and ``n_tiles`` to every group."""

    def with_group_sizes(members: DataFrame) -> DataFrame:
        tiles_needed = F.greatest(
            F.count("*") / docs_per_tile, F.sum("size") / _SHINGLES_PER_TILE
        )
        sizes = (
            balanced_join(
                members, profiles.withColumnRenamed("n_shingles", "size"), "doc_id"
            )
            .groupBy("leader")
            .agg(F.count("*").alias("n_members"), F.ceil(tiles_needed).alias("n_tiles"))
        )
        return materialize(balanced_join(members, sizes, "leader"))

    groups = with_group_sizes(groups)
    is_oversized = F.col("n_tiles") > 1
    if groups.filter(is_oversized).isEmpty():
        return groups
    texts_to_regroup = _join_texts(
        texts, groups.filter(is_oversized).select("doc_id"), "left_semi"
    )
    regrouped = _leaders_by_prefix_filter(
        _build_shingle_sets(texts_to_regroup, shingle_words), threshold
    )
    small_groups = groups.filter(~is_oversized).select("leader", "doc_id")
    return with_group_sizes(
        materialize(_build_memberships(regrouped.union(small_groups)))
    )


def _leaders_by_prefix_filter(
    sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign leaders by prefix filtering, using each set's rarest shingles as blocking keys.

    The intersection of two sets contains only their rarest shared shingle and more frequent ones.
    That bounds the size of the sets that can be matched through a given shingle.
    """
    postings = sets.select(
        "doc_id", "size", "version", F.explode("shingles").alias("key")
    )
    counts = (
        postings.groupBy("key")
        .agg(F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("n_sets"), "key"
    )
    max_overlap = F.col("reach")
    size = F.col("size")
    percent = threshold.percent
    prefixes = materialize(
        balanced_join(postings, counts, "key")
        .withColumn("reach", F.dense_rank().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
        .withColumn(
            "max_partner", F.floor(max_overlap * (100 + percent) / percent) - size
        )
        .select("key", "doc_id", "size", "max_partner")
    )
    # The document with the most slack in its size bound is the most likely to match all the others.
    leader_sort_key = F.struct(size - F.col("max_partner"), "doc_id")
    blocks = prefixes.groupBy("key").agg(
        F.min(leader_sort_key)["doc_id"].alias("leader"),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest_welcome"),
    )
    within_size_bounds = (F.col("smallest") <= F.col("max_partner")) & (
        size <= F.col("largest_welcome")
    )
    return (
        balanced_join(prefixes, blocks, "key")
        .filter(within_size_bounds)
        .select("leader", "doc_id")
    )


def _build_edges(
    groups: DataFrame, texts: DataFrame, merge_tile: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Return enough (``doc_id``, ``root``) edges to span every connected component.

    Each group is split into tiles of bounded size, with its leader replicated to every tile.
    Members connected to the leader are transitively connected, so a large cluster of near
    duplicates takes linear time. Only the remaining members need to probe the other tiles.
    """

    def compare_tiles(assignments: DataFrame, *keys: str) -> DataFrame:
        tile_members = assignments.select("leader", *keys, "doc_id", "root", "probes")
        tiles = _join_texts(texts, tile_members).groupBy("leader", *keys)
        return tiles.applyInArrow(merge_tile, "leader long, doc_id long, root long")

    is_leader = F.col("doc_id") == F.col("leader")
    tile_ids = F.when(is_leader, _all_buckets("n_tiles")).otherwise(
        F.array(_hash_bucket("n_tiles"))
    )
    assignments = groups.withColumn("tile", F.explode(tile_ids)).withColumns(
        {"root": F.col("doc_id"), "probes": F.lit(True)}
    )
    edges = materialize(compare_tiles(assignments, "tile"))
    multi_tile_members = groups.filter((F.col("n_tiles") > 1) & ~is_leader)
    if not multi_tile_members.isEmpty():
        members = materialize(
            balanced_join(multi_tile_members, edges.distinct(), ["leader", "doc_id"])
        )
        edges = edges.union(
            compare_tiles(_assign_cross_tile_batches(members), "tile", "batch")
        )
    return edges.select("doc_id", "root")


def _assign_cross_tile_batches(members: DataFrame) -> DataFrame:
    """Assign tiles and batches so that members not connected to their leader probe every tile."""
    is_disconnected = F.col("root") != F.col("leader")
    n_batches = F.ceil(F.count("*") * F.max("n_tiles") / F.max("n_members")).alias(
        "n_batches"
    )
    batch_counts = members.filter(is_disconnected).groupBy("leader").agg(n_batches)

    def assign(tile: Column, batch: Column, is_probe: bool) -> Column:
        return F.struct(
            tile.alias("tile"), batch.alias("batch"), F.lit(is_probe).alias("probes")
        )

    build_side = F.transform(
        _all_buckets("n_batches"),
        lambda batch: assign(_hash_bucket("n_tiles"), batch, False),
    )
    probe_side = F.transform(
        _all_buckets("n_tiles"),
        lambda tile: assign(tile, _hash_bucket("n_batches"), True),
    )
    assignments = F.inline(
        F.when(is_disconnected, F.concat(build_side, probe_side)).otherwise(build_side)
    )
    return balanced_join(members, batch_counts, "leader").select(
        "leader", "doc_id", "root", assignments
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_buckets_col) - 1)


def _make_tile_merger(
    threshold: JaccardThreshold, shingle_words: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that labels each row with the ``root`` of its component within a tile."""

    def merge_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probes", "descending"), ("doc_id", "ascending")])
        text_batches = iter_text_batches(tile["text"].combine_chunks())
        sets = [s for texts in text_batches for s in shingle_sets(texts, shingle_words)]
        roots = tile["root"].to_numpy().copy()
        leader = tile["leader"][0].as_py()
        leader_idx = np.flatnonzero(roots == leader)
        threshold.merge_linked(sets, roots, np.count_nonzero(tile["probes"].to_numpy()))
        if len(leader_idx):
            roots[roots == roots[leader_idx[0]]] = leader
        return tile.select(["leader", "doc_id"]).append_column("root", pa.array(roots))

    return merge_tile


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``member`` with the ``smallest`` ID in its component."""
    groups = _build_memberships(edges.toDF("doc_id", "leader")).toDF("group", "member")
    components = materialize(connected_components(groups))
    min_ids = components.groupBy("component").agg(F.min("member").alias("smallest"))
    return balanced_join(components, min_ids, "component").select("member", "smallest")
