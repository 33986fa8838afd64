"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations becomes the prompt. The remaining turns on each side form
a completion, with a loss mask that selects the assistant's tokens.

Text is shuffled once. Each task first bundles and compresses its turns for each conversation, so
the shuffle carries one row per bundle at about half the size of the raw text.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import iter_text_batches
from martwright.llm.tokenizer import Encoder, shared_encoder
from martwright.operators.joins import balanced_join, stack_tagged
from martwright.operators.ranking import with_row_number_in_group
from martwright.scratch import materialize

SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *SIDES)
_PAGE_KEYS = ["conv_id", "page", "summary"]
_CHARS_AT_ONCE = 4 * 2**20
_SPARK_HASH_SEED = 42
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_FORMATTED_COLUMN_TYPES = {
    "status": "string",
    **{f"n_{part}_turns": "int" for part in _PARTS},
    **{part: "string" for part in _PARTS},
    **{f"{part}_ids": "array<int>" for part in _PARTS},
    **{f"{side}_mask": "array<boolean>" for side in SIDES},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, newline, text, ``end``, newline.

    The two markers are special tokens that take the two ids after the tokenizer's vocabulary. A
    literal marker in the text is encoded as ordinary tokens, so it cannot inject a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Sequence[tuple[str, str]]) -> str:
        """Render ``(role, text)`` turns as a single string."""
        return "".join(
            f"{self.start}{role}\n{text}{self.end}\n" for role, text in turns
        )


class _TurnSortKey(NamedTuple):
    """Key used to deduplicate and sort the turns of a conversation."""

    is_unnumbered: bool
    turn: int
    is_reply: bool
    role: str
    digest: int

    @classmethod
    def of(
        cls, turn: str | None, role: str, text: str, template: ChatTemplate
    ) -> _TurnSortKey:
        """Recompute the ``order`` value from ``_union_turns`` to avoid shuffling it."""
        hash_bytes = xxhash.xxh64_digest(text.encode(), _SPARK_HASH_SEED)
        digest = int.from_bytes(hash_bytes, "big", signed=True)
        return cls(
            turn is None, int(turn or 0), role == template.assistant, role, digest
        )


class _Page(NamedTuple):
    """One page of a pair: the pair's status and the ``(role, text)`` turns of each part."""

    status: str
    parts: dict[str, list[tuple[str, str]]]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | os.PathLike | None = None,
    turns_per_page: int = 1024,
) -> DataFrame:
    """Pair two tables of ``conv_id``, integer ``turn``, ``role`` and ``text`` by conversation.

    The prompt is the longest prefix of turns that match on number, role and text. Output columns:

    * ``conv_id``, ``page`` and ``status``;
    * ``prompt``, ``chosen`` and ``rejected`` as text, each with ``n_<part>_turns`` and
      ``<part>_ids``; nothing is truncated;
    * ``chosen_mask`` and ``rejected_mask``: loss masks that are true for assistant text tokens and
      their end marker. The prompt never contributes to the loss, so it has no mask.

    The status is ``ok`` if the sides diverge at an assistant turn present in both. Otherwise it is
    ``unpaired`` (one side is missing), ``identical`` or ``different_prompts``. These rows are still
    formatted.

    A pair normally produces one row, with page 0. Pairs with more than ``turns_per_page`` distinct
    turns are paginated so that no task collects an unbounded conversation. Concatenate each part
    across pages to reassemble them.

    Null text is treated as empty, a null role becomes ``unknown_role``, null turns sort last, and
    null is a valid id. Duplicate rows count once. Distinct rows with the same turn number are
    ordered by role, assistant last, and then by a hash of the text. Other columns are ignored, and
    two empty inputs produce an empty result.
    """
    encoder = shared_encoder(chosen.sparkSession, tokenizer_file)

    def format_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, pages in _deserialize_pages(batch, template):
                yield _format_pages(keys, pages, encoder(), template)

    turns = _paginate_turns(_union_turns(chosen, rejected, template), turns_per_page)
    key_schema = f"conv_id {dict(turns.dtypes)['conv_id']}, page long"
    turn = F.when(~F.col("order.is_unnumbered"), F.col("order.turn").cast("string"))
    flags = [F.when(F.col(side), "1").otherwise("") for side in SIDES]
    record = (
        F.to_json(F.array(turn, "order.role", "text", *flags))
        .cast("binary")
        .alias("record")
    )
    return (
        turns.select(*_PAGE_KEYS, record)
        .mapInArrow(_serialize_pages, f"{key_schema}, summary string, bundle binary")
        .groupBy(_PAGE_KEYS)
        .agg(F.collect_list("bundle").alias("bundles"))
        .mapInArrow(
            format_pages,
            ", ".join([key_schema, *map(" ".join, _FORMATTED_COLUMN_TYPES.items())]),
        )
    )


def _union_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Union both sides into ``pair`` (join key), ``order`` (sort key), ``text`` and side flags."""
    fields = [
        "conv_id",
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(template.unknown_role))).alias(
            "role"
        ),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    ]
    unioned = stack_tagged(
        dict(zip(SIDES, (chosen.select(fields), rejected.select(fields)))), "side"
    )
    flags = [(F.col("side") == side).alias(side) for side in SIDES]
    sort_key = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        (F.col("role") == template.assistant).alias("is_reply"),
        "role",
        F.xxhash64("text").alias("digest"),
    )
    # Wrap the id in a struct to make joins null-safe.
    join_key = F.struct("conv_id").alias("pair")
    return unioned.select(join_key, sort_key.alias("order"), "text", *flags)


def _paginate_turns(turns: DataFrame, turns_per_page: int) -> DataFrame:
    """Add ``conv_id``, ``page`` and, for pairs with too many rows for one task, a ``summary``.

    Only those pairs are deduplicated and sorted here, each distributed across multiple tasks.
    """
    long_pairs = materialize(
        turns.groupBy("pair").count().filter(F.col("count") > turns_per_page)
    )
    paged = turns.withColumns({"page": F.lit(0), "summary": F.lit(None).cast("string")})
    if not long_pairs.isEmpty():
        deduped = materialize(
            balanced_join(turns, long_pairs, "pair", "left_semi")
            .groupBy("pair", "order", "text")
            .agg(*(F.bool_or(side).alias(side) for side in SIDES))
        )
        numbered = with_row_number_in_group(deduped, "pair", ["order"], "page")
        long_df = numbered.withColumn(
            "page", F.floor((F.col("page") - 1) / turns_per_page)
        )
        short_df = balanced_join(paged, long_pairs, "pair", "left_anti")
        paged = short_df.unionByName(
            balanced_join(long_df, _summarize_pairs(deduped), "pair")
        )
    return paged.withColumns(
        {"conv_id": F.col("pair.conv_id"), "page": F.col("page").cast("long")}
    )


def _summarize_pairs(turns: DataFrame) -> DataFrame:
    """Summarize each pair across pages: whether both sides exist, and their first divergent turns."""
    is_shared = F.col("chosen") & F.col("rejected")
    first_diffs = [
        F.min(F.when(F.col(side) & ~is_shared, F.col("order"))) for side in SIDES
    ]
    summary = F.struct(
        (F.bool_or("chosen") & F.bool_or("rejected")).alias("is_paired"),
        F.array_compact(F.array(*first_diffs)).alias("firsts"),
    )
    return turns.groupBy("pair").agg(F.to_json(summary).alias("summary"))


def _serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's records by page and serialize each group as a compressed JSON array."""
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        by_page = pa.Table.from_batches([batch]).group_by(_PAGE_KEYS, use_threads=False)
        pages = by_page.aggregate([("record", "list")])
        bundles = [
            compress(b"[%b]" % b",".join(records.as_py()))
            for records in pages["record_list"]
        ]
        bundled = pages.select(_PAGE_KEYS).append_column(
            "bundle", pa.array(bundles, pa.binary())
        )
        yield from bundled.to_batches()


def _deserialize_pages(
    batch: pa.RecordBatch, template: ChatTemplate
) -> Iterator[tuple[pa.RecordBatch, list[_Page]]]:
    """Yield batch slices with their decoded pages, limiting the decompressed text in memory."""
    pages, n_chars = [], 0
    for end, (bundles, summary) in enumerate(
        zip(batch["bundles"], batch["summary"]), 1
    ):
        pages.append(_split_at_divergence(bundles.as_py(), summary.as_py(), template))
        n_chars += sum(
            len(text) for turns in pages[-1].parts.values() for _, text in turns
        )
        if n_chars >= _CHARS_AT_ONCE or end == len(batch):
            yield batch[end - len(pages) : end], pages
            pages, n_chars = [], 0


def _split_at_divergence(
    bundles: list[bytes], summary: str | None, template: ChatTemplate
) -> _Page:
    """Split a page into prompt and completions at the pair's first turn unique to one side."""
    texts, chosen, rejected = {}, set(), set()
    for bundle in bundles:
        for turn, role, text, *flags in json.loads(zstandard.decompress(bundle)):
            sort_key = _TurnSortKey.of(turn, role, text, template)
            texts[sort_key] = text
            for side in itertools.compress((chosen, rejected), flags):
                side.add(sort_key)
    if summary:
        metadata = json.loads(summary)
        is_paired, first_diffs = metadata["is_paired"], [
            _TurnSortKey(**x) for x in metadata["firsts"]
        ]
    else:
        is_paired = bool(chosen and rejected)
        first_diffs = [
            min(diffs) for diffs in (chosen - rejected, rejected - chosen) if diffs
        ]
    prompt = {
        sort_key for sort_key in chosen if all(sort_key < diff for diff in first_diffs)
    }
    parts = {
        part: [(sort_key.role, texts[sort_key]) for sort_key in sorted(sort_keys)]
        for part, sort_keys in zip(_PARTS, (prompt, chosen - prompt, rejected - prompt))
    }
    return _Page(_pair_status(is_paired, first_diffs), parts)


def _pair_status(is_paired: bool, first_diffs: list[_TurnSortKey]) -> str:
    if not is_paired:
        return "unpaired"
    if not first_diffs:
        return "identical"
    replies = [(diff.is_unnumbered, diff.turn) for diff in first_diffs if diff.is_reply]
    return (
        "ok" if len(replies) == 2 and replies[0] == replies[1] else "different_prompts"
    )


def _format_pages(
    keys: pa.RecordBatch, pages: list[_Page], encoder: Encoder, template: ChatTemplate
) -> pa.RecordBatch:
    columns = {"conv_id": keys["conv_id"], "page": keys["page"]}
    columns["status"] = [page.status for page in pages]
    for part in _PARTS:
        conversations = [page.parts[part] for page in pages]
        turn_lists = pa.array(conversations, _TURNS_TYPE)
        columns[f"n_{part}_turns"] = turn_lists.value_lengths()
        columns[part] = [template.render(turns) for turns in conversations]
        columns[f"{part}_ids"], columns[f"{part}_mask"] = _encode_turns(
            turn_lists, encoder, template
        )
    return pa.record_batch(columns).select(
        ["conv_id", "page", *_FORMATTED_COLUMN_TYPES]
    )


def _encode_turns(
    conversations: pa.ListArray, encoder: Encoder, template: ChatTemplate
) -> tuple[pa.ListArray, pa.ListArray]:
    def tokenize(texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in iter_text_batches(texts):
            ids, bounds = encoder.encode(batch)
            yield from np.split(ids.astype(np.int32), bounds[1:-1])

    turns = conversations.flatten()
    roles = turns.field("role")
    texts = turns.field("text")
    start, end = np.array([[encoder.n_ids], [encoder.n_ids + 1]], np.int32)
    [newline] = tokenize(pa.array(["\n"]))
    segments, loss_spans, turn_bounds = [start[:0]], [], [0]
    for role, role_ids, text_ids in zip(
        roles.to_pylist(), tokenize(roles), tokenize(texts)
    ):
        segments += [start, role_ids, newline, text_ids, end, newline]
        span_start = turn_bounds[-1] + len(start) + len(role_ids) + len(newline)
        span_end = span_start + len(text_ids) + len(end)
        if role == template.assistant:
            loss_spans.append(slice(span_start, span_end))
        turn_bounds.append(span_end + len(newline))
    mask = np.zeros(turn_bounds[-1], bool)
    for span in loss_spans:
        mask[span] = True
    offsets = conversations.offsets.to_numpy()
    bounds = np.array(turn_bounds, np.int32)[offsets - offsets[0]]
    return tuple(
        pa.ListArray.from_arrays(bounds, flat)
        for flat in (np.concatenate(segments), mask)
    )
