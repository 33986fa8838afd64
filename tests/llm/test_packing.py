"""Tests for tokenization, bin packing and sequence round trips against reference results."""

import itertools
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from martwright.llm import packing, tokenizer
from martwright.llm.cutting_stock import solve_knapsack, plan_patterns
from martwright.llm.packing import build_sequences, chunk_documents, pack_chunks
from martwright.llm.reports import packing_report
from martwright.llm.tokenizer import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    write_warehouse,
)
from tests.support import settings


def assert_gapless(packed, sequence_length):
    assert set(packed.sequence_id) == set(range(packed.sequence_id.nunique()))
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (
        ends == ordered.offset + ordered["length"]
    ).all() and ends.max() <= sequence_length


@pytest.mark.parametrize("memory", [2**20, 100])
def test_cached_word_encoding_matches_full_text_encoding(byte_bpe, monkeypatch, memory):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", memory)
    parts = [" ", "\n", "\t", "a", "7", ".", "'s", "é", "\u00a0", "\u3000", "語"]
    short_texts = [
        "".join(combo) for n in range(5) for combo in itertools.product(parts, repeat=n)
    ]
    encoder = Encoder(byte_bpe.to_str())
    for texts in (
        short_texts,
        [text or "" for text in EDGE_CASE_TEXTS],
        [""],
        short_texts[::-7],
    ):
        ids, bounds = encoder.encode([text.encode() for text in texts])
        expected = [
            encoding.ids
            for encoding in byte_bpe.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
        )


def test_knapsack_matches_brute_force():
    candidates = itertools.product(*(range(8 // size + 1) for size in range(1, 9)))
    feasible = np.array(
        [(0, *counts) for counts in candidates if np.dot(counts, range(1, 9)) <= 8]
    )
    for prices in np.random.default_rng(1).uniform(-0.3, 1, (50, 9)) * np.arange(9):
        pattern = solve_knapsack(prices)
        assert pattern @ np.arange(9) <= 8
        assert pattern @ prices == pytest.approx((feasible @ prices).max())


def test_patterns_are_optimal_on_first_fit_decreasing_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert sum(n_bins for _, n_bins in plan_patterns(demand)) == 9 * 10**9


@pytest.mark.parametrize("most", [1, 3, 1000, 10**11])
def test_patterns_meet_demand_exactly(most):
    rng = np.random.default_rng(most)
    for capacity in (1, 2, 17, 64):
        has_demand = rng.integers(0, 2, capacity)
        demand = np.append(0, rng.integers(0, most + 1, capacity) * has_demand)
        plan = plan_patterns(demand)
        assert np.all(sum(pattern * n_bins for pattern, n_bins in plan) == demand)
        assert all(pattern @ np.arange(capacity + 1) <= capacity for pattern, _ in plan)


def test_packs_each_token_once_with_low_padding(spark, byte_bpe, tmp_path):
    rng = random.Random(1)
    random_texts = [
        generate_text(seed, int(rng.lognormvariate(4.5, 1))) for seed in range(1000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *[random_texts[0]] * 500,
        generate_text("long", 30_000),
        " a" * 1023,
    ]
    packed = packing_report(
        spark, write_warehouse(make_corpus(spark, texts), tmp_path)
    ).toPandas()
    assert_gapless(packed, 1024)
    assert packed["length"].sum() > 0.98 * 1024 * packed.sequence_id.nunique()
    chunks_by_doc = packed.sort_values("start").groupby("doc_id")
    for text, (_, chunks) in zip(texts, chunks_by_doc, strict=True):
        ids = np.array(
            [*byte_bpe.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        assert [*chunks.start, len(ids)] == [0, *chunks["length"].cumsum()]
        assert list(chunks.ids_crc32) == list(
            map(zlib.crc32, np.split(ids, chunks.start[1:]))
        )
        assert set(chunks.doc_tokens) == {len(ids)}


def test_report_shuffles_checksums_instead_of_token_ids(
    spark, odd_docs, tmp_path, capsys
):
    packing_report(spark, write_warehouse(odd_docs, tmp_path)).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    columns = re.findall(r"(\w+)#", " ".join(exchanges))
    assert "ids_crc32" in columns and "ids" not in columns


def test_checksums_match_chunks_after_final_split(spark, byte_bpe, tmp_path):
    texts = [None, "", *[" a" * 600] * 20]
    docs = make_corpus(spark, texts, doc_id=[1, 2, None, None, 3, 3, *range(4, 20)])
    ids_by_length = {1: [0], 601: [*byte_bpe.encode(texts[-1]).ids, 0]}
    chunks = packing_report(spark, write_warehouse(docs, tmp_path)).collect()
    token_counts = Counter()
    assert len(chunks) > len(texts)
    for chunk in chunks:
        chunk_ids = ids_by_length[chunk.doc_tokens][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk_ids, "<u4"))
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {1: 1, 2: 1, None: 1202, 3: 1202} | dict.fromkeys(
        range(4, 20), 601
    )
    assert packing_report(
        spark, write_warehouse(docs.limit(0), tmp_path / "empty")
    ).isEmpty()


@pytest.mark.parametrize(
    "max_padding, n_sequences, n_whole", [(1, 64, 64), (0.01, 40, 38)]
)
def test_splits_only_enough_documents_to_fill_gaps(
    spark, max_padding, n_sequences, n_whole
):
    """24 documents split into 24 + 16 tokens, then 2 more into 8-token chunks for the last gaps."""
    chunks = chunk_documents(make_corpus(spark, [" a" * 39] * 64), 64)
    packed = pack_chunks(chunks, 64, max_padding=max_padding).toPandas()
    assert (packed.sequence_id.nunique(), sum(packed["length"] == 40)) == (
        n_sequences,
        n_whole,
    )


def test_packs_odd_sequence_length_without_broadcasting_ranks(spark, monkeypatch):
    monkeypatch.setattr(packing, "_MAX_BROADCAST_RUNS", 0)
    chunks = spark.range(3000).selectExpr(
        "id", "1 + id * id % 101 AS length", "'x' AS offset"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed = pack_chunks(
            chunks, sequence_length=101, n_sizes=16, max_padding=1
        ).toPandas()
    assert sorted(packed.id) == list(range(3000))
    assert_gapless(packed, 101)
    with pytest.raises(Exception, match="between 1 and 50"):
        pack_chunks(chunks, sequence_length=50)


def test_edge_case_rows_round_trip_through_sequences(odd_docs, byte_bpe):
    sequences = build_sequences(
        pack_chunks(chunk_documents(odd_docs, 64), 64), 64, pad_id=7
    )
    actual = Counter()
    for sequence in sequences.collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.pieces:
            actual.update(
                (doc_id, *entry)
                for entry in enumerate(ids[offset : offset + length], start)
            )
    assert actual == Counter(
        (row.doc_id, *entry)
        for row in odd_docs.collect()
        for entry in enumerate([*byte_bpe.encode(row.text or "").ids, 0])
    )
    assert build_sequences(
        pack_chunks(chunk_documents(odd_docs.where("doc_id < 0")))
    ).isEmpty()
