"""Tests for BPE encoding, decoding and sequence packing."""

import os
import struct
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinestrata.llm import bpe, packing
from cinestrata.runtime.actions import create_small_dataframe
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import EDGE_CASE_TEXTS, column, make_documents_df, paragraph

EDGE_CASE_FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S r e l a Z 7 ½ ! é 語 😀 ́ ​ ﻿ \U0001e4d0".split(),
    *" \t\n\r\x1c\x85 　\x00",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "=" * 70,
    "ab" * 30,
]


@cache
def codec():
    return bpe.Codec(
        **bpe.load_codec_tables(
            Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
        )
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=12,
    )
)
def test_batch_encoding_matches_reference_tokenizer(texts):
    token_ids = codec().encode_lists(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [brute.token_ids(text) for text in texts]
    assert codec().decode(token_ids).to_pylist() == texts


def test_no_token_spans_a_forced_boundary():
    tables = bpe.load_codec_tables(
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )
    assert 0 < tables["joinable"].mean() < 0.1
    for token in set(tables["tokens"].to_pylist()) - set(tables["specials"]):
        assert all(tables["joinable"][pair] for pair in zip(token, token[1:]))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec_tables(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_and_long_texts_round_trip(spark):
    rng = Random(1)
    long_word = "".join(rng.choices("etaoin", k=200_000))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "".join(EDGE_CASE_FRAGMENTS),
                paragraph(rng, 600_000),
                long_word,
            ]
        )
    )
    for row in bpe.decode(bpe.encode(make_documents_df(spark, texts))).collect():
        assert (row.token_ids, row.decoded) == (
            brute.token_ids(row.text),
            row.text or "",
        )


def test_decoding_invalid_token_sequences_matches_reference_tokenizer(spark):
    emoji_ids = brute.token_ids("😀")
    id_lists = [
        emoji_ids[:1],
        [*emoji_ids[::-1], 50256, 60_000, 0],
        [],
        None,
        [None, -1, 64],
    ]
    encoded_df = create_small_dataframe(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    expected = [
        brute.tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists[:3]
    ]
    assert column(bpe.decode(encoded_df), "decoded") == dict(
        enumerate([*expected, "", "a"])
    )


def expand_patterns(patterns):
    return sorted(
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_packing_plan_assigns_each_chunk_once_within_capacity(histogram):
    sequences = expand_patterns(packing.plan_packing(histogram, 40))
    assert Counter(length for sequence in sequences for length in sequence) == histogram
    assert all(0 < sum(sequence) <= 40 for sequence in sequences)


def test_packing_plan_beats_best_fit_by_filling_gaps_with_up_to_three_chunks():
    lengths = [70, 30, 52, 26, 22, 37, 23, 21, 19]
    expected = [[19, 21, 23, 37], [22, 26, 52], [30, 70]]
    assert expand_patterns(packing.plan_packing(Counter(lengths), 100)) == expected
    assert brute.best_fit_decreasing(lengths, 100) == 4


def test_gap_filling_respects_available_chunk_counts():
    assert expand_patterns(packing.plan_packing({6: 2, 2: 3}, 10)) == [
        [2, 2, 6],
        [2, 6],
    ]


@pytest.mark.parametrize("pieces", [200, 3000])
@pytest.mark.parametrize("typical", [4.5, 6.0, 6.8])
def test_packing_plan_uses_no_more_sequences_than_best_fit(pieces, typical):
    rng = Random(pieces)
    lengths = [int(rng.lognormvariate(typical, 1)) % 2048 + 1 for _ in range(pieces)]
    num_sequences = sum(
        repeats for _, repeats in packing.plan_packing(Counter(lengths), 2048)
    )
    assert num_sequences <= brute.best_fit_decreasing(lengths, 2048)


def test_packing_plan_size_is_bounded_for_large_corpora():
    histogram = {length: 10**12 // (length + 300) for length in range(1, 2049)}
    patterns = packing.plan_packing(histogram, 2048)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 4 * 2048
    assert sum(repeats for _, repeats in patterns) <= 1.0001 * total_tokens / 2048


def test_documents_can_be_restored_from_assembled_sequences(spark):
    rng = Random(2)
    variable_length_texts = (paragraph(rng, length) for length in range(30))
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, *variable_length_texts])
    )
    packed_df = packing.pack_chunks(
        packing.chunk_documents(make_documents_df(spark, texts), capacity=16), 16
    )
    sequences = {
        row.sequence_id: struct.unpack(f"<{len(row.tokens) // 4}I", row.tokens)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 16
    restored_tokens = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored_tokens[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        restored_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored_tokens == {
        doc_id: [*brute.token_ids(text), 0] for doc_id, text in texts.items()
    }


def test_equal_length_chunks_are_packed_contiguously(spark):
    chunks_df = spark.range(10_000).selectExpr(
        "1 AS doc_id", "0 AS piece", "3 AS length"
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=10)
    assert_rows(packed_df.groupBy("offset").count(), [(0, 3334), (3, 3333), (6, 3333)])
    assert packed_df.select("sequence_id", "offset").distinct().count() == 10_000


def test_packing_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_small_dataframe(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id bigint, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_chunks(chunks_df, capacity=10)
