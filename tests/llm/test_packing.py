"""Test that sequence packing preserves each document's token IDs in order and chooses minimum-cost splits."""

import random
import zlib
from itertools import combinations, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.packing import assemble_sequences, find_optimal_splits, pack_documents
from tillbook.llm.tokenizer import Encoder, read_vocabulary


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.default_tokenizer_file()


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_tokenizers_library(tokenizer_file, ids_of):
    rng = random.Random(1)
    fragments = [
        *"  \n\r\t\x00\x1c\x85\xa0\u3000.!'é中😀7",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
        " word",
        "1999",
        "e\u0301",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3_000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts += [
        "".join(
            f"a{chr(code_point)}'s 1{chr(code_point)}"
            for code_point in code_points[pos : pos + 64]
        )
        for pos in range(0, len(code_points), 64)
    ]
    texts += ["ab" * 100_000, " " * 100_000 + "x"]
    ids, offsets = Encoder(read_vocabulary(tokenizer_file)).encode(pa.array(texts))
    assert [
        text
        for text, actual in zip(texts, np.split(ids, offsets[1:-1]))
        if actual.tolist() != ids_of(text)
    ] == []


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(Path(tokenizer_file).with_name("word_bpe_49k.json")))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_splits_minimize_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = dict(zip(positions, [0, *[penalty for _, penalty in steps]]))

    def compute_cost(splits):
        lengths = np.diff(splits)
        return (
            (10 - lengths).sum() + sum(map(penalties.get, splits))
            if lengths.max() <= 10
            else np.inf
        )

    candidates = [
        [0, *inner, positions[-1]]
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    ]
    actual = find_optimal_splits(positions, list(penalties.values()), 10)
    assert actual in candidates and compute_cost(actual) == min(
        map(compute_cost, candidates)
    )


def test_sequences_preserve_token_order_for_edge_case_rows_and_long_text(
    spark, tokenizer_file, ids_of
):
    rng = random.Random(2)
    texts = [
        ". ".join(
            random_text(rng, rng.randint(1, 12)) for _ in range(rng.randint(0, 30))
        )
        for _ in range(150)
    ]
    rows = [
        (None, "no id"),
        *enumerate([None, "", *texts, random_text(rng, 60_000), "last"]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rng.sample([*rows, rows[5]], len(rows) + 1))
    )
    pieces_df = pack_documents(docs, tokenizer_file, window=128, segment_tokens=8_000)

    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, window=128, pad_id=-1),
        "sequence_id",
        "ids",
        "n_tokens",
    )
    expected_tokens = [token for _, text in rows for token in [*ids_of(text), 0]]
    assert [
        token for _, ids, n_tokens in sequences for token in ids[:n_tokens]
    ] == expected_tokens
    assert all(
        ids == expected_tokens[start : start + n_tokens] + [-1] * (128 - n_tokens)
        for start, ids, n_tokens in sequences
    )
    assert max(n_tokens for *_, n_tokens in sequences) <= 128
    repartitioned_df = pack_documents(
        docs.repartition(7), tokenizer_file, window=128, segment_tokens=8_000
    )
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(pieces_df)


def test_splits_prefer_document_boundaries_then_sentence_boundaries(
    spark, tokenizer_file
):
    rows = [
        (1, "One two three. Four five six."),
        (2, "A b c d e f. G h i j. K l m."),
        (3, "Yes. No."),
    ]
    pieces_df = pack_documents(documents(spark, rows), tokenizer_file, window=14)
    assert collect_sorted_rows(pieces_df, "doc_id", "start", "length", "offset") == [
        (1, 0, 9, 0),
        (2, 0, 12, 0),
        (2, 12, 5, 0),
        (3, 0, 5, 5),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).isEmpty()


def test_query_packs_each_token_once_with_little_padding(spark, sample_dir, ids_of):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    pieces = sorted(queries.packed_pieces(spark, sample_dir).collect())
    sequence_lengths = {}
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = np.array([*ids_of(texts.pop(doc_id)), 0], "<u4")
        n_packed = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens, piece.offset) == (
                n_packed,
                len(ids),
                sequence_lengths.get(piece.sequence_id, 0),
            )
            assert piece.ids_crc32 == zlib.crc32(
                ids[n_packed : n_packed + piece.length]
            )
            n_packed, sequence_lengths[piece.sequence_id] = (
                n_packed + piece.length,
                piece.offset + piece.length,
            )
        assert n_packed == len(ids)
    assert not texts and max(sequence_lengths.values()) <= 1024
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)
