"""Test that sequence packing round-trips token IDs exactly and follows the sum-of-squares bin packing heuristic."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lensmood.llm import tokens
from lensmood.llm.packing import OpenWindows, Piece, pack_sequences, pack_documents
from lensmood.llm.queries import TOKENIZER_FILE
from lensmood.llm.tokens import TextEncoder, serialize_ids, tokenizer_path
from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_colliding_columns,
)

FRAGMENTS = [*" \n\n\t\r,.!'sa1é×Я語😀\x85\xa0 　\x1f", " the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return TextEncoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


@settings(max_examples=600, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        serialize_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert list(encoder.encode(pa.array(texts))) == expected


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    texts = pa.array([generate_text(0, 500)])
    expected = list(encoders[0].encode(texts))
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 5000)
    assert list(encoders[0].encode(texts)) == expected


def blank(length: int) -> Piece:
    return Piece(0, 0, length, 0, serialize_ids([0] * length))


@settings(deadline=None)
@given(st.lists(st.integers(1, 11), max_size=60))
def test_each_placement_minimises_sum_of_squares(lengths):
    def sum_of_squares(level_counts: Counter) -> int:
        return sum(n * n for level, n in level_counts.items() if 0 < level < 12)

    windows = OpenWindows(12)
    for length in lengths:
        counts_before = Counter(dict(enumerate(windows.counts.tolist())))
        candidate_levels = [
            level for level in range(13 - length) if counts_before[level] or not level
        ]
        min_cost = min(
            sum_of_squares(counts_before - Counter([level]) + Counter([level + length]))
            for level in candidate_levels
        )
        windows.add(blank(length))
        assert (windows.counts**2).sum() == min_cost


def test_padding_is_low_without_splitting_short_documents():
    lengths = random.Random(0).choices(range(1, 100), k=5000)
    sequences = list(pack_sequences(map(blank, lengths), 128, fill_gaps=False))
    assert sorted(
        piece.length for sequence in sequences for piece in sequence
    ) == sorted(lengths)
    assert 128 * len(sequences) < 1.02 * sum(lengths)


def test_buffering_is_bounded_when_no_documents_fit_together():
    stream = map(blank, [6] * 1000)
    next(pack_sequences(stream, 10))
    assert len(list(stream)) > 900


def test_round_trip_with_edge_cases_and_column_collisions(spark):
    rows = [
        (i, generate_text(i, i * 13 % 700), "s") for i in range(300)
    ] + make_edge_case_documents()
    docs = with_colliding_columns(documents(spark, rows))
    pieces = pack_documents(docs, tokenizer_path(TOKENIZER_FILE)).coalesce(1).collect()
    reassembled = defaultdict(bytes)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        doc_key = piece.row_id, piece.doc_id, piece.doc_tokens
        assert (
            4 * piece.start == len(reassembled[doc_key])
            and 4 * piece.length == len(piece.ids) > 0
        )
        reassembled[doc_key] += piece.ids
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    tokenized_docs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text, _ in rows
    ]
    expected = Counter(
        (doc_id, len(token_ids), serialize_ids(token_ids))
        for doc_id, token_ids in tokenized_docs
    )
    assert (
        Counter(
            (*doc_key[1:], token_bytes) for doc_key, token_bytes in reassembled.items()
        )
        == expected
    )
    sequence_lengths = []
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        sequence_lengths.append(sum(lengths))
    assert (
        max(sequence_lengths) == 1024
        and sum(length < 1024 for length in sequence_lengths) <= 3
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = documents(
        spark, [(i % 5, generate_text(i, i), "s") for i in range(40)]
    ).coalesce(1)
    reordered = docs.sort("text").coalesce(1)
    first, second = (
        pack_documents(df, tokenizer_path(TOKENIZER_FILE), 64)
        for df in (docs, reordered)
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_path(TOKENIZER_FILE)
    ).isEmpty()
