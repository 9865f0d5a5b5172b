"""Test substring deduplication against brute-force n-gram counting."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lensmood.llm.substrings import remove_repeats
from lensmood.llm.superkmers import (
    END_MARKER,
    RUN_SCHEMA,
    find_repeats_in_buckets,
    split_into_runs,
    word_codes,
)
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    split,
    with_colliding_columns,
)

SHORT_TEXTS = st.lists(st.sampled_from(["a", "b", "é", "YQ=="]), max_size=25).map(
    " ".join
)


def find_repeated_window_starts(
    texts: list[str | None], window: int
) -> list[list[int]]:
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in map(split, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]


def assert_matches_brute_force(
    result: list, input_rows: list[tuple], window: int
) -> None:
    expected = Counter()
    for (doc_id, text, _), starts in zip(
        input_rows, find_repeated_window_starts([row[1] for row in input_rows], window)
    ):
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(split(text)) if i not in removed_positions
        )
        expected[doc_id, len(split(text)), len(removed_positions), remaining_words] += 1
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, tuple(split(row.text)))
            for row in result
        )
        == expected
    )


@pytest.mark.parametrize("hot_count", [2000, 3])
def test_removes_duplicate_passages_of_at_least_window_length(spark, hot_count):
    shared_passages = {
        length: generate_text(f"passage {length}", length)
        for length in (10, 34, 35, 36, 120)
    }
    rows = [
        (
            100 * length + i,
            f"{generate_text((length, i), i * 9)} a{i} {passage}\nb{i} {generate_text((i, length), 30)}",
            "s",
        )
        for length, passage in shared_passages.items()
        for i in range(8)
    ]
    rows += [
        (i, apply_random_edits(generate_text("base", 200), i, 3), "s")
        for i in range(20)
    ]
    rows += [
        (50, f"{generate_text('twice', 40)} gap {generate_text('twice', 40)}", "s"),
        (51, "la " * 35, "s"),
        (52, "ha " * 36, "s"),
    ]
    assert_matches_brute_force(
        remove_repeats(documents(spark, rows), hot_count=hot_count).collect(), rows, 35
    )


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(SHORT_TEXTS, min_size=1, max_size=6),
    window=st.integers(2, 7),
    batch_rows=st.integers(1, 9),
    split_hot=st.booleans(),
)
def test_bucketed_search_finds_all_repeated_windows_for_any_batch_size(
    texts, window, batch_rows, split_hot
):
    table = pa.table(
        {"owner": range(len(texts)), "text_hash": [0] * len(texts), "text": texts}
    )

    def build_runs(hot_buckets: np.ndarray) -> pa.Table:
        return pa.Table.from_batches(
            split_into_runs(
                table.to_batches(2), window, 2, word_codes([b"b"]), hot_buckets
            ),
            RUN_SCHEMA,
        )

    unsplit_runs = build_runs(np.array([], np.int64))
    runs = (
        build_runs(unsplit_runs["bucket"].to_numpy()[::2])
        if split_hot
        else unsplit_runs
    )
    starts_by_doc = [[] for _ in texts]
    for batch in find_repeats_in_buckets(
        runs.sort_by("bucket").to_batches(batch_rows), window
    ):
        for row in batch.to_pylist():
            starts_by_doc[row["owner"]] += range(row["start"], row["stop"])
    assert list(map(sorted, starts_by_doc)) == find_repeated_window_starts(
        texts, window
    )


def test_word_codes_are_unique_and_only_last_byte_has_high_bit_set():
    codes = list(word_codes([b"%d" % n for n in range(20_000)]).values())
    assert len(set(codes)) == len(codes) and sorted(codes, key=len) == codes
    assert all(max(code[:-1], default=0) < END_MARKER < code[-1] for code in codes)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " one\ttwo\n\nx y z  three\n", "s"), (2, "x y\nz", "s")]
    first, second = (
        remove_repeats(documents(spark, rows), window=3).orderBy("doc_id").collect()
    )
    assert (first.text, first.removed, second.text) == (
        " one\ttwo\n\nthree\n",
        [(2, 5)],
        "",
    )


def test_handles_edge_cases_and_column_collisions(spark):
    result = remove_repeats(
        with_colliding_columns(documents(spark, make_edge_case_documents()))
    ).collect()
    assert_matches_brute_force(result, make_edge_case_documents(), 35)
    assert_input_columns_preserved(result, replaced=["n_words"])
    assert sum(row.text is None for row in result) == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
