import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.llm import suffix_dedup
from wordprior.llm.deep_shallow import sort_suffixes
from wordprior.llm.suffix_dedup import deduplicate_substrings
from wordprior.runtime import BROADCAST_SETTING


def brute_force_dedup(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for i in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[i : i + length], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[i : i + length]] < doc_id:
                removal_mask[i : i + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield str(doc_id), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, rows, length=50, **options):
    result = deduplicate_substrings(table(spark, rows), length, **options).collect()
    actual = [
        (str(row.doc_id), list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert_rows_equal(actual, brute_force_dedup(rows, length))


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 25]), max_size=30).map(
        b"".join
    ),
    st.integers(1, 60),
    st.sampled_from([0, 8, 16, 64]),
)
def test_deep_shallow_sort_matches_builtin_sort(data, depth, shallow_depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffixes, runs = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth, shallow_depth
    )
    windows = [data[i : i + depth] for i in suffixes]
    assert sorted(suffixes) == list(starts) and windows == sorted(windows)
    run_starts = [
        i for i, window in enumerate(windows) if i == 0 or window != windows[i - 1]
    ]
    assert list(runs) == [*run_starts, len(windows)]


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage}>",
        f"[{passage[:49]}]",
        f"({passage[:50]})",
        passage[:50],
        f"{passage} twice {passage}",
        long_text,
        replace_random_words(long_text, 3, 40),
        "ab" * 3000,
        "ba" * 40,
        "é" * 24 + "ééà",
        "é" * 24 + "éèà",
        "ends with the first half of a passage",
        "and starts with the second half of it",
        "ends with the first half of a passageand starts with the second half of it",
    ]
    rows = [*enumerate(texts), (None, passage), (-5, passage[60:]), (2**62, passage)]
    rows += [
        (70, generate_text(4, 20)),
        (70, generate_text(4, 20)),
        (70, passage + generate_text(4, 20)),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("length", [1, 7, 50])
def test_batching_and_bucket_splitting_do_not_change_result(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "_SMALLEST_WAVE_BYTES", 1)
    rng = random.Random(0)
    shared_line = "a line that most documents have in them"
    noise = ("".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(600))
    rows = [
        (i, f"{next(noise)}{shared_line}{next(noise)}")
        for i in rng.sample(range(999), 300)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_windows=300)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert deduplicate_substrings(table(spark, [])).count() == 0
    columns = "version", "start", "row", "found", "fields", "bucket"
    docs_df = with_conflicting_columns(
        table(spark, [(1, generate_text(1, 20)), (2, generate_text(1, 20))]),
        "kept",
        *columns,
    )
    assert_columns_unchanged(deduplicate_substrings(docs_df), *columns)


def test_exact_duplicates_are_excluded_from_substring_search(spark, monkeypatch):
    searched_ids = []
    original_shared_passages = suffix_dedup._shared_passages

    def spy_shared_passages(texts_df, *args):
        searched_ids.extend(row.doc_id for row in texts_df.select("doc_id").collect())
        return original_shared_passages(texts_df, *args)

    monkeypatch.setattr(suffix_dedup, "_shared_passages", spy_shared_passages)
    text = generate_text(1, 30)
    assert_matches_brute_force(
        spark, [*((i, text) for i in range(9, 1, -1)), (10, f"{text} more")]
    )
    assert sorted(searched_ids) == [2, 10]


@pytest.mark.parametrize("budget", [0, 10**6])
def test_handles_exact_duplicates_with_nulls_and_duplicate_ids(spark, setting, budget):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    text_c = generate_text(3, 30)
    long_text = generate_text(4, 20_000)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_a),
        (3, text_b),
    ]
    rows += [
        (4, text_a),
        (4, text_c),
        (4, None),
        (5, text_c),
        (6, f"<{text_c}>"),
        (7, long_text),
        (8, long_text),
    ]
    rows += [
        (9, None),
        (10, None),
        (11, ""),
        (12, ""),
        (13, text_a[:49]),
        (14, text_a[:49]),
    ]
    with setting(BROADCAST_SETTING, budget):
        assert_matches_brute_force(spark, [*rows, (15, "x" * 50), (16, "x" * 50)])
