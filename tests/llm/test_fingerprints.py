from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.llm.fingerprints import (
    PrefixHasher,
    compute_common_extensions,
    fingerprint_spans,
    fingerprint_texts,
)

TEXT_STRATEGY = st.text("a\0\U0010ffff", max_size=30)


@settings(deadline=None, max_examples=300, database=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_span_fingerprints_and_extensions_match_string_comparison(
    left_prefix, left_suffix, right_prefix, right_suffix
):
    hasher = PrefixHasher()
    left = hasher(left_prefix + left_suffix)
    right = hasher(right_prefix + right_suffix)
    common_length = len(commonprefix([left_suffix, right_suffix]))
    assert left.extension(len(left_prefix), right, len(right_prefix)) == common_length
    assert left.fingerprint(len(left_prefix)) == hasher(left_suffix).fingerprint()
    fingerprints_match = left.fingerprint(len(left_prefix)) == right.fingerprint(
        len(right_prefix)
    )
    assert fingerprints_match == (left_suffix == right_suffix)


def test_thue_morse_strings_do_not_collide():
    left, right = (
        "".join(alphabet[i.bit_count() % 2] for i in range(4096))
        for alphabet in ("ab", "ba")
    )
    assert PrefixHasher()(left).fingerprint() != PrefixHasher()(right).fingerprint()


def test_fingerprints_match_only_for_equal_texts(spark):
    long_text = generate_text(0, 300_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text[:-1] + "?"] * 2
    rows = fingerprint_texts(table(spark, ((None, text) for text in texts))).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == len(texts)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_similarity_is_common_prefix_and_suffix_fraction(spark):
    cases = [
        (None, "", 1.0),
        ("a", None, 0.0),
        ("abcd", "abcd", 1.0),
        ("a\U0001f600cd", "a\U0001f600xy", 0.5),
        ("abXcd", "abcd", 0.8),
        ("aa", "aaaa", 0.5),
    ]
    pairs = table(spark, (case[:2] for case in cases), "text string, other string")
    assert_rows_equal(
        fingerprint_texts(pairs, "other").select("text", "other", "near_other"), cases
    )


def test_span_fingerprints_match_across_documents_and_are_null_for_invalid_spans(spark):
    spans = [(1, 4), (0, 3), (2, 9), (3, 1), None, (None, 1)]
    rows = [("xéab", spans), ("éab", [(0, 3)]), ("", None)]
    docs = table(spark, rows, "text string, spans array<struct<start: int, end: int>>")
    first, second, third = (
        row.span_fingerprints for row in fingerprint_spans(docs).collect()
    )
    assert (
        second == first[:1]
        and first[0] != first[1]
        and first[2:] == [None] * 4
        and third == []
    )


def test_computes_longest_common_extension_per_row(spark):
    cases = [
        ("banana", 1, "ananas", 2, 3),
        ("a", 1, None, 0, 0),
        ("a", 2, "a", 0, None),
    ]
    schema = "text string, start int, other string, other_start int"
    assert_rows_equal(
        compute_common_extensions(table(spark, (case[:4] for case in cases), schema)),
        cases,
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert fingerprint_texts(table(spark, [])).count() == 0
    docs = with_conflicting_columns(table(spark, [(1, "a")]), "fingerprint", "c0")
    assert_columns_unchanged(fingerprint_texts(docs), "c0")
