from collections import Counter
from itertools import product

from pyspark.sql.functions import struct

from tests import plain
from wordprior.functions import text


def evaluate(spark, inputs, expression, schema="text string"):
    df = spark.createDataFrame([(value,) for value in inputs], schema)
    return [row[0] for row in df.select(expression).collect()]


def test_splits_text_into_words_and_lines(spark):
    single_token = "a\x85b\N{LINE SEPARATOR}"
    cases = [
        (None, [], []),
        ("", [], []),
        ("\n", [], [""]),
        ("a\n", ["a"], ["a"]),
        ("a\n\n", ["a"], ["a", ""]),
        (" a b \n", ["a", "b"], [" a b "]),
        ("A a, a", ["A", "a,", "a"], ["A a, a"]),
        ("a\r\nb\rc\n\nd", ["a", "b", "c", "d"], ["a", "b", "c", "", "d"]),
        ("a\vb\fc\xa0d\tE", ["a\vb", "c\xa0d", "E"], ["a\vb\fc\xa0d\tE"]),
        (single_token, [single_token], [single_token]),
    ]
    texts, words, lines = map(list, zip(*cases))
    assert evaluate(spark, texts, text.words()) == words
    assert evaluate(spark, texts, text.lines()) == lines


def test_tokenization_matches_reference_for_all_short_texts(spark):
    texts = ["".join(chars) for n in range(6) for chars in product("ab \r\n", repeat=n)]
    expression = struct(
        text.words(),
        text.lines(),
        text.term_frequencies(text.lines()),
        text.has_words(),
    )
    for input_text, (words, lines, term_freqs, has_words) in zip(
        texts, evaluate(spark, texts, expression)
    ):
        assert words == plain.words(input_text)
        assert lines == plain.split_lines(input_text)
        assert [tuple(entry) for entry in term_freqs] == sorted(Counter(lines).items())
        assert has_words == bool(words)


def test_with_pairs_appends_bigrams_across_line_breaks(spark):
    assert evaluate(spark, ["", "a", "a b\r\nc"], text.with_pairs(text.words())) == [
        [],
        ["a"],
        ["a", "b", "c", "a\nb", "b\nc"],
    ]


def test_decode_text_matches_python_on_malformed_utf8(spark):
    # Synthetic byte sequences: every mix of valid, truncated, overlong and surrogate encodings.
    byte_values = b"a\x80\x90\xa0\xbb\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xff"
    contents = [
        bytes(values) for n in range(4) for values in product(byte_values, repeat=n)
    ]
    contents += [text.BYTE_ORDER_MARK * 2 + b"q", "\U0001f600".encode()]
    decoded = evaluate(spark, contents, text.decode_text("content"), "content binary")
    expected = [
        c.removeprefix(text.BYTE_ORDER_MARK).decode(errors="replace") for c in contents
    ]
    assert decoded == expected
