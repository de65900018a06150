"""Tokenization without case folding, trimming or normalization. Null text is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    endswith,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from wordprior.functions.arrays import let

# Word delimiters: space, tab, line feed, carriage return and form feed.
WORD_SEPARATORS = " \t\n\r\f"
WORD_PATTERN = f"[^{WORD_SEPARATORS}]+"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
HASH_BUCKETS = 65_536

# Appending one sentinel token per document lets a single pass count both words and documents.
# Sentinels start with a space, so they cannot collide with a word.
DOCUMENT_SENTINEL = " document"
HELD_OUT_SENTINEL = " held out"


def words(text: Column | str = "text") -> Column:
    """Split text on word separators into non-empty tokens."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def has_words(text: Column | str = "text") -> Column:
    """Check whether the text contains at least one word."""
    return coalesce(text, lit("")).rlike(WORD_PATTERN)


def lines(text: Column | str = "text") -> Column:
    """Split text on CRLF, LF or CR without trimming; only a final empty element is dropped."""
    crlf = lit("\r\n")
    cr = lit("\r")
    lf = lit("\n")
    terminator_length = (
        when(endswith(text, crlf), 2)
        .when(endswith(text, lf) | endswith(text, cr), 1)
        .otherwise(0)
    )
    body = left(text, length(text) - terminator_length)
    split_lines = split(replace(replace(body, crlf, lf), cr, lf), "\n")
    return when(octet_length(text) > 0, split_lines).otherwise(array())


def term_frequencies(tokens: Column) -> Column:
    """Return ``(token, tf)`` for each distinct token, counted per row to avoid a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        run_bounds = F.filter(
            sequence(lit(0), size(sorted_tokens)),
            lambda i: ~get(sorted_tokens, i - 1).eqNullSafe(get(sorted_tokens, i)),
        )
        return let(
            run_bounds,
            lambda starts: transform(
                F.slice(starts, 2, size(starts)),
                lambda end, i: struct(
                    get(sorted_tokens, end - 1).alias("token"),
                    (end - get(starts, i)).alias("tf"),
                ),
            ),
        )

    return let(sort_array(tokens), run_length_encode)


def with_pairs(tokens: Column) -> Column:
    """Append bigrams to the tokens. Bigrams are joined by a line feed, which no token contains."""

    def append_bigrams(unigrams: Column) -> Column:
        tail = F.slice(unigrams, 2, size(unigrams))
        bigrams = transform(
            tail, lambda token, i: concat_ws("\n", get(unigrams, i), token)
        )
        return concat(unigrams, bigrams)

    return let(tokens, append_bigrams)


def hashed(tokens: Column) -> Column:
    """Replace each token with its hash bucket index."""
    return transform(
        tokens, lambda token: pmod(xxhash64(token), HASH_BUCKETS).cast("string")
    )


def add_sentinel(tokens: Column, sentinel: Column | str = DOCUMENT_SENTINEL) -> Column:
    """Append a sentinel token that represents the document."""
    return array_append(tokens, sentinel)


def is_word(token: str = "token") -> Column:
    """Check whether a token from `add_sentinel` is a text token rather than a sentinel."""
    return ~col(token).isin(DOCUMENT_SENTINEL, HELD_OUT_SENTINEL)


def has_byte_order_mark(content: Column | str) -> Column:
    """Check whether the bytes start with the UTF-8 byte-order mark (BOM)."""
    return substring(content, 1, len(BYTE_ORDER_MARK)) == lit(BYTE_ORDER_MARK)


def decode_text(content: str) -> Column:
    """Decode bytes as UTF-8, stripping a leading BOM and replacing invalid bytes with U+FFFD."""
    without_bom = substr(content, lit(len(BYTE_ORDER_MARK) + 1))
    body = when(has_byte_order_mark(content), without_bom).otherwise(col(content))
    return make_valid_utf8(body.cast("string"))
