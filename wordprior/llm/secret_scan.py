"""Detect and redact credentials in text using pattern matching and proximity pairing.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches
are always reported. Weak matches, such as a username, a host or a bare random string, are reported
only when a complementary component appears nearby in the same scope.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wordprior.llm.bloom import look_up
from wordprior.llm.columns import let, unique_column_name, text_or_empty
from wordprior.llm.spans import merge_spans, slice_outside_spans
from wordprior.runtime import materialize

MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class SecretPattern(NamedTuple):
    """A regex for one credential component. Matches that fail the ``check`` regex are dropped."""

    name: str
    role: str
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        f"(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        rf"^\w+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
    ),
    SecretPattern("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "user",
        "identifier",
        rf"(?<![A-Za-z])(?:(?i:user(?:name)?|login|uid|(?:client|app|account)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+"
        r"|(?<=://)[\w.%-]++(?=:[^\s/@]++@)|ASIA[A-Z0-9]{16,})",
    ),
    SecretPattern(
        "passcode",
        "secret",
        rf"(?<![A-Za-z])(?:(?i:pwd|pass|passphrase|pin){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+"
        rf"|(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{1,5}}+(?!{_VALUE_CHAR_PATTERN})"
        r"|(?<=:)(?<=://[\w.%-]{1,64}:)[^\s/@]++(?=@))",
    ),
    SecretPattern(
        "random",
        "secret",
        "[A-Za-z0-9+/]{24,}={0,2}",
        r"^(?=.*[a-z][A-Z])(?=.*\d[A-Za-z])",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"(?<![A-Za-z0-9])(?:(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]+"
        r"""|[a-z][a-z0-9]*+://(?![^\s/@]*+@)[^\s"'<>]+|(?<=@)[\w.-]++(?::\d+|(?=/))"""
        r"|\d{1,3}(?:\.\d{1,3}){3}:\d+)",
    ),
)
# A blank line or a config file section header starts a new scope.
_SCOPE_BOUNDARY = SecretPattern(
    "border", "border", r"\n[\x20\t\r]*+(?:\[[^\]\n]*+\][\x20\t\r]*+)?(?=\n)"
)
_ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BOUNDARY)


def scan_secrets(
    docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE, output_col: str = "secrets"
) -> DataFrame:
    """Scan each full text and add ``output_col``, an array of findings sorted by start and rank.

    Each finding has a ``kind``, its pattern's ``rank``, zero-based ``start`` and exclusive ``end``
    offsets in code points, and the equivalent UTF-8 offsets ``byte_start`` and ``byte_end``.
    Matches of one pattern are leftmost and non-overlapping. `STRONG_PATTERNS` matches are always
    reported. A `WEAK_PATTERNS` match requires a complementary match in the same scope, at most
    ``max_distance`` code points before or after it: a secret pairs with an identifier or an
    endpoint, and vice versa.

    Null and empty texts get an empty array. Findings depend only on the text, so ids may be null
    or duplicated, and pairing runs once per distinct text.
    """
    candidates = materialize(_find_candidates(docs))
    is_strong = col("rank") < len(STRONG_PATTERNS)
    findings = candidates.where(is_strong).unionByName(
        _filter_paired_candidates(
            candidates.where(~is_strong), candidates, max_distance
        )
    )
    finding = struct("start", "rank", "kind", "end", "byte_start", "byte_end")
    findings_by_text = findings.groupBy("key").agg(
        sort_array(collect_set(finding)).alias("value")
    )
    annotated = look_up(docs, _text_digest(), findings_by_text, output_col)
    return annotated.withColumn(output_col, coalesce(col(output_col), array()))


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the `scan_secrets` findings in ``text`` with ``placeholder``.

    Overlapping or adjacent findings are merged first. All rows and columns are preserved, and
    texts without findings, including nulls, are unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    spans = transform(
        secrets_col,
        lambda s: struct(s["byte_start"].alias("start"), s["byte_end"].alias("end")),
    )
    redacted = array_join(
        slice_outside_spans(col("text").cast("binary"), merge_spans(spans)), placeholder
    )
    text = when(size(secrets_col) > 0, redacted).otherwise(col("text"))
    return (
        scan_secrets(docs, max_distance, secrets_col)
        .withColumn("text", text)
        .drop(secrets_col)
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_matches(text: Column, rank: int, rule: SecretPattern) -> Column:
    """Return a pattern's matches, each with its length and the gap since the previous match."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, i: struct(
                lit(rank).alias("rank"),
                i.alias("ordinal"),
                match.rlike(rule.check).alias("valid"),
                length(match).alias("chars"),
                octet_length(match).alias("bytes"),
                length(gaps[i]).alias("gap_chars"),
                octet_length(gaps[i]).alias("gap_bytes"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, rule.pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(matches, bound_gaps))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), with_gaps)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate in each distinct text, with its role, offsets and scope."""
    matches = concat(
        *(
            _find_matches(text_or_empty(), *ranked_rule)
            for ranked_rule in enumerate(_ALL_PATTERNS)
        )
    )
    keyed_texts = docs.select(_text_digest().alias("key"), "text")
    cumulative_window = Window.partitionBy("key", "rank").orderBy("ordinal")
    end = F.sum(col("gap_chars") + col("chars")).over(cumulative_window)
    byte_end = F.sum(col("gap_bytes") + col("bytes")).over(cumulative_window)
    match_spans = (
        keyed_texts.select("key", inline(matches))
        .distinct()
        .select(
            "key",
            "rank",
            "valid",
            lit([rule.name for rule in _ALL_PATTERNS])[col("rank")].alias("kind"),
            lit([rule.role for rule in _ALL_PATTERNS])[col("rank")].alias("role"),
            (end - col("chars")).alias("start"),
            end.alias("end"),
            (byte_end - col("bytes")).alias("byte_start"),
            byte_end.alias("byte_end"),
        )
    )
    is_boundary = col("role") == _SCOPE_BOUNDARY.role
    scope = count_if(is_boundary).over(Window.partitionBy("key").orderBy("start"))
    return (
        match_spans.where("valid")
        .withColumn("scope", scope)
        .where(~is_boundary)
        .drop("valid")
    )


def _filter_paired_candidates(
    weak_candidates: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return the weak candidates that have a complementary match nearby, possibly with duplicates.

    The range join is implemented as an equi-join on bins of ``max_distance`` code points. Each bin
    holds few candidates, so the cost stays linear even for a text made up entirely of credentials.
    """
    start_bin, end_bin = (
        floor(col(name) / max(max_distance, 1)) for name in ("start", "end")
    )
    nearby_bins = array(
        *(bin_id + delta for bin_id in (start_bin, end_bin) for delta in (-1, 0, 1))
    )
    binned_weak = weak_candidates.withColumn(
        "stretch", explode(array_distinct(nearby_bins))
    ).alias("weak")
    binned_candidates = candidates.withColumn(
        "stretch", explode(array_distinct(array(start_bin, end_bin)))
    )
    distance = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    join_conditions = [
        *(
            col(f"weak.{name}") == col(f"other.{name}")
            for name in ("key", "scope", "stretch")
        ),
        (col("weak.role") == "secret") != (col("other.role") == "secret"),
        distance.between(0, max_distance),
    ]
    return binned_weak.join(
        binned_candidates.alias("other"), join_conditions, "left_semi"
    ).drop("stretch")
