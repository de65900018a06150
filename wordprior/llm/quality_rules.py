"""Rule-based quality filtering: compute metrics once, then apply any policy without the text.

`compute_quality_metrics` records a document's metrics and one failure bit per rule. A
`QualityPolicy` masks those bits, so changing policies or ablating rules reads only the metrics.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wordprior.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    text_or_empty,
    with_struct_fields,
    words,
)

REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's position determines its bit, and persisted metrics
# depend on that, so append new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
    "stutter": "100 * n_doubled_words > 30 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules in this policy."""
        mask = reduce(operator.or_, (RULE_BITS[name] for name in self.rules), 0)
        return col("failure_bits").bitwiseAND(mask)

    def keeps(self) -> Column:
        return self.violations() == 0


MINIMAL = QualityPolicy(1, ("few_words", "repeated_passages"))
STANDARD = QualityPolicy(
    2,
    (
        *MINIMAL.rules,
        "symbols",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "stutter",
    ),
)
STRICT = QualityPolicy(
    3, (*STANDARD.rules, "repeated_lines", "bullet_lines", "cut_off_lines")
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Replace each row's ``text`` with its quality metrics and ``failure_bits``, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by any 8-gram repeated within the text.

    A null text is treated as empty: all metrics are 0 and only ``few_words`` fails. Texts are never
    truncated. Rows are independent, so ids may be null or duplicated. Persist the result, since
    filtering it would otherwise recompute the metrics.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(words(text).alias("words"), lines.alias("lines"))
    metrics = with_struct_fields(
        docs,
        let(tokenized, lambda t: _compute_text_metrics(text, t["words"], t["lines"])),
    )
    bits = (
        when(expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", sum(bits, lit(0).cast("long"))).drop(
        "text"
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add ``policy_version`` and ``kept`` to a DataFrame of quality metrics."""
    return metrics.withColumns(
        {"policy_version": lit(policy.version), "kept": policy.keeps()}
    )


def rule_names(bits: Column) -> Column:
    """Return the comma-separated names of the rules whose bits are set."""
    return concat_ws(
        ",", *(when(bits.bitwiseAND(b) != 0, name) for name, b in RULE_BITS.items())
    )


def ablate_rules(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = (STANDARD,)
) -> DataFrame:
    """Report the impact of each rule, with one row per ``policy_version`` and ``rule``.

    ``n_failed`` counts the documents that fail the rule. Removing it from the policy would recover
    ``docs_regained`` documents and ``words_regained`` words. ``always_with`` lists the other rules
    violated by all of the failing documents, and ``ever_with`` those violated by at least one. Empty
    input produces no rows.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            lit(RULE_BITS[name]).cast("long").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for name in policy.rules
    ]
    fails_rule = col("violations").bitwiseAND(col("bit")) != 0
    is_only_violation = col("violations") == col("bit")
    other_violations = when(fails_rule, col("violations").bitwiseXOR(col("bit")))
    return (
        failure_counts.select("n_docs", "n_words", inline(array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(when(fails_rule, col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_only_violation, col("n_docs")).otherwise(0)).alias(
                "docs_regained"
            ),
            F.sum(when(is_only_violation, col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            rule_names(bit_and(other_violations)).alias("always_with"),
            rule_names(bit_or(other_violations)).alias("ever_with"),
        )
    )


def _compute_text_metrics(text: Column, tokens: Column, lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    metrics = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_non_letters": count_matches(text, r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_cut_off_lines": count_matches(text, r"(?m)(\.\.\.|…)[ \t]*$"),
        "n_doubled_words": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated windows, sorting only when a text has duplicate window hashes."""
    n_windows = size(tokens) - (REPEAT_WINDOW - 1)

    def get_window(start: Column) -> Column:
        return F.slice(tokens, start + 1, REPEAT_WINDOW)

    def build_entry(digest: Column, start: Column) -> Column:
        passage = array_join(get_window(start), " ")
        return struct(
            digest.alias("digest"), passage.alias("passage"), start.alias("start")
        )

    def count_repeats(digests: Column) -> Column:
        starts = let(sort_array(transform(digests, build_entry)), _find_repeated_starts)
        has_duplicates = size(array_distinct(digests)) < n_windows
        return when(has_duplicates, let(starts, _count_covered_words)).otherwise(0)

    digests = transform(
        sequence(lit(0), n_windows - 1), lambda i: xxhash64(get_window(i))
    )
    return when(n_windows > 1, let(digests, count_repeats)).otherwise(0)


def _find_repeated_starts(entries: Column) -> Column:
    """Return the start positions of duplicate windows in sorted ``entries``, in ascending order."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = get(entries, i - 1)
        next_entry = get(entries, i + 1)
        return (entry["passage"] == prev_entry["passage"]) | (
            entry["passage"] == next_entry["passage"]
        )

    return sort_array(F.filter(entries, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
