import re
from collections import Counter

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.llm import quality_rules
from wordprior.llm.quality_rules import (
    RULE_BITS,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
)

WORD_PATTERN = re.compile("[^ \t-\r]+")
CLEAN_TEXT = " ".join(
    stem + suffix for stem in ("ab", "cde", "fg", "hij", "kl") for suffix in "mnopqr"
)


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\n \n \na\na \n<b>|#\r\n<b>|#",
        generate_text(0, 100_000, 5),
    ]
    texts += [generate_text(seed, 3 * seed, vocabulary=2) for seed in range(40)]
    rows = [*enumerate(texts), (None, "x y"), (3, "one")]
    metrics = compute_quality_metrics(table(spark, rows))
    column_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert_rows_equal(
        metrics.select("doc_id", *column_names),
        [(i, *compute_expected_metrics(text or "")) for i, text in rows],
    )
    assert "Exchange" not in get_physical_plan(metrics)


def test_each_rule_sets_its_own_bit(spark):
    words = CLEAN_TEXT.split()
    cases = [
        ("", CLEAN_TEXT),
        ("few_words", None),
        ("repeated_passages", f"{CLEAN_TEXT} {CLEAN_TEXT}"),
        ("symbols", " ".join(f"{word}#" for word in words)),
        ("repeated_lines", CLEAN_TEXT + "\nmenu" * 4),
        ("short_words", " ".join("abcdefghijklmnopqrstuvwxyz")),
        ("long_words", " ".join(word * 6 for word in words)),
        ("few_letters", " ".join(f"{word}12345" for word in words)),
        ("shouting", CLEAN_TEXT.upper()),
        ("bullet_lines", "\n".join(f"- {word}" for word in words)),
        ("cut_off_lines", "...\n".join(words)),
        ("stutter", " ".join(f"{word} {word}" for word in words)),
    ]
    metrics = compute_quality_metrics(table(spark, cases, "rule string, text string"))
    failed_rules = quality_rules.rule_names(metrics["failure_bits"])
    assert_rows_equal(
        metrics.select("rule", failed_rules),
        [(name, name) for name in ("", *RULE_BITS)],
    )


def test_policies_and_ablations_require_only_stored_metrics(spark):
    few_words_bit = RULE_BITS["few_words"]
    symbols_bit = RULE_BITS["symbols"]
    uppercase_bit = RULE_BITS["shouting"]
    rows = [
        (0, 50),
        (few_words_bit, 3),
        (few_words_bit, 4),
        (few_words_bit | uppercase_bit, 5),
        (symbols_bit | uppercase_bit, 60),
    ]
    metrics = table(spark, rows, "failure_bits long, n_words long")
    old_policy = QualityPolicy(1, ("few_words",))
    new_policy = QualityPolicy(2, ("few_words", "symbols", "shouting"))
    assert_rows_equal(
        apply_policy(metrics, old_policy).where("kept").select("n_words"),
        [(50,), (60,)],
    )
    assert_rows_equal(
        apply_policy(metrics, new_policy).where("kept").select("policy_version"), [(2,)]
    )
    assert_rows_equal(
        ablate_rules(metrics, [old_policy, new_policy]),
        [
            (1, "few_words", 3, 3, 12, "", ""),
            (2, "few_words", 3, 2, 7, "", "shouting"),
            (2, "symbols", 1, 0, 0, "shouting", "shouting"),
            (2, "shouting", 2, 0, 0, "", "few_words,symbols"),
        ],
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert ablate_rules(compute_quality_metrics(table(spark, []))).count() == 0
    docs = with_conflicting_columns(
        table(spark, [(1, CLEAN_TEXT)]), "n_words", "kept", "fields", "words"
    )
    result = apply_policy(compute_quality_metrics(docs))
    assert_columns_unchanged(result, "fields", "words")
    assert_rows_equal(result.select("n_words", "kept"), [(30, True)])
