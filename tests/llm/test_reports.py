"""Tests for the corpus reports, run against the sample tables."""

import os
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece

from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.test_secret_scan import find_strong_spans
from tests.llm.test_suffix_dedup import brute_force_dedup
from wordprior.llm.queries import (
    credentials,
    duplicates,
    languages,
    mixture,
    quality,
    tokens,
)


def read_column_by_doc_id(data_dir, table_name, column_name):
    columns = pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_doc_id(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (duplicates.near_duplicate_groups, duplicates.NEAR_DUPLICATE_GROUPS_SQL),
        (quality.rule_verdicts, quality.RULE_VERDICTS_SQL),
    ],
    ids=["near duplicates", "rules"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    assert_matches_sql(report(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize(
    "report", [quality.rule_verdicts, mixture.words_taken, credentials.secret_spans]
)
def test_report_avoids_python_udfs_and_cartesian_joins(
    spark, sample_dir, stored_plans, report
):
    plans = get_physical_plan(report(spark, sample_dir)) + "".join(stored_plans)
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plans)


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = []
    for doc_id, removed_spans, retained_bytes in brute_force_dedup(texts.items(), 50):
        n_removed = sum(end - start for start, end in removed_spans)
        expected.append(
            (
                int(doc_id),
                len(retained_bytes) + n_removed,
                n_removed,
                len(removed_spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows_equal(duplicates.repeated_passages(spark, sample_dir), expected)


def test_token_digests_match_sentencepiece(spark, sample_dir, texts):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL_FILE)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert_rows_equal(tokens.token_digests(spark, sample_dir), expected)


def test_secret_spans_match_reference_regexes(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_strong_spans(text)
        counts = Counter(rank for _, rank, _ in spans)
        serialized_spans = ",".join(
            f"{('assign', 'access', 'hex')[rank]}:{start}:{end}"
            for start, rank, end in spans
        )
        expected.append(
            (doc_id, counts[0], counts[1], counts[2], digest(serialized_spans))
        )
    assert_rows_equal(
        credentials.secret_spans(spark, sample_dir).drop("spans"), expected
    )


def test_mixture_upsamples_word_count_by_50_percent(spark, sample_dir, texts):
    rows = mixture.words_taken(spark, sample_dir).collect()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    budget = 1.5 * sum(sizes.values())
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        budget
    )
    assert sum(row.taken for row in rows) == pytest.approx(budget, rel=0.02)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "documents", "lang")
    rows = languages.predicted_languages(spark, sample_dir).where("held_out").collect()
    assert rows and sum(
        row.lang_pred == labels[row.doc_id] for row in rows
    ) >= 0.9 * len(rows)


def test_quality_classifier_meets_accuracy_threshold(spark, sample_dir, texts):
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    predictions = {
        row.doc_id: row.kept
        for row in quality.quality_scores(spark, sample_dir).collect()
    }
    assert predictions.keys() == texts.keys()
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
