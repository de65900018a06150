import os
import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.llm.queries.tokens import MODEL_FILE
from wordprior.sources.tables import SCHEMAS

# Fake credential for testing.
CREDENTIAL = "password=made-up-123"


def write_inputs(spark, data_dir, texts, labels):
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_texts = [generate_text(seed, 150) for seed in range(40)]
    spam_texts = [
        "BUY!! " * random.Random(seed).randrange(30, 200) for seed in range(20)
    ]
    texts = [
        *clean_texts,
        *spam_texts,
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 1),
        f"{generate_text(77, 150)} {CREDENTIAL}",
    ]
    data_dir = write_inputs(
        spark, tmp_path, texts, [(i, int(i < 40)) for i in range(0, 60, 2)]
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()

    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decode = sentencepiece.SentencePieceProcessor(model_file=model_path).decode
    expected = dict(enumerate(clean_texts)) | {
        62: f"{generate_text(77, 150)} [REDACTED]"
    }
    assert {row.doc_id: decode(row.ids) for row in rows} == expected
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert len(rows) == pytest.approx(1.5 * len(expected), abs=2)


@pytest.mark.parametrize(
    "texts",
    [[*EDGE_CASE_TEXTS, generate_text(0, 100_000), CREDENTIAL] * 2, []],
    ids=len,
)
def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tmp_path, texts
):
    data_dir = write_inputs(spark, tmp_path, [], [])
    rows = [(i % 10 or None, text, None, None, None) for i, text in enumerate(texts)]
    column_names = (
        "length_before",
        "quality_score",
        "component_id",
        "secrets",
        "size",
        "ids",
    )
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMAS["documents"]), *column_names
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        result = spark.read.parquet(f"{data_dir}/{name}")
        assert result.columns == docs.columns
        if texts:
            assert_columns_unchanged(result, *column_names)
        else:
            assert result.isEmpty()
    assert corpus_pipeline.encode(spark, docs, data_dir).count() == len(texts)
