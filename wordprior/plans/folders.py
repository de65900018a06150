"""Jobs that process a corpus with one folder per class. Each returns its persisted result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wordprior.errors import UnusableModelError
from wordprior.functions import paths
from wordprior.functions.count_lines import DOC_COUNTS_FOLDER, TERMS_FOLDER
from wordprior.operators import counts
from wordprior.operators.metrics import evaluate_on
from wordprior.operators.model import Model, Settings, fit
from wordprior.operators.split import split_train_test
from wordprior.operators.tokens import audit_files, tokenize_whitespace
from wordprior.runtime import materialize
from wordprior.sources import corpus, count_files
from wordprior.sources.locations import Location
from wordprior.sources.models import load_model, write_model
from wordprior.sources.outputs import OutputFolder

# Folder corpora have one word per line, and their published term counts cover every file.
FOLDER_SETTINGS = Settings(count_scope="all", score_tokens="line")


def count_files_per_class(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> DataFrame:
    """Publish the file count per folder name as text lines in ``doc_counts``."""
    doc_counts = counts.class_doc_counts(corpus.list_corpus_files(spark, corpus_dir))
    with OutputFolder(spark, output_dir).publish() as version:
        count_files.write_doc_counts(doc_counts, version.path(DOC_COUNTS_FOLDER))
    return count_files.read_doc_counts(spark, version.path(DOC_COUNTS_FOLDER))


def export_term_counts(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> DataFrame:
    """Publish each class's term counts as sorted text lines in ``terms/<label>``."""
    tokens = tokenize_whitespace(corpus.read_corpus(spark, corpus_dir))
    with OutputFolder(spark, output_dir).publish() as version:
        count_files.write_term_counts(
            counts.class_term_counts(tokens), version.path(TERMS_FOLDER)
        )
    return count_files.read_term_counts(spark, version.path(TERMS_FOLDER))


def ingest_corpus(spark: SparkSession, corpus_dir: str, output_dir: str) -> DataFrame:
    """Compact the small corpus files into the ``documents`` table for faster downstream reads."""
    with OutputFolder(spark, output_dir).publish() as version:
        return version.write("documents", corpus.read_corpus(spark, corpus_dir))


def audit_corpus(spark: SparkSession, corpus_dir: str, output_dir: str) -> DataFrame:
    """Publish the ``files`` table, which flags files that training would skip or misread."""
    files = corpus.read_all_files(spark, corpus_dir)
    with OutputFolder(spark, output_dir).publish() as version:
        return version.write(
            "files", audit_files(files, Location(spark, corpus_dir).name)
        )


def train_from_folder(
    spark: SparkSession,
    corpus_dir: str,
    model_dir: str,
    settings: Settings = FOLDER_SETTINGS,
) -> Model:
    """Split a corpus, train a model and publish it along with its counts as text files.

    The directory tree is listed once and each file is opened once. Fails if no class has any words.
    """
    files = corpus.list_documents(spark, corpus_dir).drop("name")
    split = materialize(split_train_test(files, settings.test_fraction, settings.seed))
    model = replace(fit(corpus.read_texts(split, corpus_dir), settings), split=split)
    doc_counts = model.require_words().classes.selectExpr(
        "label", "n_train + n_test AS n_docs"
    )
    with OutputFolder(spark, model_dir).publish() as version:
        count_files.write_doc_counts(doc_counts, version.path(DOC_COUNTS_FOLDER))
        count_files.write_term_counts(model.term_counts, version.path(TERMS_FOLDER))
        return write_model(model, version)


def check_test_files(spark: SparkSession, corpus_dir: str, model_dir: str) -> DataFrame:
    """Check which of a saved model's test files still exist, returning ``(label, name, found)``."""
    files = corpus.with_file_exists(
        _get_test_split(load_model(spark, model_dir), model_dir), corpus_dir
    )
    return files.select(
        paths.top_folder("doc_id").alias("label"),
        paths.file_name("doc_id").alias("name"),
        "found",
    )


def evaluate_saved_model(
    spark: SparkSession, corpus_dir: str, model_dir: str
) -> DataFrame:
    """Evaluate a saved model on its test split, reading only the test files.

    Fails before scoring if the model or any test file is missing. Use `check_test_files` to list
    all missing files.
    """
    model = load_model(spark, model_dir).require_words()
    test_split = _get_test_split(model, model_dir)
    corpus.require_files_exist(corpus.with_file_exists(test_split, corpus_dir))
    # A file can still be deleted between the existence check and the read.
    with corpus.missing_documents_reported():
        return evaluate_on(corpus.read_texts(test_split, corpus_dir), model)


def _get_test_split(model: Model, model_dir: str) -> DataFrame:
    if model.split is None:
        raise UnusableModelError(f"the model in {model_dir} has no test list")
    return model.split.where("is_test").selectExpr("string(doc_id) AS doc_id", "label")
