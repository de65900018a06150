"""Command-line interface. A failed job exits with a non-zero status and publishes no output."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from wordprior.errors import WordpriorError
from wordprior.operators.coarsening import DEFAULT_CONFUSION_PERCENT
from wordprior.operators.metrics import evaluate
from wordprior.operators.model import Settings
from wordprior.operators.triage import DEFAULT_PRECISION_PERCENT
from wordprior.plans import count_runs, folders, refinement, tables, upkeep
from wordprior.runtime import collect_summary, create_session
from wordprior.sources.corpus import read_unlabelled
from wordprior.sources.models import load_model
from wordprior.sources.outputs import OutputFolder
from wordprior.streaming.sink import AVAILABLE_NOW_TRIGGER
from wordprior.streaming.train import stream_term_counts


def count_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the files in each class folder."""
    folders.count_files_per_class(spark, args.corpus, args.output)


def export_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the term counts of each class folder as text."""
    folders.export_term_counts(spark, args.corpus, args.output)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag the files in a corpus folder that training would skip or misread."""
    folders.audit_corpus(spark, args.corpus, args.output)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a corpus folder into a Parquet table."""
    folders.ingest_corpus(spark, args.corpus, args.output)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a model from a corpus folder."""
    folders.train_from_folder(
        spark, args.corpus, args.output, _settings_from_args(args)
    )


def train_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a model from a Parquet table of doc_id, label, text and optional is_test."""
    split = spark.read.parquet(args.split) if args.split else None
    tables.train_from_table(
        spark.read.parquet(args.table), args.output, _settings_from_args(args), split
    )


def evaluate_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print evaluation metrics for a saved model on its held-out files."""
    _print_report(folders.evaluate_saved_model(spark, args.corpus, args.model))


def check_test_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table showing which of a saved model's held-out files are still in the corpus."""
    files = folders.check_test_files(spark, args.corpus, args.model)
    with OutputFolder(spark, args.output).publish() as version:
        version.write("test_files", files)


def evaluate_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print evaluation metrics for a saved model on its held-out rows in a Parquet table."""
    _print_report(
        evaluate(spark.read.parquet(args.table), load_model(spark, args.model))
    )


def classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify a Parquet table of doc_id and text, or the files in a folder."""
    if args.folder:
        docs = read_unlabelled(spark, args.documents)
    else:
        docs = spark.read.parquet(args.documents)
    tables.classify_documents(args.model, docs, args.output)


def merge_classes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the classes that a saved model confuses on a Parquet table of held-out documents."""
    test_docs = spark.read.parquet(args.held_out)
    refinement.merge_confused_classes(args.model, test_docs, args.output, args.percent)


def learn_thresholds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a model with margin thresholds that meet a target precision on held-out Parquet data."""
    model = load_model(spark, args.model)
    test_docs = spark.read.parquet(args.held_out)
    refinement.save_with_thresholds(model, test_docs, args.output, args.percent)


def triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a Parquet table of doc_id and text into accepted predictions and a review queue."""
    refinement.triage_documents(
        args.model, spark.read.parquet(args.documents), args.output
    )


def import_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a model built from a folder of per-class term counts and a folder of document counts."""
    count_runs.build_model(spark, args.terms, args.doc_counts, args.output)


def import_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a model for each valid run in a folder of count runs."""
    count_runs.build_models(spark, args.runs, args.output)


def merge_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of count runs into a stored table of term counts."""
    count_runs.merge_runs(spark, args.runs, args.output)


def update_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet table of corpus changes to a model trained from a Parquet table."""
    docs = spark.read.parquet(args.table)
    changes = spark.read.parquet(args.changes)
    upkeep.publish_changes(args.output, docs, changes)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored table of term counts from new files in a corpus folder."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    stream_term_counts(spark, args.corpus, args.counts, trigger).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="wordprior", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("count-files", count_files, "corpus", "output")
    add_command("export-counts", export_counts, "corpus", "output")
    add_command("audit", audit, "corpus", "output")
    add_command("ingest", ingest, "corpus", "output")
    _add_settings_arguments(
        add_command("train", train, "corpus", "output"), folders.FOLDER_SETTINGS
    )
    train_table_parser = add_command("train-table", train_table, "table", "output")
    train_table_parser.add_argument(
        "--split", help="a Parquet table of doc_id and is_test"
    )
    _add_settings_arguments(train_table_parser, Settings())
    add_command("evaluate", evaluate_folder, "corpus", "model")
    add_command("check-test-files", check_test_files, "corpus", "model", "output")
    add_command("evaluate-table", evaluate_table, "table", "model")
    classify_parser = add_command("classify", classify, "model", "documents", "output")
    classify_parser.add_argument(
        "--folder", action="store_true", help="documents is a folder of texts"
    )
    for name, handler, percent in [
        ("merge-classes", merge_classes, DEFAULT_CONFUSION_PERCENT),
        ("learn-thresholds", learn_thresholds, DEFAULT_PRECISION_PERCENT),
    ]:
        refine_parser = add_command(name, handler, "model", "held_out", "output")
        refine_parser.add_argument(
            "--percent", type=float, default=percent, help="default: %(default)s"
        )
    add_command("triage", triage, "model", "documents", "output")
    add_command("import-counts", import_counts, "terms", "doc_counts", "output")
    add_command("import-runs", import_runs, "runs", "output")
    add_command("merge-runs", merge_runs, "runs", "output")
    update_parser = add_command("update-model", update_model, "table", "changes")
    update_parser.add_argument("output", metavar="model")
    watch_parser = add_command("watch", watch, "corpus", "counts")
    watch_parser.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        args.run(spark, args)
    except (WordpriorError, OSError, ValueError) as error:
        print(f"wordprior: {error}", file=sys.stderr)
        return 1
    if "output" in args:
        print(f"published {OutputFolder(spark, args.output).current().path()}")
    return 0


def _add_settings_arguments(
    parser: argparse.ArgumentParser, defaults: Settings
) -> None:
    for field in fields(Settings):
        default = getattr(defaults, field.name)
        flag = "--" + field.name.replace("_", "-")
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _settings_from_args(args: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _print_report(report: DataFrame) -> None:
    print(*report.columns, sep="\t")
    for row in sorted(collect_summary(report), key=lambda row: (row.scope, row.label)):
        print(*("" if value is None else value for value in row), sep="\t")
