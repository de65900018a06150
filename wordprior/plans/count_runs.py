"""Jobs that process a folder of previous counting runs.

Each job publishes the ``invalid_lines`` and ``rejected_runs`` tables alongside its result and logs
how many lines were skipped and runs rejected. An invalid run never blocks the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, when

from wordprior.errors import CountFilesError
from wordprior.operators import count_runs
from wordprior.operators.counts import add_counts
from wordprior.operators.model import Model
from wordprior.runtime import collect_summary
from wordprior.sources.count_files import read_run_lines, read_single_run
from wordprior.sources.models import write_model
from wordprior.sources.outputs import OutputFolder, Version

logger = logging.getLogger(__name__)


def import_term_counts(
    spark: SparkSession, runs_dir: str, output_dir: str
) -> DataFrame:
    """Publish ``(run_id, label, token, n)`` for all accepted runs as the ``term_counts`` table."""
    parsed = count_runs.parse_lines(read_run_lines(spark, runs_dir), terms_only=True)
    with OutputFolder(spark, output_dir).publish() as version:
        return version.write(
            "term_counts", _validate_runs(parsed, version).drop("n_listed")
        )


def build_models(spark: SparkSession, runs_dir: str, models_dir: str) -> DataFrame:
    """Publish one model per accepted run in a single pass and return their classes.

    Load a model with ``load_model(spark, models_dir, run_id)``.
    """
    parsed = count_runs.parse_lines(read_run_lines(spark, runs_dir))
    with OutputFolder(spark, models_dir).publish() as version:
        models = count_runs.build_models_per_run(_validate_runs(parsed, version))
        return write_model(models, version, partition_by="run_id").classes


def build_model(
    spark: SparkSession, terms_dir: str, doc_counts_dir: str, model_dir: str
) -> Model:
    """Publish a model from one run's term counts and document counts, in folders of any name.

    ``terms_dir`` contains one folder of term counts per class. Fails without publishing if either
    folder is missing an expected result file, or if a line has a fatal error; the first such
    problem is reported.
    """
    parsed = count_runs.parse_lines(read_single_run(spark, terms_dir, doc_counts_dir))
    with OutputFolder(spark, model_dir).publish() as version:
        accepted = _validate_runs(parsed, version)
        if version.notes["rejected_runs"]:
            fatal_lines = version.read("invalid_lines").where("is_fatal")
            first = fatal_lines.orderBy("folder", "file_name", "line_no").first()
            label = first.folder.partition("/")[2]
            folder = f"{terms_dir}/{label}" if label else doc_counts_dir
            raise CountFilesError(
                f"some counts are broken: line {first.line_no} of {folder}/{first.file_name} is "
                f"{first.line!r}; see {version.path('invalid_lines')}"
            )
        model = write_model(count_runs.build_pooled_model(accepted), version)
    if not model.candidates():
        logger.warning(
            "no class has both words and a document count, so none can be predicted"
        )
    return model


def merge_runs(spark: SparkSession, runs_dir: str, store_dir: str) -> DataFrame:
    """Merge new runs into the stored ``term_counts`` table of ``(label, token, n, n_runs)``.

    Merged run IDs are recorded, so the merge is idempotent. Rejected runs are not recorded and can
    be merged once they are fixed.
    """
    store = OutputFolder(spark, store_dir)
    previous = store.latest()
    merged_ids = previous.notes["merged_runs"] if previous else []
    parsed = count_runs.parse_lines(
        read_run_lines(spark, runs_dir, skip=merged_ids), terms_only=True
    )
    with store.publish() as version:
        counts = _validate_runs(parsed, version).selectExpr(
            "label", "token", "n", "1L AS n_runs"
        )
        runs = parsed.select("run_id").distinct()
        new_runs = runs.join(version.read("rejected_runs"), "run_id", "left_anti")
        version.notes["merged_runs"] = merged_ids + [
            row.run_id for row in collect_summary(new_runs)
        ]
        existing_counts = previous.read("term_counts") if previous else None
        return version.write(
            "term_counts", add_counts(existing_counts, counts, ["label", "token"])
        )


def _validate_runs(parsed: DataFrame, version: Version) -> DataFrame:
    """Record invalid lines and rejected runs, and return the counts from accepted runs."""
    invalid = version.write("invalid_lines", count_runs.invalid_lines(parsed))
    rejected = version.write("rejected_runs", count_runs.rejected_runs(invalid))
    n_skipped, n_rejected = invalid.agg(
        count_if(~col("is_fatal")), count_distinct(when(col("is_fatal"), col("run_id")))
    ).first()
    version.notes.update(skipped_lines=n_skipped, rejected_runs=n_rejected)
    if n_skipped or n_rejected:
        logger.warning(
            "skipped %d lines and rejected %d runs; see %s",
            n_skipped,
            n_rejected,
            version.path("invalid_lines"),
        )
    return count_runs.get_accepted_counts(parsed, rejected)
