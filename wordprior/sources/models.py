"""Save and load models. A model folder is a versioned output folder, so saving is atomic."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordprior.errors import MissingOutputError, UnusableModelError
from wordprior.functions.text import is_word
from wordprior.operators.model import (
    Model,
    Settings,
    compute_count_deltas,
    from_counts,
    validate_count_deltas,
)
from wordprior.runtime import materialize
from wordprior.sources.outputs import OutputFolder, Version

FORMAT_VERSION = 1
THRESHOLDS = "thresholds"


def save_model(model: Model, model_dir: str) -> Model:
    """Publish a model as the folder's current version and return the stored copy."""
    with OutputFolder(model.classes.sparkSession, model_dir).publish() as version:
        return write_model(model, version)


def load_model(
    spark: SparkSession, model_dir: str, run_id: str | int | None = None
) -> Model:
    """Load the current model from a folder; fails if it is missing or incomplete.

    If the folder holds one model per counting run, ``run_id`` selects which one to load.
    """
    model = read_model(OutputFolder(spark, model_dir).current())
    is_per_run = "run_id" in model.classes.columns
    if run_id is None:
        if is_per_run:
            raise UnusableModelError(
                f"{model_dir} holds one model per run; choose a run_id"
            )
        return model
    if not is_per_run:
        raise UnusableModelError(f"{model_dir} holds a single model, not one per run")
    classes, term_counts = (
        table.where(col("run_id") == str(run_id)).drop("run_id")
        for table in (model.classes, model.term_counts)
    )
    if classes.isEmpty():
        raise MissingOutputError(f"{model_dir} has no model for run {run_id}")
    return Model(classes, term_counts, model.settings)


def write_model(
    model: Model, version: Version, partition_by: str | None = None
) -> Model:
    """Write a model to a pending version and return the stored copy."""
    version.notes.update(format_version=FORMAT_VERSION, settings=asdict(model.settings))
    return Model(
        version.write("classes", model.classes, partition_by),
        version.write("term_counts", model.term_counts, partition_by),
        model.settings,
        None if model.split is None else version.write("split", model.split),
    )


def write_model_update(
    previous: Version,
    version: Version,
    added: DataFrame,
    removed: DataFrame | None = None,
) -> None:
    """Update the previous version's model as `update_counts` would, writing only the deltas.

    Other tables and metadata are carried over, so multiple jobs can update one folder in sequence.
    Acceptance thresholds are dropped, since they are valid only for the counts they were fitted on.
    """
    settings = _read_settings(previous)
    if previous.has("split") or "run_id" in previous.read("term_counts").columns:
        raise UnusableModelError(
            "only a single model trained without a hold-out can be revised"
        )
    deltas = materialize(compute_count_deltas(settings, added, removed))
    doc_count_deltas = deltas.where(~is_word()).selectExpr("label", "n AS n_docs")
    if previous.has("classes"):
        doc_counts = previous.read("classes").selectExpr("label", "n_train AS n_docs")
        doc_count_deltas = doc_count_deltas.union(doc_counts)
    else:
        doc_counts = previous.read("class_sizes")
    if removed is not None:
        validate_count_deltas(deltas, doc_counts, previous.read("term_counts"))

    version.notes.update(previous.notes | version.notes)
    for name in previous.parts.keys() - {"classes", THRESHOLDS}:
        version.keep(name, previous)
    version.add_counts("class_sizes", doc_count_deltas, ["label"], previous)
    version.add_counts(
        "term_counts", deltas.where(is_word()), ["label", "token"], previous
    )


def read_model(version: Version) -> Model:
    """Read the model from a published version, merging any count deltas."""
    settings = _read_settings(version)
    if version.has("class_sizes"):
        return from_counts(
            version.read("class_sizes"), version.read("term_counts"), settings
        )
    split = version.read("split") if version.has("split") else None
    return Model(version.read("classes"), version.read("term_counts"), settings, split)


def _read_settings(version: Version) -> Settings:
    if version.notes.get("format_version") != FORMAT_VERSION:
        raise UnusableModelError(
            f"{version.path()} is not a model of format {FORMAT_VERSION}"
        )
    return Settings(**version.notes["settings"])
