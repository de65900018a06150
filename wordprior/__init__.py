"""Naive Bayes text classification on Spark: count terms, train, evaluate, serve and update."""

import sys

from pyspark import cloudpickle

from wordprior.operators.metrics import evaluate
from wordprior.operators.model import Model, Settings, fit
from wordprior.operators.scoring import predict, score_documents
from wordprior.runtime import create_session
from wordprior.sources.corpus import read_corpus
from wordprior.sources.models import load_model, save_model
from wordprior.sources.outputs import read_output

__all__ = [
    "Model",
    "Settings",
    "create_session",
    "evaluate",
    "fit",
    "load_model",
    "predict",
    "read_corpus",
    "read_output",
    "save_model",
    "score_documents",
]

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
