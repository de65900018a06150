"""Pure-Python reference implementation of the naive Bayes formulas, used to verify the Spark jobs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq


def words(text: str | None) -> list[str]:
    return [token for token in re.split("[ \t\n\r\f]", text or "") if token]


def split_lines(text: str | None) -> list[str]:
    lines = re.split("\r\n|\n|\r", text or "")
    return lines if lines[-1] else lines[:-1]


def softmax(scores: dict[str, float]) -> dict[str, float]:
    max_score = max(scores.values())
    total = math.fsum(math.exp(score - max_score) for score in scores.values())
    return {
        label: math.exp(score - max_score) / total for label, score in scores.items()
    }


def rank_labels(scores: dict[str, float]) -> list[str]:
    return sorted(scores, key=lambda label: (-round(scores[label], 10), label))


class ReferenceModel:
    def __init__(self, docs: Iterable[tuple[str | None, str | None]] = ()):
        self.n_docs: Counter = Counter()
        self.counts: dict[str, Counter] = defaultdict(Counter)
        for label, text in docs:
            if label is not None:
                self.add(label, text)

    def add(self, label: str, text: str | None, weight: float = 1) -> None:
        self.n_docs[label] += weight
        for word in words(text):
            self.counts[label][word] += weight

    def term_counts(self) -> list[tuple]:
        return [
            (label, *item)
            for label, counts in self.counts.items()
            for item in counts.items()
        ]

    def log_likelihoods(
        self, tokens: list[str], vocab_size: int | None = None
    ) -> dict[str, float]:
        result = {}
        for label, counts in self.counts.items():
            total = counts.total() + (vocab_size or len(counts))
            result[label] = math.fsum(
                math.log((counts[token] + 1) / total) for token in tokens
            )
        return result

    def scores(
        self, tokens: list[str], vocab_size: int | None = None
    ) -> dict[str, float]:
        total = self.n_docs.total() + len(self.n_docs)
        return {
            label: math.log((self.n_docs[label] + 1) / total) + log_likelihood
            for label, log_likelihood in self.log_likelihoods(
                tokens, vocab_size
            ).items()
        }

    def predict(self, tokens: list[str]) -> str:
        return rank_labels(self.scores(tokens))[0]


class ReferenceDataset:
    """Documents loaded from a data directory: ``(label, text)`` pairs and incoming texts by ID."""

    def __init__(self, data_dir: str):
        def read_rows(table_name: str) -> list[dict]:
            return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()

        test_ids = {row["doc_id"] for row in read_rows("saved_split") if row["is_test"]}
        docs = [row for row in read_rows("labelled_docs") if row["label"] is not None]
        self.labelled = [(row["label"], row["text"]) for row in docs]
        self.train = [
            (row["label"], row["text"]) for row in docs if row["doc_id"] not in test_ids
        ]
        self.test = [
            (row["label"], row["text"]) for row in docs if row["doc_id"] in test_ids
        ]
        self.incoming = {
            row["doc_id"]: row["text"] for row in read_rows("incoming_docs")
        }


def write_tree(root: Path, files: dict[str, bytes | str]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)
