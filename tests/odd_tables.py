"""Generate a small edge-case dataset: nulls, duplicates, ties, and unusual names and separators.

All data is synthetic, including the deliberately corrupted file contents. Words, labels and
timestamps have low cardinality, so that ties are common and a single miscount changes a result.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordprior.sources.tables import SCHEMAS

# These two sort differently as UTF-8 bytes than as UTF-16 code units.
HIGH_CODE_POINT_CHARS = ["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
LABELS = ["01", "1", "Rail", "rail", "tolls +5%", "grain_trade", *HIGH_CODE_POINT_CHARS]
WORDLESS_LABEL = "scans"
WORDS = ["a", "A", "a,", "b", "c", "d", '"q', "\\n", "x\vy", "n\xa0b", "\x85"]
WORDS += ["l\N{LINE SEPARATOR}s", "document", "\xe9", "e\N{COMBINING ACUTE ACCENT}"]
WORDS += [*HIGH_CODE_POINT_CHARS, "null", "w" * 300]
SEPARATORS = ["\n"] * 12 + ["\r\n", "\r", " ", "\t", "\f", "\n\n", " \n"]
START_TIME = datetime(2025, 12, 31, 23, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``; those missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generate rows for every table from a single random seed."""

    def __init__(self, seed: int, labels: list[str] = LABELS, words: list[str] = WORDS):
        self.random = random.Random(seed)
        self.labels = labels
        self.words = words

    def all(self) -> dict[str, list[tuple]]:
        """Return generated rows keyed by table name."""
        docs = self._labelled_docs()
        incoming_docs = self._incoming_docs()
        return {
            "labelled_docs": docs,
            "documents": [
                (doc_id, text, label, "web", 0) for doc_id, label, text, _ in docs
            ],
            "saved_split": self._saved_split(docs),
            "corpus_changes": self._with_copies(self._corpus_changes()),
            "incoming_docs": self._with_copies(incoming_docs),
            "doc_reviews": self._with_copies(self._doc_reviews(incoming_docs)),
            "corpus_files": self._corpus_files(),
            "count_file_lines": self._count_file_lines(),
            "prediction_log": self._with_copies(self._prediction_log()),
            "model_classes": [
                (model, label)
                for model, labels in [
                    ("a", self.labels),
                    ("B", self.labels[1:]),
                    ("idle", ["x"]),
                ]
                for label in labels
            ],
        }

    def _maybe(self, value, null_probability: float = 0.08):
        return None if self.random.random() < null_probability else value

    def _label(self) -> str:
        return self.random.choice(self.labels)

    def _moment(self, days: int) -> datetime:
        return START_TIME + timedelta(
            days=self.random.randrange(days), hours=self.random.randrange(2)
        )

    def _text(self, label: str) -> str:
        length = self.random.choice([0, 1, 1, 2, 2, 3, 4, 6, 9, 25])
        label_index = self.labels.index(label)
        weights = [
            8 if i % len(self.labels) == label_index else 1
            for i in range(len(self.words))
        ]
        tokens = self.random.choices(self.words, weights, k=length)
        if any(tokens) and self.random.random() < 0.3:
            tokens.append(f"rare{self.random.randrange(40)}")
        text = "".join(token + self.random.choice(SEPARATORS) for token in tokens)
        return self.random.choice([text, text, text.rstrip("\n"), "\n" + text])

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 6)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def _labelled_docs(self) -> list[tuple]:
        rows = [
            (900, WORDLESS_LABEL, " \n", START_TIME),
            (901, WORDLESS_LABEL, None, START_TIME),
        ]
        for doc_id in range(-15, 105):
            label = self._label()
            values = (label, self._text(label), self._moment(100))
            rows.append((doc_id, *map(self._maybe, values)))
        long_text = "\n".join(self.words[:3] * 700)
        return [
            *rows,
            (902, self.labels[0], long_text, START_TIME - timedelta(days=30_000)),
        ]

    def _saved_split(self, docs: list[tuple]) -> list[tuple]:
        entries = [
            (doc_id, self._maybe(label) or "moved") for doc_id, label, _, _ in docs[:-9]
        ]
        return [
            (*entry, self.random.random() < 0.35) for entry in [*entries, (999, "gone")]
        ]

    def _corpus_changes(self) -> list[tuple]:
        rows = []
        for change_id in range(70):
            label = self._label()
            is_delete = self.random.random() < 0.3
            new_values = (
                (None, None)
                if is_delete
                else map(self._maybe, (label, self._text(label)))
            )
            doc_id = self.random.randrange(80, 115)
            rows.append((change_id, doc_id, is_delete, *new_values, self._moment(3)))
        return rows

    def _incoming_docs(self) -> list[tuple]:
        delays = [timedelta(hours=48, microseconds=offset) for offset in (0, 1)] + [
            timedelta()
        ]
        rows = [(-1, "unknown", "\n".join(self.words[:2] * 2000), None, START_TIME)]
        for doc_id in range(50):
            received_at = self._moment(12)
            created_at = received_at - self.random.choice(delays)
            values = (
                self.random.choice(["wire", "mail"]),
                self._text(self._label()),
                created_at,
            )
            rows.append((doc_id, *map(self._maybe, values), received_at))
        return rows[::-1]

    def _doc_reviews(self, incoming_docs: list[tuple]) -> list[tuple]:
        review_window = timedelta(hours=168)
        epsilon = timedelta(microseconds=1)
        offsets = [
            review_window,
            review_window + epsilon,
            -review_window,
            -review_window - epsilon,
            epsilon,
            epsilon,
        ]
        rows = [(1000, 4040, self._label(), START_TIME)]
        for review_id in range(70):
            doc_id, *_, received_at = self.random.choice(incoming_docs)
            label = self._maybe(self._label(), 0.2)
            rows.append(
                (review_id, doc_id, label, received_at + self.random.choice(offsets))
            )
        return rows

    def _corpus_files(self) -> list[tuple]:
        first_label = self.labels[0]
        files = {
            "stray.txt": b"x\n",
            "_tmp/1.txt": b"x\n",
            f"{WORDLESS_LABEL}/empty": b"",
            f"{first_label}/.hidden": b"x\n",
            f"{first_label}/.trash/1.txt": b"x\n",
            f"{first_label}/moved/rail/1.txt": b"deep\n",
            f"{first_label}/mark only": b"\xef\xbb\xbf",
            f"{first_label}/marked.gz": b"\xef\xbb\xbfa\n",
            f"{first_label}/broken": b"a\xffb\n\xe9\n\xf0\x9f\x98\n\xed\xa0\x80\n\xc0\xaf",
        }
        for i in range(90):
            label = self._label()
            files[f"{label}/note {i % 30}+%20.txt"] = self._text(label).encode()
        return [(path, content, self._moment(300)) for path, content in files.items()]

    def _count_file_lines(self) -> list[tuple]:
        terms_dir = f"terms/{self.labels[0]}"
        non_fatal_lines = [
            "",
            "orphan",
            "orphan\t",
            "b\t7\textra",
            "\t3",
            "zero\t0",
            "c\t003000000000",
        ]
        extra_lines_by_run = {
            1: [(terms_dir, line) for line in non_fatal_lines]
            + [("terms/uncounted", "a\t900")],
            2: [
                ("doc_counts", f"{WORDLESS_LABEL}\t5"),
                (f"{terms_dir}/_temporary", "a\tbad"),
            ],
            3: [(terms_dir, "a\t2.5")],
            4: [("doc_counts", "lighthouses")],
            5: [(terms_dir, "a\t5\N{LINE SEPARATOR}")],
            6: [(terms_dir, "a\t1234567890123456")],
            7: [("terms", "a\tbad"), ("other/01", "a\tbad"), ("terms/_misc", "a\t4")],
        }
        files: dict[tuple, list[str]] = {(1, terms_dir, "notes.txt"): ["checked\tyes"]}
        for run_id, extra_lines in extra_lines_by_run.items():
            folder_keys = [("doc_counts", self._label()) for _ in range(12)]
            folder_keys += [
                (f"terms/{self._label()}", self.random.choice(self.words))
                for _ in range(50)
            ]
            lines = [
                (folder, f"{key}\t{self.random.randint(1, 9)}")
                for folder, key in folder_keys
            ]
            for folder, line in lines + extra_lines:
                file_name = f"part-r-0000{self.random.randrange(2)}"
                files.setdefault((run_id, folder, file_name), []).append(line)
        return [
            (*file_key, *line)
            for file_key, lines in files.items()
            for line in enumerate(lines, 1)
        ]

    def _prediction_log(self) -> list[tuple]:
        confidences = [
            0.0,
            0.1,
            0.3,
            0.3,
            0.7,
            0.95,
            1.0,
            1.5,
            -0.1,
            float("nan"),
            None,
        ]
        rows = []
        for model in ("a", "B", "unlisted"):
            for doc_id in self.random.sample(range(80), 60):
                label = self._label()
                label_pair = map(
                    self._maybe, (label, self.random.choice([label, self._label()]))
                )
                confidence = self.random.choice(confidences)
                rows.append((doc_id, model, *label_pair, confidence, self._moment(20)))
        return rows
