"""All credentials, names and addresses in this module are synthetic test data."""

import random
import re

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    table,
    with_conflicting_columns,
)
from wordprior.llm.secret_scan import STRONG_PATTERNS, redact_secrets, scan_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "madeUp0Xk3Lm9Qr7Tz2Wv5Yb8Nc4Hd6Jf1Gs/+aZ"
HEX_TOKEN = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_strong_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    for rank, pattern, min_length in [(1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)]:
        matches = re.finditer(pattern, text)
        spans += [
            (m.start(), rank, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return sorted(spans)


def test_strong_findings_match_reference_regexes(spark):
    fragments = [
        "Token",
        "API_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        "ab1",
        FAKE_ACCESS_KEY,
        "AKIA",
        HEX_TOKEN[:13],
    ]
    fragments += [" ", "\n\n", "é\U0001f600", "passwd='x", "token=a"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts.append(f"é user=u token={HEX_TOKEN}\n" * 5000)
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    scanned_rows = scan_secrets(table(spark, rows)).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        strong_spans = [
            (s.start, s.rank, s.end)
            for s in row.secrets
            if s.rank < len(STRONG_PATTERNS)
        ]
        assert strong_spans == find_strong_spans(row.text or "")


def test_weak_findings_require_nearby_complementary_match(spark):
    cases = {
        f"see {HIGH_ENTROPY_TOKEN} here": [],
        f"{FAKE_ACCESS_KEY} é {HIGH_ENTROPY_TOKEN}": [
            FAKE_ACCESS_KEY,
            HIGH_ENTROPY_TOKEN,
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{HIGH_ENTROPY_TOKEN}": [
            FAKE_ACCESS_KEY,
            HIGH_ENTROPY_TOKEN,
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{HIGH_ENTROPY_TOKEN}": [FAKE_ACCESS_KEY],
        f"{HIGH_ENTROPY_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}": [
            HIGH_ENTROPY_TOKEN,
            FAKE_ACCESS_KEY,
        ],
        f"{HEX_TOKEN} {HIGH_ENTROPY_TOKEN}": [HEX_TOKEN],
        "user=ann host=db.test": [],
        "host=db.test\nuser=ann\npwd=abc": ["host=db.test", "user=ann", "pwd=abc"],
        "user=ann\n \npwd=abc": [],
        "[one]\nuser=ann\n[two]\npwd=abc": [],
        "login: bo, password: abc": ["login: bo", "password: abc"],
        "https://api.test/v1 token=abcdef": ["https://api.test/v1", "token=abcdef"],
        f"https://cdn.test/{HIGH_ENTROPY_TOKEN}": [],
        "sql://ann:hunter@db.test:5432/x": ["ann", "hunter", "db.test:5432"],
        "write to ann@mail.test about the compass=north": [],
    }
    for row in scan_secrets(table(spark, enumerate(cases))).collect():
        assert [row.text[s.start : s.end] for s in row.secrets] == cases[row.text]


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    cases = [
        (
            f'é\U0001f600 token = "{HEX_TOKEN}" then {FAKE_ACCESS_KEY}{HEX_TOKEN}',
            'é\U0001f600 ?" then ?',
        ),
        (f"{HEX_TOKEN} ü user=ann", "? ü ?"),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    texts, expected = zip(*cases)
    assert_rows_equal(
        redact_secrets(table(spark, enumerate(texts)), placeholder="?"),
        enumerate(expected),
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert redact_secrets(table(spark, [])).count() == 0
    columns = "secrets", "key", "value", "start", "kind"
    assert_columns_unchanged(
        redact_secrets(
            with_conflicting_columns(table(spark, [(1, HEX_TOKEN)]), *columns)
        ),
        *columns,
    )
