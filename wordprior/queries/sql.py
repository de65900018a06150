"""SQL expressions and CTEs shared by the reports' reference queries."""

WORDS = r"regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+')"

LINES = r"""list_transform(
    regexp_extract_all(coalesce(text, ''), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'),
    lambda piece: regexp_replace(piece, '[\r\n]+$', ''))"""

IS_TEST_BY_HASH = "md5('42:' || doc_id) < '1999999a'"

# Three alternative CTEs for docs(doc_id, label, text, is_test).
TRAIN_ONLY_SPLIT = """
docs AS (SELECT *, false AS is_test FROM labelled_docs WHERE label IS NOT NULL)"""

SAVED_SPLIT = """
docs AS (
    SELECT *, doc_id IN (SELECT doc_id FROM saved_split WHERE is_test) AS is_test
    FROM labelled_docs WHERE label IS NOT NULL)"""

HASH_SPLIT = f"""
docs AS (SELECT *, {IS_TEST_BY_HASH} AS is_test FROM labelled_docs WHERE label IS NOT NULL)"""

# Two alternative CTEs for tested(doc_id, text, ...), the documents to score.
HELD_OUT = """
tested AS (SELECT * FROM docs WHERE is_test)"""

INCOMING = """
tested AS (SELECT DISTINCT * FROM incoming_docs)"""


def model(tokens_expr: str = WORDS, counted: str = "NOT is_test") -> str:
    """Build the ``counts`` and ``classes`` CTEs from ``docs``."""
    return f"""
counts AS (
    SELECT label, token, count(*) AS n
    FROM (SELECT label, unnest({tokens_expr}) AS token FROM docs WHERE {counted})
    GROUP BY ALL),
classes AS (
    SELECT label, n_train, n_test, ln((n_train + 1) / sum(n_train + 1) OVER ()) AS log_prior,
        coalesce(total, 0)::BIGINT AS total_tokens, coalesce(size, 0) AS vocab_size
    FROM (
        SELECT label, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test
        FROM docs GROUP BY label)
    LEFT JOIN (SELECT label, sum(n) AS total, count(*) AS size FROM counts GROUP BY label)
        USING (label))"""


# Defines the ranked and predictions CTEs from tested and scores(doc_id, candidate, score).
RANKED_PREDICTIONS = """
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, candidate) AS rank
    FROM scores),
predictions AS (
    SELECT tested.*, best.candidate AS predicted, best.score,
        second.candidate AS runner_up, best.score - second.score AS margin
    FROM tested
    LEFT JOIN ranked best ON best.doc_id = tested.doc_id AND best.rank = 1
    LEFT JOIN ranked second ON second.doc_id = tested.doc_id AND second.rank = 2)"""


def scoring(tokens_expr: str) -> str:
    """Build the ``gains``, ``scores`` and `RANKED_PREDICTIONS` CTEs.

    Requires ``tested``, ``counts`` and ``classes``.
    """
    return f"""
gains AS (
    SELECT doc_id, label AS candidate, token,
        tf * ln((coalesce(n, 0) + 1) / (total_tokens + vocab_size)) AS gain
    FROM (
        SELECT doc_id, token, count(*) AS tf
        FROM (SELECT doc_id, unnest({tokens_expr}) AS token FROM tested) GROUP BY ALL)
    JOIN classes ON total_tokens > 0
    LEFT JOIN counts USING (label, token)),
scores AS (
    SELECT doc_id, candidate, log_prior + coalesce(gain, 0) AS score
    FROM (SELECT doc_id FROM tested)
    JOIN (SELECT *, label AS candidate FROM classes) ON total_tokens > 0
    LEFT JOIN (SELECT doc_id, candidate, sum(gain) AS gain FROM gains GROUP BY ALL)
        USING (doc_id, candidate)),{RANKED_PREDICTIONS}"""


INCOMING_SCORED = f"{TRAIN_ONLY_SPLIT},{model()},{INCOMING},{scoring(LINES)}"

HELD_OUT_SCORED = f"{SAVED_SPLIT},{model()},{HELD_OUT},{scoring(WORDS)}"

# Defines the cells and report CTEs from classes and predictions.
QUALITY_REPORT = """
cells AS (
    SELECT c.label,
        count(doc_id) FILTER (p.label = c.label AND predicted = c.label) AS tp,
        count(doc_id) FILTER (p.label <> c.label AND predicted = c.label) AS fp,
        count(doc_id) FILTER (p.label = c.label AND predicted IS DISTINCT FROM c.label) AS fn,
        count(doc_id) FILTER (p.label <> c.label AND predicted IS DISTINCT FROM c.label) AS tn,
        tp / (tp + fp) AS precision, tp / (tp + fn) AS recall
    FROM classes c LEFT JOIN predictions p ON true
    GROUP BY c.label),
report AS (
    SELECT *, if(scope = 'class', NULL, 2 * precision * recall / (precision + recall)) AS f1
    FROM (
        SELECT 'class' AS scope, * FROM cells
        UNION ALL BY NAME
        SELECT 'macro' AS scope, ifnull(avg(COLUMNS('precision|recall')), 0 / 0) FROM cells
        UNION ALL BY NAME
        SELECT 'micro' AS scope, *, tp / (tp + fp) AS precision, tp / (tp + fn) AS recall
        FROM (SELECT ifnull(sum(COLUMNS('^(tp|fp|fn|tn)$')), 0)::BIGINT FROM cells)))"""

# Defines parsed(run_id, folder, file_name, line_no, line, key, field, n, is_fatal).
COUNT_LINES = """
parsed AS (
    SELECT *, split_part(line, chr(9), 1) AS key, split_part(line, chr(9), 2) AS field,
        CASE WHEN regexp_full_match(field, '[0-9]{1,15}') THEN field::BIGINT END AS n,
        n IS NULL AND (field <> '' OR folder = 'doc_counts') AS is_fatal
    FROM count_file_lines
    WHERE starts_with(file_name, 'part-r')
        AND regexp_full_match(folder, 'doc_counts|terms/[^/]+'))"""


def accepted_counts(predicate: str = "true") -> str:
    """Build ``accepted(run_id, label, token, n, n_listed)`` from lines matching ``predicate``."""
    return f"""{COUNT_LINES},
accepted AS (
    SELECT run_id, if(folder = 'doc_counts', key, split_part(folder, '/', 2)) AS label,
        if(folder = 'doc_counts', NULL, key) AS token,
        last(n ORDER BY file_name, line_no) AS n, sum(n) AS n_listed
    FROM parsed
    WHERE {predicate} AND n IS NOT NULL
        AND run_id NOT IN (SELECT run_id FROM parsed WHERE {predicate} AND is_fatal)
    GROUP BY run_id, folder, key)"""


# Defines reviewed(doc_id, text, label): incoming documents with their latest review label.
REVIEWED = """
reviewed AS (
    SELECT doc_id, text, last(label ORDER BY reviewed_at, review_id) AS label
    FROM incoming_docs JOIN doc_reviews USING (doc_id)
    WHERE label IS NOT NULL
    GROUP BY doc_id, text)"""
