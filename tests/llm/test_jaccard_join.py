import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from wordprior.llm.steps import map_groups
from wordprior.operators.components import connected_components
from wordprior.runtime import BROADCAST_SETTING


def build_shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_join(rows, width, percent):
    shingle_sets = {doc_id: build_shingles(text, width) for doc_id, text in rows}
    roots, edges = {doc_id: doc_id for doc_id in shingle_sets}, []
    for (low, left), (high, right) in combinations(sorted(shingle_sets.items()), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            edges.append((low, high, len(left & right) / len(left | right)))
            new_root, old_root = sorted((roots[low], roots[high]))
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return edges, [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    ]


def assert_matches_brute_force(spark, texts, width=5, percent=80, **options):
    rows = list(zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts))
    edges, components = brute_force_join(rows, width, percent)
    join = JaccardJoin(table(spark, rows), width, percent, **options)
    assert_rows_equal(join.components(), components)
    duplicate_to_canonical = {
        high: low for low, high, jaccard in reversed(edges) if jaccard == 1
    }
    assert_rows_equal(join.membership(), duplicate_to_canonical.items())
    assert_rows_equal(
        join.pairs(),
        [edge for edge in edges if not duplicate_to_canonical.keys() & edge[:2]],
    )


def test_finds_pairs_at_threshold_and_across_size_bands(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 50_000)
    prefixes = [
        " ".join(words[:n])
        for n in (*range(1, 15), 20, 24, 32, 39, 56, 69, 70, 104, 129)
    ]
    variants = [
        "two WORDS",
        "àb ß İ",
        "ÀB ß İ",
        long_text,
        replace_random_words(long_text, 1, 900),
        replace_random_words(long_text, 2, 1400),
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *prefixes, *variants]
    )


@pytest.mark.parametrize("budget", [1, 10**7])
def test_splits_large_tiles_into_blocks_without_losing_pairs(spark, setting, budget):
    base_text = generate_text(3, 120)
    footer = generate_text(4, 40)
    near_duplicates = [
        replace_random_words(base_text, seed, seed % 4 + 1) for seed in range(120)
    ]
    texts_with_footer = [
        f"{generate_text(seed, seed % 9)} {footer}" for seed in range(60)
    ]
    with setting(BROADCAST_SETTING, budget):
        assert_matches_brute_force(
            spark, near_duplicates + texts_with_footer, block_shingles=2000
        )


def test_shared_passage_does_not_replicate_full_documents_to_every_block(
    spark, setting, monkeypatch
):
    original_compare = JaccardJoin._compare
    doc_counts = []

    def compare_spy(self, placed, all_pairs):
        doc_counts.append(placed.select("doc_id").distinct().count())
        return original_compare(self, placed, all_pairs)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    texts = [
        f"{generate_text(seed, 70)} {generate_text(1000, 40)}" for seed in range(150)
    ]
    rows = list(
        enumerate([*texts, *(replace_random_words(text, 1, 1) for text in texts[:3])])
    )
    with setting(BROADCAST_SETTING, 1):
        components = JaccardJoin(table(spark, rows), block_shingles=500).components()
    assert_rows_equal(components, brute_force_join(rows, 5, 80)[1])
    assert doc_counts[0] > 100 and doc_counts[1] <= 6


def test_supports_custom_shingle_width_and_threshold(spark):
    texts = [generate_text(seed, seed % 30, vocabulary=6) for seed in range(90)]
    assert_matches_brute_force(spark, texts, width=2, percent=45)


def test_long_chain_forms_one_connected_component(spark):
    ids = random.Random(1).sample(range(1000), 200)
    edges = table(spark, map(sorted, zip(ids, ids[1:])), "low long, high long")
    assert_rows_equal(
        connected_components(edges), [(min(ids), i) for i in ids if i != min(ids)]
    )


def test_map_groups_batches_small_groups_and_never_splits_a_group(spark, setting):
    def collect_group_ids(batch, bounds):
        groups = [batch["id"][start:end].to_pylist() for start, end in pairwise(bounds)]
        return pa.record_batch({"groups": [groups]})

    df = spark.range(2000).selectExpr(
        "id", "least(id div 4, 400) a", "id % 2 b", "array(id) c"
    )
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 75):
        result = map_groups(
            df, ["a", "b"], "id", "c", collect_group_ids, "groups array<array<long>>"
        )
        calls = [row.groups for row in result.collect()]
    small_groups = [[i, i + 2] for i in range(1600) if i % 4 < 2]
    large_groups = [list(range(first, 2000, 2)) for first in (1600, 1601)]
    assert (
        sorted(group for call in calls for group in call) == small_groups + large_groups
    )
    assert len(calls) < 50


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(5, 100)
    other_text = generate_text(6, 100)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (7, other_text),
        (7, other_text),
        (7, "a"),
        (8, other_text),
    ]
    rows += [(None, text), (None, text), (9, None), (10, None)]
    column_names = "stays", "turn", "key", "value", "component_id", "digest", "block"
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), *column_names)
    )
    expected = [rows[1], rows[4], *rows[6:]]
    assert sorted(
        collect_rows(deduplicated.select("doc_id", "text")), key=str
    ) == sorted(expected, key=str)
    assert_columns_unchanged(deduplicated, *column_names)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0
