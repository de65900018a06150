from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import (
    assert_columns_unchanged,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.llm.mixing import (
    with_copy_counts,
    assign_weights_round_robin,
    resample_docs,
    plan_mix,
    with_sizes,
)
from wordprior.runtime import BROADCAST_SETTING

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(spark, zip(["b", None, "\U0001f600", "B", "￮", "b"]), "source string")
    expected = [("B", 5.0), ("b", 2.0), ("￮", 1.0), ("\U0001f600", 5.0), (None, 2.0)]
    assert_rows_equal(assign_weights_round_robin(docs, [5, 2, 1]), expected)


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.008, (5, 2, 1)),
        (0.11, (20, 60, 30)),
        (1.5, (20, 180, 1300)),
        (9, (20, 180, 1600)),
    ],
)
def test_redistributes_excess_budget_of_capped_sources_by_weight(
    spark, budget, targets
):
    sizes = [
        (1, "a", 10),
        (2, "b", 90),
        (3, None, 800),
        (4, "unlisted", 100),
        (5, "wordless", 0),
    ]
    weights = [
        ("a", 4.0),
        ("a", 1.0),
        ("b", 2.0),
        (None, 1.0),
        ("wordless", 3.0),
        ("absent", 3.0),
    ]
    plan = plan_mix(
        table(spark, sizes, SIZES_SCHEMA), table(spark, weights, WEIGHTS_SCHEMA), budget
    )
    expected = zip(
        ["a", "b", None, "unlisted", "wordless"], map(float, (*targets, 0, 0))
    )
    assert_rows_equal(plan.select("source", "target"), expected)


def test_copy_counts_meet_targets_regardless_of_partitioning(spark, setting):
    source_expr = "if(id % 3 = 0, 'hot', string(id % 7)) AS source"
    docs = spark.range(6000).selectExpr("id AS doc_id", source_expr, "id % 50 AS size")
    plan = plan_mix(docs, assign_weights_round_robin(docs, [5, 2, 1]), budget=1.2)
    rows = with_copy_counts(docs, plan).collect()
    sampled_sizes = Counter()
    for row in rows:
        assert abs(row.n_copies - row.rate) < 1 and row.n_copies <= 2
        sampled_sizes[row.source, row.target] += row.n_copies * row.size
    assert all(
        n == pytest.approx(target, rel=0.01) for (_, target), n in sampled_sizes.items()
    )

    assert "hashpartitioning" not in get_physical_plan(resample_docs(docs, plan))
    with setting(BROADCAST_SETTING, 0):
        resampled = resample_docs(docs.repartition(5), plan).select("doc_id")
    assert Counter(collect_rows(resampled)) == Counter(
        {(row.doc_id,): row.n_copies for row in rows}
    )


def test_high_cardinality_and_hot_sources_do_not_skew_partitions(
    spark, setting, stored_plans
):
    source_expr = (
        "CASE WHEN id = 1 THEN '' WHEN id % 3 > 0 THEN string(id) END AS source"
    )
    docs = spark.range(0, 9000, numPartitions=8).selectExpr(
        "id AS doc_id", source_expr, "10L AS size"
    )
    with (
        setting(BROADCAST_SETTING, 2000),
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        plan = plan_mix(
            docs, assign_weights_round_robin(docs, [5, 2, 1]), budget=1.5, seeds=[0]
        )
        rows = (
            with_copy_counts(docs, plan)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len(rows) == 9000
    assert max(Counter(row.task for row in rows).values()) < 1000
    assert all(
        row.target == pytest.approx(15_000 if row.source is None else 20)
        for row in rows
    )
    plan_lines = "".join(stored_plans).splitlines()
    single_partition_inputs = [
        child
        for line, child in zip(plan_lines, plan_lines[1:])
        if "SinglePartition" in line
    ]
    assert all("keys=[range_no" in line for line in single_partition_inputs)


def test_handles_edge_case_rows_empty_input_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        *[(2, generate_text(0, 100_000), "a")] * 2,
        (None, "x", "a"),
    ]
    docs = table(spark, rows, "doc_id long, text string, source string")
    column_names = "rate", "seed", "row", "n_copies", "size", "key", "uses", "found"
    docs = with_conflicting_columns(docs, *column_names)
    resampled = resample_docs(
        docs,
        plan_mix(with_sizes(docs), assign_weights_round_robin(docs, [1]), budget=2),
    )
    assert_columns_unchanged(resampled, *column_names)
    assert Counter(collect_rows(resampled.select("doc_id"))) == {
        (1,): 2,
        (2,): 4,
        (None,): 2,
    }
    empty_df = table(spark, [], SIZES_SCHEMA)
    assert (
        resample_docs(
            empty_df, plan_mix(empty_df, assign_weights_round_robin(empty_df, [1]))
        ).count()
        == 0
    )
