"""Tests for query plan shape and for large-data and skew code paths, forced on small inputs."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests import plain
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from wordprior import Settings, fit, predict, runtime
from wordprior.errors import TooManyRowsError
from wordprior.operators import scoring, unlabelled
from wordprior.operators.groups import running_totals, top_per_group
from wordprior.operators.id_sets import IdSet, deduplicate_by_id
from wordprior.operators.lookup import LookupTable
from wordprior.operators.tokens import word_counts
from wordprior.operators.trials import TrialModels, count_terms_by_part
from wordprior.operators.validation import cross_validate
from wordprior.operators.vectors import MAX_SUM_COLUMNS
from wordprior.queries import classification, monitoring, upkeep, validation, variants
from wordprior.sources.tables import SCHEMAS, read_table, table_path


@pytest.mark.parametrize(
    ("report", "statement", "budget"),
    [
        (classification.classify_documents, classification.CLASSIFY_DOCUMENTS_SQL, 0),
        (
            classification.explain_predictions,
            classification.EXPLAIN_PREDICTIONS_SQL,
            2000,
        ),
        (validation.cross_validate, validation.CROSS_VALIDATE_SQL, 9000),
        (
            validation.prune_vocabulary_sweep,
            validation.PRUNE_VOCABULARY_SWEEP_SQL,
            9000,
        ),
        (
            variants.leave_one_out_predictions,
            variants.LEAVE_ONE_OUT_PREDICTIONS_SQL,
            2000,
        ),
        (variants.tfidf_classifier, variants.TFIDF_CLASSIFIER_SQL, 1000),
        (upkeep.update_model_from_changes, upkeep.UPDATE_MODEL_FROM_CHANGES_SQL, 0),
    ],
    ids=[
        "classify",
        "explain",
        "cross-validate",
        "prune",
        "leave-one-out",
        "tf-idf",
        "update",
    ],
)
def test_model_too_large_to_broadcast_matches_sql(
    spark, odd_dir, setting, report, statement, budget
):
    with setting(runtime.BROADCAST_SETTING, budget):
        assert_matches_sql(report(spark, odd_dir), statement, odd_dir)


@pytest.mark.parametrize("job", [predict, scoring.explain_predictions])
def test_scoring_with_large_model_scans_docs_once(
    spark, odd_dir, setting, stored_plans, job
):
    docs = read_table(spark, odd_dir, "labelled_docs")
    model = fit(docs, Settings(test_fraction=0))
    stored_plans.clear()
    with setting(runtime.BROADCAST_SETTING, 2000):
        last_plan = get_physical_plan(job(docs, model))
    assert "".join([*stored_plans, last_plan]).count("FileScan") == 1


def test_deduplicate_by_id_shuffles_only_duplicate_ids(spark):
    docs = spark.range(0, 1000, numPartitions=2).selectExpr(
        "id % 990 AS doc_id", "'x' AS text"
    )
    assert_rows_equal(deduplicate_by_id(docs), [(i, "x") for i in range(990)])
    partition_sizes = collect_rows(
        deduplicate_by_id(docs).groupBy(spark_partition_id()).count()
    )
    assert sorted(partition_sizes)[:2] == [(0, 490), (1, 490)]


@pytest.mark.parametrize(
    "job", [unlabelled.expectation_maximization, unlabelled.self_train]
)
def test_iterations_do_not_shuffle_materialized_docs(
    spark, odd_dir, setting, stored_plans, job
):
    docs = read_table(spark, odd_dir, "labelled_docs")
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        job(fit(docs, Settings(test_fraction=0)), docs)
    scan_pattern = r".*Scan ExistingRDD\[doc_id#\w+,text#"
    assert re.search(scan_pattern, "".join(stored_plans))
    assert not re.search(
        rf"Exchange .*\n(.*Filter .*\n)?{scan_pattern}", "".join(stored_plans)
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_confusion_matrix_prunes_unused_log_columns(spark, odd_dir):
    plan = get_physical_plan(monitoring.confusion_matrix(spark, odd_dir))
    assert "confidence" not in plan and "SortAggregate" not in plan


def test_trials_do_not_count_toward_summary_row_limit(spark, monkeypatch):
    docs = spark.range(40).selectExpr("id", "string(id % 4) AS label", "'x' AS text")
    monkeypatch.setattr(runtime, "MAX_SUMMARY_ROWS", 4)
    models = TrialModels.of(count_terms_by_part(docs, col("id") % 5), 5, "part != {i}")
    assert models.n_docs.tolist() == [[8] * 4] * 5


def test_hot_tokens_skip_shuffle_even_if_out_of_vocabulary(spark, setting):
    token = "CASE id % 4 WHEN 0 THEN '7' WHEN 1 THEN 'unseen' WHEN 2 THEN string(id) END AS token"
    occurrences = spark.range(0, 40_000, numPartitions=8).selectExpr("id", token)
    table = LookupTable(
        spark.range(40_000).selectExpr("string(id) AS token", "id AS value")
    )
    with (
        setting(runtime.BROADCAST_SETTING, 1000),
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined = table.look_up(occurrences)
        partition_sizes = [
            n for _, n in collect_rows(joined.groupBy(spark_partition_id()).count())
        ]
        assert "SortMergeJoin" in get_physical_plan(joined)
        assert joined.where("value IS DISTINCT FROM try_cast(token AS long)").isEmpty()
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) <= 5000


def test_id_set_too_large_to_broadcast_avoids_shuffling_most_docs(spark, setting):
    docs = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    listed_ids = spark.range(0, 60_000, 10).selectExpr("int(id) AS doc_id")
    with setting(runtime.BROADCAST_SETTING, 20_000):
        ids = IdSet(listed_ids.union(listed_ids))
    assert_rows_equal(
        ids.flag(docs, "is_listed"), [(i, str(i), i % 10 == 0) for i in range(50_000)]
    )
    assert (ids.select(docs).count(), ids.exclude(docs).count()) == (5000, 45_000)
    partition_sizes = collect_rows(
        ids.flag(docs, "is_listed").groupBy(spark_partition_id()).count()
    )
    *shuffled_partitions, (_, n_unshuffled) = sorted(partition_sizes)
    assert shuffled_partitions and n_unshuffled > 40_000


def test_predict_with_more_classes_than_max_sum_columns(spark):
    rng = random.Random(1)
    rows = [
        (i, f"class {i}", " ".join(rng.choices("abcdefghij", k=rng.randint(1, 30))))
        for i in range(2 * MAX_SUM_COLUMNS + 5)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, label string, text string")
    reference = plain.ReferenceModel(row[1:] for row in rows)
    assert_rows_equal(
        predict(docs, fit(docs, Settings(test_fraction=0))).drop("score"),
        [(doc_id, reference.predict(plain.words(text))) for doc_id, _, text in rows],
    )


def test_job_count_does_not_grow_with_class_count(spark):
    def count_jobs(n_classes: int) -> int:
        label = f"string(id % {n_classes}) AS label"
        docs = spark.range(400).selectExpr(
            "id AS doc_id", label, "string(id % 9) AS text"
        )
        spark.sparkContext.setJobGroup(f"{n_classes} classes", "")
        predict(docs, fit(docs)).collect()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_classes} classes")
        )

    assert count_jobs(50) <= count_jobs(2) + 1


def test_running_totals_span_range_partitions_of_skewed_group(spark, setting):
    df = spark.range(3000).selectExpr(
        "if(id < 10, 'rare', 'hot') AS g", "id", "id % 7 AS n"
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals = running_totals(df, ["g"], desc("id"), total="n").select("id", "total")
    groups = range(9, -1, -1), range(2999, 9, -1)
    assert_rows_equal(
        totals,
        [row for ids in groups for row in zip(ids, accumulate(i % 7 for i in ids))],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", col("id") % 2)
    assert "Partial" in get_physical_plan(top_per_group(df, ["g"], ["id"], 3))


def test_word_counts_avoids_shuffle_and_prunes_columns(spark, odd_dir):
    plan = get_physical_plan(
        word_counts(read_table(spark, odd_dir, "labelled_docs")).select("token", "tf")
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_broadcast_if_small_respects_threshold(spark, setting):
    df = spark.range(1000)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" in get_physical_plan(
            df.join(runtime.broadcast_if_small(df), "id")
        )
        with setting(runtime.BROADCAST_SETTING, 1000):
            assert "Broadcast" not in get_physical_plan(
                df.join(runtime.broadcast_if_small(df), "id")
            )


def test_collect_summary_raises_on_too_many_rows(spark):
    with pytest.raises(TooManyRowsError):
        runtime.collect_summary(spark.range(10**9))


def test_word_pair_classifier_builds_weights_only_for_test_set_tokens(
    spark, tmp_path, setting, monkeypatch
):
    texts = [" ".join(f"w{i}.{j}" for j in range(50)) for i in range(20)] + [
        "w0.0 w0.1 new"
    ]
    rows = [(i, f"class {i % 2}", text, None) for i, text in enumerate(texts)]
    for name, content in {
        "labelled_docs": rows,
        "saved_split": [(20, "class 0", True)],
    }.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(
            table_path(str(tmp_path), name)
        )
    lookup_tokens = []
    original_sum_weights = LookupTable.sum_weights

    def sum_weights_spy(table, *args, **kwargs):
        lookup_tokens.extend(row.token for row in table.rows.collect())
        return original_sum_weights(table, *args, **kwargs)

    monkeypatch.setattr(LookupTable, "sum_weights", sum_weights_spy)
    with setting(runtime.BROADCAST_SETTING, 0):
        predictions = variants.word_pair_classifier(spark, str(tmp_path))
    assert sorted(lookup_tokens) == ["w0.0", "w0.0\nw0.1", "w0.1"]
    assert_matches_sql(predictions, variants.WORD_PAIR_CLASSIFIER_SQL, str(tmp_path))


@pytest.mark.parametrize(
    ("budget", "n_classes"), [(0, 2), (300, 2), (10**6, 2), (0, MAX_SUM_COLUMNS + 1)]
)
def test_few_docs_option_preserves_predictions_on_edge_cases(
    spark, setting, budget, n_classes
):
    schema = "doc_id long, label string, text string"
    train_rows = [(i, f"class {i}", f"a b w{i} a b") for i in range(n_classes)] + [
        (-1, "mute", None)
    ]
    settings = Settings(features="pairs", test_fraction=0)
    model = fit(spark.createDataFrame(train_rows, schema), settings)
    rows = [
        (1, "x", "a b w1"),
        (1, "x", "a b w1"),
        (1, "y", "w0"),
        (None, None, "b w1 a"),
    ]
    rows += [
        (2, "x", None),
        (3, "x", ""),
        (4, None, " \n"),
        (5, "x", "new new new"),
        (6, "x", "z"),
    ]
    docs = spark.createDataFrame(rows, schema)
    with setting(runtime.BROADCAST_SETTING, budget):
        for input_docs in (docs, docs.limit(0)):
            expected = collect_rows(predict(input_docs, model, ["label"]))
            assert_rows_equal(
                predict(input_docs, model, ["label"], few_docs=True), expected
            )


def test_few_docs_weight_table_includes_hot_out_of_vocabulary_token(spark):
    train_docs = spark.range(1).selectExpr(
        "id AS doc_id", "'x' AS label", "'seen spare' AS text"
    )
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "concat('hot seen rare', id) AS text"
    )
    scorer = scoring.Scorer.of(
        fit(train_docs, Settings(test_fraction=0)), only_for=docs
    )
    assert_rows_equal(
        scorer.table.rows.select("token", "uses"), [("hot", 100), ("seen", 100)]
    )


def test_cross_validate_avoids_shuffle_between_counting_and_scoring(
    spark, odd_dir, setting, stored_plans
):
    with setting(runtime.BROADCAST_SETTING, 0):
        validation.cross_validate(spark, odd_dir)
    count_plan, *later_plans = stored_plans
    assert "FileScan" in count_plan and later_plans
    assert not any("Exchange" in plan for plan in later_plans)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("budget", [0, 10**6])
def test_cross_validate_handles_nulls_duplicate_ids_and_empty_texts(
    spark, setting, budget
):
    rows = [(0, "x", "a a once"), (0, "x", "a a once"), (0, "y", "b"), (2, "y", None)]
    rows += [(1, "x", "a only"), (-1, "y", "b b"), (3, "y", ""), (None, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, label string, text string")
    with setting(runtime.BROADCAST_SETTING, budget):
        fold_results = cross_validate(docs, 2).select("fold", "n_test", "n_correct")
        assert_rows_equal(fold_results, [(0, 3, 3), (1, 3, 1), (None, 1, 0)])
        assert cross_validate(docs.limit(0)).isEmpty()
