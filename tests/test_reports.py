"""Check that each SQL-expressible report matches its reference SQL and uses a scalable plan."""

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from wordprior.queries import (
    classification,
    count_files,
    evaluation,
    monitoring,
    refinement,
    splits,
    texts,
    training,
    upkeep,
    validation,
    variants,
    vocabulary,
)

SQL_BY_QUERY = {
    texts.audit_corpus_files: texts.AUDIT_CORPUS_FILES_SQL,
    texts.tokenize_whitespace: texts.TOKENIZE_WHITESPACE_SQL,
    texts.tokenize_lines: texts.TOKENIZE_LINES_SQL,
    texts.document_word_counts: texts.DOCUMENT_WORD_COUNTS_SQL,
    texts.line_word_mismatch: texts.LINE_WORD_MISMATCH_SQL,
    count_files.doc_count_lines: count_files.DOC_COUNT_LINES_SQL,
    count_files.reread_doc_counts: training.CLASS_DOC_COUNTS_SQL,
    count_files.term_count_lines: count_files.TERM_COUNT_LINES_SQL,
    count_files.reread_term_counts: training.CLASS_TERM_COUNTS_SQL,
    count_files.validate_count_files: count_files.VALIDATE_COUNT_FILES_SQL,
    count_files.classify_with_imported_counts: count_files.CLASSIFY_WITH_IMPORTED_COUNTS_SQL,
    splits.split_train_test: splits.SPLIT_TRAIN_TEST_SQL,
    splits.select_holdout: splits.SELECT_HOLDOUT_SQL,
    splits.split_totals: splits.SPLIT_TOTALS_SQL,
    splits.reconcile_split_counts: splits.RECONCILE_SPLIT_COUNTS_SQL,
    training.class_doc_counts: training.CLASS_DOC_COUNTS_SQL,
    training.train_doc_counts: training.TRAIN_DOC_COUNTS_SQL,
    training.class_term_counts: training.CLASS_TERM_COUNTS_SQL,
    training.class_token_stats: training.CLASS_TOKEN_STATS_SQL,
    training.log_priors: training.LOG_PRIORS_SQL,
    training.log_likelihoods: training.LOG_LIKELIHOODS_SQL,
    training.fitted_classes: training.FITTED_CLASSES_SQL,
    training.saved_model_split: training.SAVED_MODEL_SPLIT_SQL,
    training.loaded_term_counts: training.CLASS_TERM_COUNTS_SQL,
    training.train_from_table: training.TRAIN_FROM_TABLE_SQL,
    classification.classify_documents: classification.CLASSIFY_DOCUMENTS_SQL,
    classification.score_documents: classification.SCORE_DOCUMENTS_SQL,
    classification.lookup_term_counts: classification.LOOKUP_TERM_COUNTS_SQL,
    classification.top_classes_with_probabilities: (
        classification.TOP_CLASSES_WITH_PROBABILITIES_SQL
    ),
    classification.explain_predictions: classification.EXPLAIN_PREDICTIONS_SQL,
    classification.uncertain_documents_for_review: (
        classification.UNCERTAIN_DOCUMENTS_FOR_REVIEW_SQL
    ),
    evaluation.holdout_predictions: evaluation.HOLDOUT_PREDICTIONS_SQL,
    evaluation.evaluate_with_folder_settings: evaluation.EVALUATE_WITH_FOLDER_SETTINGS_SQL,
    evaluation.evaluate_without_leak: evaluation.EVALUATE_WITHOUT_LEAK_SQL,
    evaluation.evaluate_on_prose: evaluation.EVALUATE_ON_PROSE_SQL,
    evaluation.language_precision_recall: evaluation.LANGUAGE_PRECISION_RECALL_SQL,
    evaluation.one_vs_rest_auc: evaluation.ONE_VS_REST_AUC_SQL,
    refinement.merge_confused_classes: refinement.MERGE_CONFUSED_CLASSES_SQL,
    refinement.triage_incoming_documents: refinement.TRIAGE_INCOMING_DOCUMENTS_SQL,
    monitoring.confusion_counts: monitoring.CONFUSION_COUNTS_SQL,
    monitoring.pooled_confusion: monitoring.POOLED_CONFUSION_SQL,
    monitoring.macro_metrics: monitoring.MACRO_METRICS_SQL,
    monitoring.micro_metrics: monitoring.MICRO_METRICS_SQL,
    monitoring.macro_micro_metrics: monitoring.MACRO_MICRO_METRICS_SQL,
    monitoring.confusion_matrix: monitoring.CONFUSION_MATRIX_SQL,
    monitoring.compare_models_paired: monitoring.COMPARE_MODELS_PAIRED_SQL,
    monitoring.confidence_calibration: monitoring.CONFIDENCE_CALIBRATION_SQL,
    monitoring.precision_recall_curves: monitoring.PRECISION_RECALL_CURVES_SQL,
    monitoring.rolling_accuracy: monitoring.ROLLING_ACCURACY_SQL,
    validation.compare_counting_modes: validation.COMPARE_COUNTING_MODES_SQL,
    validation.cross_validate: validation.CROSS_VALIDATE_SQL,
    validation.tune_smoothing: validation.TUNE_SMOOTHING_SQL,
    validation.learning_curve: validation.LEARNING_CURVE_SQL,
    validation.prune_vocabulary_sweep: validation.PRUNE_VOCABULARY_SWEEP_SQL,
    validation.monthly_backtest: validation.MONTHLY_BACKTEST_SQL,
    vocabulary.select_words_chi_square: vocabulary.SELECT_WORDS_CHI_SQUARE_SQL,
    vocabulary.indicative_words: vocabulary.INDICATIVE_WORDS_SQL,
    vocabulary.unseen_word_rates: vocabulary.UNSEEN_WORD_RATES_SQL,
    vocabulary.class_similarity: vocabulary.CLASS_SIMILARITY_SQL,
    vocabulary.weekly_word_drift: vocabulary.WEEKLY_WORD_DRIFT_SQL,
    variants.leave_one_out_predictions: variants.LEAVE_ONE_OUT_PREDICTIONS_SQL,
    variants.complement_classifier: variants.COMPLEMENT_CLASSIFIER_SQL,
    variants.word_presence_classifier: variants.WORD_PRESENCE_CLASSIFIER_SQL,
    variants.tfidf_classifier: variants.TFIDF_CLASSIFIER_SQL,
    variants.word_pair_classifier: variants.WORD_PAIR_CLASSIFIER_SQL,
    upkeep.apply_corpus_changes: upkeep.CHANGED_CORPUS_SQL,
    upkeep.update_model_from_changes: upkeep.UPDATE_MODEL_FROM_CHANGES_SQL,
    upkeep.retrain_and_promote: upkeep.RETRAIN_AND_PROMOTE_SQL,
}

FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("report", SQL_BY_QUERY, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, data_dir, stored_plans, report):
    result = report(spark, data_dir)
    plan = "".join([*stored_plans, get_physical_plan(result)])
    assert [node for node in FORBIDDEN_PLAN_NODES if node in plan] == []
    assert_matches_sql(result, SQL_BY_QUERY[report], data_dir)


def test_language_confusion_counts_on_sample_data(spark, sample_dir):
    assert_rows_equal(
        evaluation.language_precision_recall(spark, sample_dir).drop(
            "precision", "recall"
        ),
        [
            ("de", 2, 2, 0, 18),
            ("en", 14, 0, 3, 5),
            ("es", 2, 1, 0, 19),
            ("fr", 1, 0, 0, 21),
        ],
    )
