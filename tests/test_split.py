import math
from collections import Counter

from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_rows
from tests.plain import ReferenceDataset
from wordprior.functions.numeric import hash_to_uniform
from wordprior.operators.split import split_train_test, stratified_split
from wordprior.queries import splits

CLASS_SIZES = {"one": 1, "two": 2, "ten": 10, "eleven": 11, "hot": 60_000}


def sized_class_docs(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    return spark.createDataFrame(enumerate(labels), "doc_id long, label string")


def test_hash_to_uniform_is_deterministic_for_seed_and_id(spark):
    hashes = spark.range(3).select(
        hash_to_uniform(col("id").cast("string"), 42) * 2**32
    )
    assert collect_rows(hashes) == [(2836948935,), (1494077868,), (2010484695,)]


def test_split_train_test_approximates_test_fraction(spark):
    docs = spark.range(20_000).toDF("doc_id")
    assert (
        abs(split_train_test(docs, 0.25, seed=7).where("is_test").count() - 5000) < 250
    )
    assert split_train_test(docs, 0).where("is_test").isEmpty()


def test_stratified_split_samples_exact_class_counts_uniformly_and_reproducibly(spark):
    docs = sized_class_docs(spark)
    rows = collect_rows(stratified_split(docs))
    held_out = [(doc_id, label) for doc_id, label, is_test in rows if is_test]
    assert len(rows) == sum(CLASS_SIZES.values())
    assert Counter(label for _, label in held_out) == {
        "two": 1,
        "ten": 1,
        "eleven": 2,
        "hot": 6000,
    }
    n_lower_half = sum(doc_id < len(rows) / 2 for doc_id, _ in held_out)
    assert abs(n_lower_half - len(held_out) / 2) < 2 * math.sqrt(len(held_out))
    assert_rows_equal(stratified_split(docs.repartition(5)), rows)


def test_stratified_split_query_holds_out_ten_percent_per_class(spark, data_dir):
    sizes = Counter(label for label, _ in ReferenceDataset(data_dir).labelled)
    held_out = (
        splits.stratified_split(spark, data_dir)
        .where("is_test")
        .groupBy("label")
        .count()
    )
    assert_rows_equal(
        held_out, [(label, math.ceil(n / 10)) for label, n in sizes.items() if n > 1]
    )
